"""Tests for the quality, language and toxicity classifiers."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from laytime.llm import attention, jobs
from laytime.llm.language import (
    LanguageClassifier,
    fit_temperature,
    inverse_document_frequencies,
)
from laytime.llm.quality import QualityClassifier
from laytime.llm.sampling import SampleLimits
from laytime.llm.text import Ragged
from laytime.llm.toxicity import ClassifierChain
from laytime.sources.tables import create_small_table
from tests.llm.support import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    documents,
    collect_doc_ids,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import auc, collect_by_key, records, read_stored_rows

# Synthetic spam for the tests.
SPAM_TEXT = "BUY!! $$$ 4 ### " * 40
CATEGORY_SCHEMA = "doc_id bigint, rude int, threat int, toxic int"


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = attention.init_weights(5, 3, rng)
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    bags = Ragged.of_sizes(rng.normal(size=(9, 5)), np.array([1, 5, 3]))
    labels = np.array([0, 1, 1])

    def compute_loss(overrides):
        scores = attention.forward(weights | overrides, bags).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in attention.compute_gradients(weights, bags, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = (
            compute_loss({name: weights[name] + step})
            - compute_loss({name: weights[name] - step})
        ) / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-5)


@pytest.fixture(scope="module")
def quality_model(spark):
    """Fit on a corpus where each low-quality document has a single spam passage at a varying position."""
    spam_passages = [SPAM_TEXT * (doc_id % 2) for doc_id in range(200)]
    rows = [
        (
            n,
            f"{generate_text(n, 40 * (n % 9))} {spam} {generate_text(-n, 40 * (n % 7))}",
        )
        for n, spam in enumerate(spam_passages)
    ]
    labels = [(doc_id, int(not spam), 0) for doc_id, spam in enumerate(spam_passages)]
    labels += [(None, 1, 0), (3, None, 0), (5, 7, 0)]
    return QualityClassifier().fit(
        documents(spark, rows + rows[:5]), table(spark, "labels", labels)
    )


def test_attention_locates_single_spam_passage(spark, quality_model):
    clean_text = generate_text("unseen", 1_500)
    scored = collect_by_key(
        quality_model.score(
            documents(spark, [(0, clean_text), (1, f"{clean_text} {SPAM_TEXT}")])
        ),
        "doc_id",
    )
    assert (scored[0]["predicted"], scored[1]["predicted"]) == (1, 0)
    assert (
        scored[1]["focus_end"] > len(clean_text)
        and scored[1]["focus_weight"] > 5 / scored[1]["passages"]
    )


def test_quality_classifier_handles_edge_case_rows(spark, quality_model):
    rows = [
        (1, None, None, None),
        (1, ""),
        (None, generate_text(1, 100_000)),
        (2, SPAM_TEXT),
        (2, SPAM_TEXT),
    ]
    corpus_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "Score", lit("replaced")
    )
    scored_df = quality_model.score(corpus_df)
    scores = [row["score"] for row in records(scored_df)]
    assert scores[0] == pytest.approx(scores[1]) and scores[2] > 0.5 > scores[
        3
    ] == pytest.approx(scores[4])
    assert_conflicting_columns_preserved(scored_df)
    assert quality_model.keep_good(
        corpus_df
    ).columns == corpus_df.columns and 2 not in collect_doc_ids(
        quality_model.keep_good(corpus_df)
    )
    assert not records(quality_model.score(documents(spark, [])))


def test_quality_classifier_without_labels_returns_neutral_score(spark):
    corpus_df = documents(spark, [(1, generate_text(1))])
    (row,) = records(
        QualityClassifier().fit(corpus_df, table(spark, "labels", [])).score(corpus_df)
    )
    assert (row["score"], row["predicted"]) == (0.5, 1)


def test_quality_classifier_holdout_accuracy(spark, medium_dir):
    scored = collect_by_key(jobs.quality_scores(spark, medium_dir), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scored.items()
    )
    holdout_rows = [
        row
        for row in read_stored_rows(medium_dir, "labels")
        if scored[row["doc_id"]]["held_out"]
    ]
    assert len(scored) == len(read_stored_rows(medium_dir, "documents"))
    assert (
        np.mean(
            [
                scored[row["doc_id"]]["predicted"] == row["quality"]
                for row in holdout_rows
            ]
        )
        > 0.97
    )


@pytest.fixture(scope="module")
def language_model(spark):
    """Fit on an imbalanced corpus where uniform sampling would miss the two rare languages."""
    languages = ["aa"] * 2_000 + ["bb", "cc"] * 10
    rows = [
        (doc_id, generate_text(doc_id, 30, language), language)
        for doc_id, language in enumerate(languages)
    ]
    rows += [
        (-1, None, "dd"),
        (-2, "123", "dd"),
        (-3, generate_text(3), None),
        (None, generate_text(4), "aa"),
    ]
    return LanguageClassifier(sample=SampleLimits(60, 10**6), updates=500).fit(
        documents(spark, rows)
    )


def test_language_classifier_handles_edge_case_rows(spark, language_model):
    texts = [generate_text("new", 12, language) for language in SYLLABLES]
    texts += [
        None,
        "",
        "12 + 3!",
        "\N{COMBINING ACUTE ACCENT}",
        f"{generate_text(1, 3_000)} {generate_text(1, 60_000, 'bb')}",
    ]
    corpus_df = with_conflicting_columns(
        documents(
            spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)] * 2
        )
    )
    predictions_df = language_model.predict(corpus_df)
    assert [row["lang_pred"] for row in records(predictions_df)] == [
        *SYLLABLES,
        "und",
        "und",
        "und",
        "und",
        "bb",
    ] * 2
    assert all(
        row["score"] == 0 if row["lang_pred"] == "und" else 0.5 < row["score"] < 1
        for row in records(predictions_df)
    )
    assert_conflicting_columns_preserved(predictions_df)
    filtered_df = language_model.keep_identified(corpus_df, languages=("aa", "cc"))
    assert (
        collect_doc_ids(filtered_df) == [0, 0, 2, 2]
        and filtered_df.columns == corpus_df.columns
    )


def test_language_classifier_handles_empty_training_set(spark):
    model = LanguageClassifier().fit(documents(spark, []))
    assert (
        records(model.predict(documents(spark, [(1, "word")])))[0]["lang_pred"] == "und"
    )
    assert collect_doc_ids(
        model.keep_identified(documents(spark, [(1, "word"), (2, "12"), (3, None)]))
    ) == [1]
    assert not records(model.predict(documents(spark, [])))


def test_l1_penalty_makes_language_weights_sparse(spark):
    corpus_df = documents(
        spark,
        [
            (n, generate_text(n, 30, language), language)
            for n, language in enumerate([*SYLLABLES] * 20)
        ],
    )
    dense, sparse = (
        LanguageClassifier(l1=l1, updates=100).fit(corpus_df) for l1 in (0.0, 0.1)
    )
    assert 1 < len(sparse.weights) < len(dense.weights) / 2


def test_idf_counts_documents_not_occurrences(spark):
    idf = inverse_document_frequencies(
        documents(spark, [(1, "aaaa"), (2, "a"), (3, "b")]).repartition(3)
    )
    assert sorted(set(np.round(4 / np.exp(idf - 1)) - 1)) == [0, 1, 2, 3]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    classes = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, classes) == pytest.approx(4, rel=0.05)


def test_language_classifier_holdout_accuracy_and_calibration(spark, medium_dir):
    predictions = collect_by_key(jobs.language_predictions(spark, medium_dir), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    holdout_rows = [
        row
        for row in read_stored_rows(medium_dir, "documents")
        if predictions[row["doc_id"]]["held_out"]
    ]
    accuracy = np.mean(
        [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in holdout_rows]
    )
    assert accuracy > 0.98
    assert np.mean(
        [predictions[row["doc_id"]]["score"] for row in holdout_rows]
    ) == pytest.approx(accuracy, abs=0.03)


def test_chain_scores_each_category_over_full_text(spark):
    # 'grob' and 'drohen' are test placeholders for a rude word and a threatening word.
    category_flags = [
        (doc_id, int(doc_id % 5 == 0), int(doc_id % 7 == 0)) for doc_id in range(400)
    ]
    rows = [
        (n, f"{generate_text(n, 40)} {'grob' * rude} {'drohen' * threat}")
        for n, rude, threat in category_flags
    ]
    labels = [
        (n, rude, threat, rude | threat) for n, rude, threat in category_flags
    ] + [(1, None, 1, 1), (None, 1, 1, 1)]
    chain = ClassifierChain(["rude", "threat", "toxic"])
    model = chain.fit(
        documents(spark, rows + rows[:9]),
        create_small_table(spark, labels, CATEGORY_SCHEMA),
    )
    assert [len(link.earlier_weights) for link in model.links.values()] == [0, 1, 2]

    texts = [
        generate_text("x"),
        "GROB!",
        f"{generate_text('y', 50_000)} drohen",
        None,
        "",
        "GROB!",
    ]
    scored_df = model.score(
        with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    )
    predictions = [
        tuple(round(row[f"{name}_score"]) for name in chain.categories)
        for row in records(scored_df)
    ]
    assert predictions == [
        (0, 0, 0),
        (1, 0, 1),
        (0, 1, 1),
        (0, 0, 0),
        (0, 0, 0),
        (1, 0, 1),
    ]
    assert_conflicting_columns_preserved(scored_df)
    assert not records(model.score(documents(spark, [])))


def test_later_link_uses_earlier_link_predictions():
    """Forty terms each predict the first category. The second is a subset with too few examples to learn them."""
    first_labels = np.arange(2_400) % 2
    second_labels = first_labels * (np.arange(2_400) < 240)
    texts = Ragged.of_sizes(
        np.where(first_labels, np.arange(2_400) // 2 % 40, 99), np.ones(2_400, int)
    )
    links, _ = ClassifierChain(["a", "b"]).fit_links(
        texts, np.column_stack([first_labels, second_labels])
    )
    assert (
        len(links[0].terms) == 40
        and links[1].earlier_weights[0] > 3
        and len(links[1].terms) == 0
    )


def test_links_train_on_out_of_fold_probabilities():
    rng = np.random.default_rng(0)
    terms = np.concatenate(
        [np.sort(rng.choice(2_000, 60, replace=False)) for _ in range(600)]
    )
    texts = Ragged.of_sizes(terms, np.full(600, 60))
    random_labels = rng.integers(2, size=600)
    overfitting_chain = ClassifierChain(["a", "b"], min_evidence=0)
    links, oof_probabilities = overfitting_chain.fit_links(
        texts, np.column_stack([random_labels, random_labels])
    )
    assert auc(random_labels, links[0].probabilities(texts, np.zeros((600, 0)))) > 0.9
    assert auc(random_labels, oof_probabilities[:, 0]) < 0.6


def test_chain_without_labels_returns_neutral_scores(spark):
    corpus_df = documents(spark, [(1, generate_text(1))])
    (row,) = records(
        ClassifierChain(["rude", "toxic"])
        .fit(corpus_df, create_small_table(spark, [], CATEGORY_SCHEMA))
        .score(corpus_df)
    )
    assert (row["rude_score"], row["toxic_score"]) == (0.5, 0.5)
