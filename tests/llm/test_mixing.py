"""Tests for mixing sources according to target weights."""

import re
from collections import Counter

import pytest

from laytime.llm import frames, jobs, mixing
from laytime.sources.tables import create_small_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, records, read_stored_rows


def count_words(text):
    return len(re.findall(mixing.WORD, text or ""))


def compute_reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def make_skewed_corpus(spark):
    sources = (
        ["web"] * 150
        + ["Z"] * 3
        + ["é"] * 30
        + ["\N{SHIP}"] * 12
        + ["ｚ"] * 9
        + [""] * 20
        + [None] * 25
    )
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 40), "aa", source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (900, None, None, "blank"),
        (901, " \t\r\n\x0b", None, "blank"),
        (902, "a\xa0b\x0cc", None, "web"),
    ]
    return documents(spark, rows)


def test_plan_matches_sequential_allocation_over_shuffled_sources(spark):
    corpus_df = make_skewed_corpus(spark)
    shuffled_rows = sorted(
        records(mixing.with_size_and_sort_key(corpus_df)), key=lambda row: row["draw"]
    )
    sizes = Counter()
    for row in shuffled_rows:
        sizes[row["source"]] += count_words(row["text"])
    targets = compute_reference_targets(sizes)
    remaining = {source: int(target + 0.5) for source, target in targets.items()}
    expected = Counter()
    for row in shuffled_rows * 3:
        word_count = min(remaining[row["source"]], count_words(row["text"]))
        remaining[row["source"]] -= word_count
        expected[row["doc_id"]] += word_count

    plan = collect_by_key(
        mixing.allocate_words(
            corpus_df.repartition(5), mixing.cyclic_weights(corpus_df)
        ),
        "doc_id",
    )
    assert {doc_id: row["taken"] for doc_id, row in plan.items()} == dict(expected)
    assert all(
        row["target"] == pytest.approx(targets[row["source"]]) for row in plan.values()
    )
    assert all(row["source_size"] == sizes[row["source"]] for row in plan.values())
    assert targets["Z"] == 3 * sizes["Z"] and targets["web"] < sizes["web"]


def test_mix_word_counts_match_plan(spark, monkeypatch):
    corpus_df = with_conflicting_columns(make_skewed_corpus(spark)).selectExpr(
        "*", "'mine' AS size", "'replaced' AS Epoch"
    )
    weights_df = mixing.cyclic_weights(corpus_df)
    texts = {row["doc_id"]: row["text"] for row in records(corpus_df)}
    plan = {
        row["doc_id"]: row["taken"]
        for row in records(mixing.allocate_words(corpus_df, weights_df))
        if row["taken"]
    }
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    mixed_df = mixing.build_mix(corpus_df, weights_df)
    words_by_doc = Counter()
    for row in records(mixed_df):
        assert texts[row["doc_id"]].startswith(row["text"]) and row[
            "words"
        ] == count_words(row["text"])
        assert row["size"] == "mine" and row["epoch"] in (1, 2, 3)
        words_by_doc[row["doc_id"]] += row["words"]
    assert words_by_doc == plan
    assert_conflicting_columns_preserved(mixed_df)


def test_handles_duplicate_rows_long_texts_and_missing_weights(spark):
    rows = [(None, "a b c", None, "twins")] * 10 + [
        (1, generate_text(1, 200_000), None, "long"),
        (2, "x y", None, "unlisted"),
    ]
    weights = [
        ("twins", 1.0),
        ("long", 4_000.0),
        ("long", 6_000.0),
        ("unlisted", None),
        ("absent", 5.0),
    ]
    weights = create_small_table(spark, weights, "source string, weight double")
    words_by_source = Counter()
    for row in records(mixing.build_mix(documents(spark, rows), weights, share=0.5)):
        words_by_source[row["source"]] += count_words(row["text"])
    assert words_by_source == {"twins": 10, "long": 100_006}


def test_empty_or_blank_corpus_produces_empty_mix(spark):
    for rows in ([], [(1, None), (2, " ")]):
        corpus_df = documents(spark, rows)
        plan = records(
            mixing.allocate_words(corpus_df, mixing.cyclic_weights(corpus_df))
        )
        assert [(row["target"], row["taken"]) for row in plan] == [(0, 0)] * len(rows)
        assert not records(
            mixing.build_mix(corpus_df, mixing.cyclic_weights(corpus_df))
        )


def test_selects_texts_without_shuffle(spark, capsys):
    corpus_df = make_skewed_corpus(spark)
    mixing.build_mix(corpus_df, mixing.cyclic_weights(corpus_df)).explain()
    assert not re.search("Python|Arrow|partitioning", capsys.readouterr().out)


def test_job_meets_all_targets_without_python_udfs(spark, small_dir, capsys):
    result_df = jobs.source_mix(spark, small_dir)
    plan = collect_by_key(result_df, "doc_id")
    words_by_source = Counter()
    for row in read_stored_rows(small_dir, "documents"):
        assert (
            plan[row["doc_id"]]["taken"]
            <= 3 * plan[row["doc_id"]]["size"]
            == 3 * count_words(row["text"])
        )
        words_by_source[row["source"]] += plan[row["doc_id"]]["taken"]
    assert all(
        abs(words_by_source[row["source"]] - row["target"]) <= 0.5
        for row in plan.values()
    )
    result_df.explain()
    assert not re.search("Python|Arrow|SinglePartition", capsys.readouterr().out)
