"""Tests for detecting benchmark contamination in documents."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from laytime.llm import decontamination, frames, jobs
from laytime.llm.alignment import GAP, MATCH, MISMATCH, align
from laytime.llm.decontamination import Decontaminator
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    replace_words,
    collect_doc_ids,
    tokenize_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_by_key, records, read_stored_rows

ITEM = generate_text("item", 30)
OTHER_ITEM = generate_text("other", 40)
LONG_ITEM = generate_text("long", 400)
SHORT_ITEM = generate_text("short", 4)
BENCHMARK_ITEMS = [
    (1, ITEM),
    (2, OTHER_ITEM),
    (3, LONG_ITEM),
    (4, SHORT_ITEM),
    (5, ITEM.upper()),
    (6, None),
    (7, ""),
    (8, "ka"),
]


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal_score = scores[i, j] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 4), max_size=12), st.lists(st.integers(0, 4), max_size=25)
)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_detects_and_locates_exact_edited_and_partial_copies(spark):
    words = ITEM.split()
    texts = {
        0: f"{generate_text(0)} «{ITEM}» {generate_text(1)}",
        1: ", ".join(words).title(),
        2: f"{generate_text(2)} {replace_words(ITEM, range(3, 30, 4))} {generate_text(3)}",
        3: " ".join([*words[:10], generate_text(4, 6), *words[10:20], *words[23:]]),
        4: f"{generate_text(5, 60_000)} {OTHER_ITEM} {generate_text(6, 500)} {replace_words(ITEM, [9])}",
        5: " ".join(LONG_ITEM.split()[200:230]),
        6: f"{generate_text(7)} {SHORT_ITEM}",
        10: f"{generate_text(8)} {' '.join(words[:7])} {generate_text(9)}",
        11: " ".join(reversed(words)),
        12: None,
        13: "",
        14: "ka " * 500,
    }
    corpus_df = documents(spark, texts.items())
    benchmark_df = table(spark, "benchmark", BENCHMARK_ITEMS + BENCHMARK_ITEMS)
    results = collect_by_key(Decontaminator().flag(corpus_df, benchmark_df), "doc_id")
    matched_items = {
        doc_id: row["item_id"] for doc_id, row in results.items() if row["contaminated"]
    }
    assert results.keys() == texts.keys() and matched_items == {
        0: 1,
        1: 1,
        2: 1,
        3: 1,
        4: 2,
        5: 3,
        6: 4,
    }
    assert texts[0][results[0]["span_start"] : results[0]["span_end"]] == ITEM
    assert (
        texts[4][results[4]["span_start"] : results[4]["span_end"]] == OTHER_ITEM
        and results[4]["items"] == 2
    )
    for doc_id in (0, 1, 2, 3):
        assert results[doc_id]["similarity"] == reference_alignment_score(
            words, tokenize_words(texts[doc_id])
        ) / (MATCH * 30)


def test_matches_widespread_leak_and_shared_template_meeting_threshold(spark):
    template = generate_text("template", 25)
    items = [
        (item_id, f"{template} {generate_text(item_id, 12)}") for item_id in range(40)
    ] + [(99, ITEM)]
    rows = [
        (doc_id, f"{generate_text(-doc_id, 10)} {replace_words(ITEM, range(4, 30, 5))}")
        for doc_id in range(1, 200)
    ]
    rows += [
        (200, f"{template} {generate_text('own')}"),
        (201, items[7][1]),
        (202, " ".join(template.split()[:14])),
    ]
    matches = records(
        Decontaminator().matches(
            documents(spark, rows), table(spark, "benchmark", items)
        )
    )
    template_pairs = {
        (doc_id, item_id) for doc_id in (200, 201) for item_id in range(40)
    }
    assert {(row["doc_id"], row["item_id"]) for row in matches} == template_pairs | {
        (doc_id, 99) for doc_id in range(1, 200)
    }
    assert [
        (row["doc_id"], row["item_id"]) for row in matches if row["similarity"] == 1
    ] == [(201, 7)]


@pytest.mark.parametrize("sharing, split_up", [(32, False), (33, False), (150, True)])
def test_flags_same_documents_regardless_of_shared_passage_frequency(
    spark, monkeypatch, sharing, split_up
):
    if split_up:
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(decontamination, "MAX_BATCH_BYTES", 10_000)
    # The passage, questions and edits are synthetic test data.
    passage = generate_text("passage", 100)
    items = [(i, f"{passage} {generate_text(i, 12)}") for i in range(sharing)]
    items += [
        (1_000 + i, replace_words(OTHER_ITEM, [20], f"variant{i}x"))
        for i in range(sharing)
    ]
    rows = [
        (1, f"{generate_text('before')} {passage} {generate_text('after')}"),
        (2, replace_words(OTHER_ITEM, [20])),
        (3, generate_text("clean")),
    ]
    results = collect_by_key(
        Decontaminator().flag(documents(spark, rows), table(spark, "benchmark", items)),
        "doc_id",
    )
    assert {doc_id: row["items"] for doc_id, row in results.items()} == {
        1: sharing,
        2: sharing,
        3: 0,
    }
    assert rows[0][1][results[1]["span_start"] : results[1]["span_end"]] == passage
    assert results[2]["similarity"] == (39 * MATCH + MISMATCH) / (40 * MATCH)


def test_rewrite_with_single_seed_match_is_fully_aligned(spark):
    # Synthetic rewrites: every third word is replaced or padded, except in one run of three or four words.
    words = ITEM.split()
    texts = {
        1: replace_words(ITEM, range(3, 30, 3)),
        2: replace_words(ITEM, [*range(2, 12, 3), *range(16, 30, 3)]),
        3: replace_words(ITEM, range(2, 27, 3)),
        4: " ".join(
            [*words[:4], *(f"x y z {words[i]} {words[i + 1]}" for i in range(4, 30, 2))]
        ),
    }
    texts[4] = texts[4].replace("x y z", "x y", 4)
    rows = [
        (doc_id, f"{generate_text(doc_id, 200)} {text} {generate_text(-doc_id, 200)}")
        for doc_id, text in texts.items()
    ]
    matches = records(
        Decontaminator().matches(
            documents(spark, rows), table(spark, "benchmark", [(1, ITEM)])
        )
    )
    expected = {
        doc_id: reference_alignment_score(words, tokenize_words(text))
        for doc_id, text in rows
    }
    assert {row["doc_id"]: row["score"] for row in matches} == expected


@pytest.mark.parametrize("broadcast_bytes", [0, frames.MAX_BROADCAST_BYTES])
def test_rows_are_keyed_by_id_and_text(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (1, ITEM),
        (1, ITEM),
        (1, generate_text(1)),
        (2, generate_text(2)),
        (2, generate_text(2)),
        (None, ITEM),
        (None, None, None, None),
    ]
    corpus_df = with_conflicting_columns(documents(spark, rows))
    clean_df = Decontaminator().keep_clean(
        corpus_df, with_conflicting_columns(table(spark, "benchmark", [(None, ITEM)]))
    )
    assert (
        collect_doc_ids(clean_df) == [1, 2, 2, None]
        and clean_df.columns == corpus_df.columns
    )
    assert_conflicting_columns_preserved(clean_df)


def test_empty_tables(spark):
    assert collect_doc_ids(
        Decontaminator().keep_clean(
            documents(spark, [(1, ITEM)]), table(spark, "benchmark", [])
        )
    ) == [1]
    assert not records(
        Decontaminator().flag(
            documents(spark, []), table(spark, "benchmark", BENCHMARK_ITEMS)
        )
    )


def test_contamination_job_matches_substring_search(spark, medium_dir):
    items = [
        f" {' '.join(tokenize_words(row['text']))} "
        for row in read_stored_rows(medium_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: f" {' '.join(tokenize_words(row['text']))} "
        for row in read_stored_rows(medium_dir, "documents")
    }
    results = collect_by_key(jobs.benchmark_contamination(spark, medium_dir), "doc_id")
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert {
        doc_id: row["contaminated"] for doc_id, row in results.items()
    } == expected and any(expected.values())
