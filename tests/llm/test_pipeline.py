"""Per-stage and end-to-end tests for the corpus pipeline."""

import shutil

import corpus_pipeline
from laytime.llm.tables import read_corpus_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    replace_words,
    table,
    with_conflicting_columns,
)
from tests.support import records, read_stored_rows


def test_each_stage_filters_expected_documents(spark, small_dir, tmp_path):
    high_quality_ids = {
        row["doc_id"] for row in read_stored_rows(small_dir, "labels") if row["quality"]
    }
    english_docs = [
        row
        for row in read_stored_rows(small_dir, "documents")
        if row["doc_id"] in high_quality_ids and row["lang"] == "en"
    ]
    longest_docs = sorted(english_docs, key=lambda row: -row["n_chars"])[:3]
    first, second, third = (
        " ".join(reversed(row["text"].split())) for row in longest_docs
    )
    # Synthetic documents derived from the fixture data. The first is deliberately corrupted.
    synthetic_texts = {
        1_001: first.upper().replace(" ", "!! "),
        1_002: second,
        1_003: replace_words(second, [20]),
        1_004: second,
        1_005: f"{third} {read_stored_rows(small_dir, 'benchmark')[0]['text']}",
        1_006: None,
        1_007: "",
    }
    rows = [(doc_id, text, None, None) for doc_id, text in synthetic_texts.items()] + [
        (1_002, second, None, None)
    ]
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, small_dir, "documents").union(documents(spark, rows))
    )
    columns, rows_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, small_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        rows_by_stage[name] = records(docs_df)

    def get_ids_after(stage_name):
        return [row["doc_id"] for row in rows_by_stage[stage_name]]

    assert high_quality_ids <= set(
        get_ids_after("quality")
    ) and 1_001 not in get_ids_after("quality")
    assert (
        not {1_006, 1_007} & set(get_ids_after("language"))
        and len(high_quality_ids - set(get_ids_after("language"))) <= 1
    )
    assert sorted(
        doc_id for doc_id in get_ids_after("near_duplicates") if doc_id > 1_000
    ) == [1_002, 1_005]
    assert [
        doc_id for doc_id in get_ids_after("decontamination") if doc_id > 1_000
    ] == [1_002]
    words_before, words_after = (
        sum(len(row["text"].split()) for row in rows_by_stage[name])
        for name in ("decontamination", "mixing")
    )
    assert abs(words_before - words_after) <= 11 and len(get_ids_after("mixing")) > len(
        set(get_ids_after("mixing"))
    )
    assert all(row["n_chars"] == len(row["text"]) for row in rows_by_stage["mixing"])
    assert_conflicting_columns_preserved(docs_df)


def test_empty_corpus_produces_empty_mix(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        table(spark, name, []).write.parquet(f"{tmp_path}/{name}.parquet")
    shutil.copy(f"{small_dir}/benchmark.parquet", tmp_path)
    assert not records(corpus_pipeline.run(spark, str(tmp_path)))
