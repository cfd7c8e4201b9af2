"""Tests for vectorized text kernels, the Bloom filter, training data sampling and join helpers."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id, xxhash64

from laytime.llm import frames
from laytime.llm.bloom import BloomFilter
from laytime.llm.sampling import SampleLimits, sample_labelled_documents
from laytime.llm.text import (
    MAX_SLICE_ROWS,
    SLICE_BYTES,
    iter_code_point_slices,
    distinct,
    hash_ngrams,
    tokenize,
)
from laytime.sources.tables import create_small_table
from tests.llm.support import documents, tokenize_words, generate_text
from tests.support import records


def extract_characters(texts):
    (characters,) = iter_code_point_slices(pa.array(texts, pa.string()))
    return characters


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("abAB1éÉж .,\n-_", max_size=30), min_size=1, max_size=8
    )
)
def test_hashes_match_iff_words_or_ngrams_match(texts):
    hashes = tokenize(extract_characters(texts)).hashes
    bigram_hashes, pairs = hash_ngrams(hashes, 2), set()
    for i, text in enumerate(texts):
        expected = tokenize_words(text)
        pairs |= set(zip(expected, hashes[i], strict=True))
        pairs |= set(zip(zip(expected, expected[1:]), bigram_hashes[i], strict=True))
        assert distinct(hashes)[i].tolist() == sorted(set(hashes[i]))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_word_hash_is_consistent_across_slices():
    isolated = extract_characters(["Tide"])
    in_context = extract_characters([generate_text(1, 500), "high TIDE"])
    assert tokenize(isolated).hashes[0][0] == tokenize(in_context).hashes[1][1]


def test_wide_characters_are_separate_tokens():
    assert tokenize(
        extract_characters(["海运abc时间", "हिन्दी"])
    ).hashes.sizes.tolist() == [5, 1]


def test_slices_respect_row_limit_without_data_loss():
    texts = [None] * 5_000 + ["x" * (3 * SLICE_BYTES), "é"]
    slices = list(iter_code_point_slices(pa.array(texts)))
    assert max(map(len, slices)) <= MAX_SLICE_ROWS
    assert np.concatenate([text_slice.sizes for text_slice in slices]).tolist() == [
        len(text or "") + 2 for text in texts
    ]


def test_tolerates_invalid_utf8():
    # The text is deliberately corrupted.
    (characters,) = iter_code_point_slices(pa.array([b"good \xff\xfe word"]))
    assert tokenize(characters).hashes.sizes.tolist() == [2]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).select(xxhash64("id").alias("key"), "id")
    matches = BloomFilter.of(keys_df.where("id < 10000"), "key").may_hold(
        keys_df.toArrow()["key"].to_numpy()
    )
    assert matches[:10_000].all() and matches[10_000:].mean() < 0.001


def test_sample_respects_row_and_size_limits_without_truncation(spark):
    corpus_df = documents(
        spark,
        [(doc_id, generate_text(doc_id)) for doc_id in range(100)]
        + [(100, generate_text(0, 9_000))],
    )
    labels_df = create_small_table(
        spark,
        [(doc_id, doc_id % 2 or None) for doc_id in range(300)],
        "doc_id bigint, mark int",
    )
    assert (
        sample_labelled_documents(corpus_df, labels_df, SampleLimits(20, 10**6)).count()
        == 20
    )
    texts = [
        row["text"]
        for row in records(
            sample_labelled_documents(corpus_df, labels_df, SampleLimits(99, 5_000))
        )
    ]
    assert 4_000 < sum(map(len, texts)) <= 5_000
    assert set(texts) <= {generate_text(doc_id) for doc_id in range(1, 100, 2)}


@pytest.mark.parametrize(
    "how, row_bytes", [("inner", None), ("left", None), ("left", 16)]
)
def test_salted_join_matches_regular_join_on_skewed_key(spark, how, row_bytes):
    df = spark.range(3_000).selectExpr(
        "id", "CASE WHEN id < 1000 THEN 0 WHEN id < 2990 THEN id div 2 END AS key"
    )
    counts_df = df.where("key != 600").groupBy("key").count()
    joined_df = frames.salted_join(
        df,
        counts_df,
        ["key"],
        members="count",
        spread_by="id",
        row_bytes=row_bytes,
        how=how,
    )
    assert Counter(joined_df.collect()) == Counter(
        df.join(counts_df, "key", how).collect()
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "50")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(3_000).selectExpr("id", "IF(id < 1000, 0, id) AS key")
    joined_df = frames.salted_join(
        df, df.groupBy("key").count(), ["key"], members="count", spread_by="id"
    )
    partitions_pdf = joined_df.select(
        "key", spark_partition_id().alias("task")
    ).toPandas()
    assert partitions_pdf.task[partitions_pdf.key == 0].value_counts().max() < 150


def test_broadcast_hint_applies_only_to_small_tables(spark):
    df = spark.range(10)
    assert frames.broadcast_if_small(df, 8) is not df
    assert frames.broadcast_if_small(df, frames.MAX_BROADCAST_BYTES) is df
