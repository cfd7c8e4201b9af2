"""Benchmark decontamination: detect exact and edited copies of benchmark items by seed-and-extend alignment.

1. Compute the document frequency of the items' word n-grams and select the rare ones as seeds.
2. Join the documents' n-grams to the seeds. The tokens around any seed hit form a candidate passage.
3. Score each passage against its item with Smith-Waterman alignment.

Both corpus scans use a Bloom filter to drop n-grams that occur in no item, so only hits are shuffled.
Matching ignores case and punctuation.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    size,
    struct,
    xxhash64,
)

from laytime.llm.alignment import GAP, MATCH, align
from laytime.llm.bloom import BloomFilter
from laytime.llm.frames import (
    MAX_BATCH_BYTES,
    ROW_KEY_BYTES,
    ROW_KEY_TYPE,
    broadcast_if_small,
    salted_join,
    row_key,
    lookup_texts,
    unique_column_name,
)
from laytime.llm.text import (
    Ragged,
    iter_code_point_slices,
    hash_ngrams,
    apply_text_udf,
    to_struct_array,
    tokenize,
)
from laytime.session import materialize

_ALIGNMENT_COLS = ("item", "item_id", "item_words", "score", "span_start", "span_end")
# Maximum ratio of alignment length to item length. Beyond it, gap penalties exceed the best possible score.
_MAX_SPAN_RATIO = 1 + MATCH // -GAP
# Floor on the document frequency cutoff. Without it, a leak in a small corpus would make its own n-grams too common.
_MIN_DOC_FREQ_CUTOFF = 100


@dataclass(frozen=True)
class Decontaminator:
    """Detects benchmark contamination using configurable seed and match thresholds.

    An n-gram of ``seed_words`` words is excluded as a seed if it occurs in more than ``max_seed_share`` of the
    documents, unless the absolute count is low. To avoid missing widespread leaks, at most the most frequent quarter
    of an item's n-grams is excluded, and never the rarest of four consecutive ones. Every item keeps at least two
    seeds. Items are matched independently: a passage shared by several items matches each of them.

    A passage matches if it scores at least as high as an exact run of ``min_similarity`` of the item's words. That
    threshold is at least ``min_words`` (or the full length of a shorter item) and at most ``enough_words``. Detection
    requires one intact seed, so a rewrite that breaks them all, e.g. by replacing every third word, is missed.

    Null items and items with fewer than ``seed_words`` words never match. Items with identical tokens are
    deduplicated, keeping the smallest id. Null and empty documents are clean, and long documents are not
    truncated. Documents are keyed by id and text, so ids may be duplicated or null.
    """

    seed_words: int = 3
    max_seed_share: float = 0.001
    min_similarity: float = 0.4
    min_words: int = 8
    enough_words: int = 20

    def matches(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the best match for each document and item, breaking ties by earliest position.

        Columns: ``doc_id``, ``item_id``, the alignment ``score``, ``similarity`` (the score as a fraction of the
        maximum), and the zero-based character offsets ``span_start`` (inclusive) and ``span_end`` (exclusive).
        """
        return self._copies(documents, benchmark).select("row.doc_id", "*").drop("row")

    def flag(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per input row with ``doc_id``, ``contaminated``, the number of matched ``items``,
        and the closest match as in ``matches``. Clean documents have similarity 0 and a null ``item_id``.
        """
        closest = min_by(
            struct("*"), struct(-col("similarity"), "item_id", "span_start")
        )
        matches = self._copies(documents, benchmark)
        match_summary = materialize(
            matches.groupBy("row").agg(
                count("*").alias("items"), closest.alias("closest")
            )
        )
        joined = documents.select(row_key().alias("row")).join(
            match_summary, "row", "left"
        )
        return joined.selectExpr(
            "row.doc_id",
            "items IS NOT NULL AS contaminated",
            "coalesce(items, 0) AS items",
            "coalesce(closest.similarity, 0) AS similarity",
            "closest.item_id",
            "closest.span_start",
            "closest.span_end",
        )

    def keep_clean(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the documents that match no benchmark item, preserving the input schema."""
        join_key = unique_column_name(documents, "row")
        contaminated = materialize(
            self._copies(documents, benchmark)
            .select(col("row").alias(join_key))
            .distinct()
        )
        return documents.join(
            broadcast_if_small(contaminated, ROW_KEY_BYTES),
            row_key() == col(join_key),
            "left_anti",
        )

    def _copies(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        items = self._items(benchmark)
        passages = materialize(self._passages(documents, self._seeds(documents, items)))
        item_tokens = materialize(
            passages.groupBy("item").count().join(items.drop("grams"), "item")
        )
        row_bytes = 8 * size("words") + ROW_KEY_BYTES
        candidates = salted_join(
            passages,
            item_tokens,
            ["item"],
            members="count",
            spread_by="row",
            row_bytes=row_bytes,
        )
        task = struct("item", "item_id", "words", "start", "end")
        # A document can have candidates for every item, so bucket its passages into several rows to limit row size.
        num_buckets = (
            1 + (item_tokens.agg(F.sum(row_bytes)).first()[0] or 0) // MAX_BATCH_BYTES
        )
        bucketed = candidates.repartition("row").groupBy(
            "row", pmod("item", lit(num_buckets)).alias("part")
        )
        tasks = bucketed.agg(collect_list(task).alias("passages")).drop("part")
        columns_ddl = ", ".join(f"{name} bigint" for name in _ALIGNMENT_COLS)
        aligned = (
            lookup_texts(documents, passages)
            .join(tasks, "row")
            .mapInArrow(_align_batches, f"row {ROW_KEY_TYPE}, {columns_ddl}")
        )

        length = col("item_words")
        threshold = least(
            length,
            lit(self.enough_words),
            greatest(self.min_similarity * length, lit(self.min_words)),
        )
        best = min_by(
            struct(*_ALIGNMENT_COLS), struct(-col("score"), "span_start", "span_end")
        ).alias("best")
        matches = (
            aligned.where(col("score") >= MATCH * threshold)
            .groupBy("row", "item")
            .agg(best)
            .select("row", "best.*")
        )
        similarity = (col("score") / (MATCH * length)).alias("similarity")
        return matches.select(
            "row", "item_id", "score", similarity, "span_start", "span_end"
        )

    def _items(self, benchmark: DataFrame) -> DataFrame:
        """Tokenize and deduplicate items, returning ``item`` (a hash), ``item_id``, ``words`` and ``grams``."""

        def tokenize_items(code_points: Ragged) -> pa.StructArray:
            hashes = tokenize(code_points).hashes
            return to_struct_array(
                words=hashes.to_arrow(),
                grams=hash_ngrams(hashes, self.seed_words).to_arrow(),
            )

        tokens_col = apply_text_udf(
            tokenize_items, "words array<bigint>, grams array<bigint>"
        )
        tokenized = benchmark.select(
            col("item_id").cast("bigint"), tokens_col.alias("parts")
        )
        items = tokenized.groupBy("parts.words", "parts.grams").agg(
            F.min("item_id").alias("item_id")
        )
        return materialize(items.withColumn("item", xxhash64("words")))

    def _seeds(self, documents: DataFrame, items: DataFrame) -> DataFrame:
        """Return each seed ``gram`` with its ``items`` and the number of item-document ``pairs`` it produces."""
        exploded = items.select(
            "item",
            size("words").alias("length"),
            posexplode("grams").alias("offset", "gram"),
        )
        ngrams = materialize(
            exploded.groupBy("item", "length", "gram").agg(
                F.min("offset").alias("offset")
            )
        )

        hits = documents.select(
            self._hits(BloomFilter.of(ngrams, "gram")).alias("hits")
        )
        corpus_ngrams = hits.selectExpr(
            "explode(array_distinct(hits.gram)) AS gram", "1 AS documents"
        )
        by_ngram = corpus_ngrams.unionByName(
            ngrams.selectExpr("gram", "0 AS documents")
        ).groupBy("gram")
        doc_freqs = materialize(by_ngram.agg(F.sum("documents").alias("documents")))

        item_window = Window.partitionBy("item")
        rank = row_number().over(item_window.orderBy("documents", "gram"))
        is_rare = col("documents") <= max(
            _MIN_DOC_FREQ_CUTOFF, self.max_seed_share * documents.count()
        )
        offset_window = item_window.orderBy("offset")
        with_freqs = ngrams.join(doc_freqs, "gram").withColumn(
            "lowest", F.min("documents").over(offset_window.rowsBetween(0, 3))
        )
        is_local_min = col("documents") <= F.max("lowest").over(
            offset_window.rowsBetween(-3, 0)
        )
        is_seed = (
            (rank <= 2)
            | is_rare
            | is_local_min
            | (rank <= 0.75 * count("*").over(item_window))
        )
        seeds = with_freqs.withColumn("is_seed", is_seed).where("is_seed")
        seed_items = collect_list(struct("item", "length")).alias("items")
        return materialize(
            seeds.groupBy("gram").agg(seed_items, F.sum("documents").alias("pairs"))
        )

    def _passages(self, documents: DataFrame, seeds: DataFrame) -> DataFrame:
        """Return candidate passages as token ranges ``[start, end)`` around each item's seed hits.

        The margin covers every alignment that passes through a seed. Nearby hits are merged into one passage.
        """
        doc_hits = documents.select(
            row_key().alias("row"),
            self._hits(BloomFilter.of(seeds, "gram")).alias("hits"),
        )
        hits = doc_hits.select("row", inline("hits"))
        row_bytes = ROW_KEY_BYTES * size("items")
        hits = salted_join(
            hits, seeds, ["gram"], members="pairs", spread_by="row", row_bytes=row_bytes
        )
        position = col("place")
        margin = _MAX_SPAN_RATIO * col("length")
        banded = hits.select("row", "place", inline("items")).withColumn(
            "band", floor(position / margin)
        )
        start = greatest(lit(0), F.min(position - margin))
        end = F.max(position + margin)
        return (
            banded.groupBy("row", "item", "band")
            .agg(start.alias("start"), end.alias("end"))
            .drop("band")
        )

    def _hits(self, bloom_filter: BloomFilter) -> Column:
        """Return the text's n-grams that pass ``bloom_filter``, each with its first token's index as ``place``."""

        def find_hits(code_points: Ragged) -> pa.ListArray:
            ngrams = hash_ngrams(tokenize(code_points).hashes, self.seed_words)
            indices = Ragged(np.arange(len(ngrams.values)), ngrams.offsets).where(
                bloom_filter.may_hold(ngrams.values)
            )
            hits = to_struct_array(
                gram=ngrams.values[indices.values],
                place=indices.values - ngrams.offsets[indices.owners()],
            )
            return pa.ListArray.from_arrays(indices.offsets.astype(np.int32), hits)

        return apply_text_udf(find_hits, "array<struct<gram: bigint, place: bigint>>")


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align each document's candidate passages with their items."""
    for batch in batches:
        row_indices, results = [], []
        for row_idx, (hashes, starts, ends) in enumerate(
            _tokenize_with_offsets(batch["text"])
        ):
            for passage in batch["passages"][row_idx].values:
                item_tokens = passage["words"].values.to_numpy()
                offset = passage["start"].as_py()
                score, start, end = align(
                    item_tokens, hashes[offset : passage["end"].as_py()]
                )
                span = starts[offset + start], ends[offset + end - 1]
                row_indices.append(row_idx)
                results.append(
                    (
                        passage["item"].as_py(),
                        passage["item_id"].as_py(),
                        len(item_tokens),
                        score,
                        *span,
                    )
                )
        columns = [
            pa.array(column, pa.int64()) for column in zip(*results, strict=True)
        ]
        yield pa.record_batch(
            [batch["row"].take(row_indices), *columns], ["row", *_ALIGNMENT_COLS]
        )


def _tokenize_with_offsets(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each text's token hashes with their start and end character offsets."""
    for code_points in iter_code_point_slices(texts):
        tokens = tokenize(code_points)
        for text_idx, base_offset in enumerate(code_points.offsets[:-1] + 1):
            token_slice = slice(*tokens.hashes.offsets[text_idx : text_idx + 2])
            yield tokens.hashes[text_idx], tokens.starts[
                token_slice
            ] - base_offset, tokens.ends[token_slice] - base_offset
