"""Bounded samples of labelled texts for training classifiers. Scoring always covers every row."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from laytime.llm.text import Ragged
from laytime.session import materialize


@dataclass(frozen=True)
class SampleLimits:
    """The maximum document count and total text size, in bytes, of a training sample."""

    documents: int
    text_bytes: int


def hash_uniform(*columns: Column | str) -> Column:
    """Return a deterministic pseudorandom value in [0, 1) by hashing ``columns``."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    class_size: Column | None = None,
) -> DataFrame:
    """Sample full texts by hash within ``limits``, returning them with their labels and a ``draw`` sort key.

    ``labels`` has ``doc_id`` and the label columns. If ``class_size``, an expression over those columns, is
    given, the sample is class-balanced. Rows with a null id or label are dropped, and the rest are deduplicated
    on text and labels. Any single text over the byte limit is skipped. The result does not include ids.
    """
    label_cols = [name for name in labels.columns if name != "doc_id"]
    valid_labels = (
        labels.dropna()
        .distinct()
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # Approximate each row's rank in a random ordering of its class, so only the lowest ranks need sorting.
    rank = hash_uniform("doc_id") * (
        valid_labels.count() if class_size is None else class_size
    )
    sampled_labels = broadcast(
        valid_labels.where(rank <= 2 * limits.documents + 100)
        .orderBy(rank, *label_cols)
        .limit(limits.documents)
    )

    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        sampled_labels, "doc_id"
    )
    candidates = texts.select(
        "text",
        *label_cols,
        xxhash64("text", *label_cols).alias("draw"),
        octet_length("text").alias("size")
    )
    candidates = materialize(
        candidates.where(col("size") <= limits.text_bytes).dropDuplicates(["draw"])
    )

    sizes = candidates.select("draw", "size").orderBy("draw").limit(limits.documents)
    cumulative_sizes = sizes.withColumn(
        "filled", F.sum("size").over(Window.orderBy("draw"))
    )
    cutoff_key = (
        cumulative_sizes.where(col("filled") <= limits.text_bytes)
        .agg(F.max("draw"))
        .first()[0]
    )
    return candidates.where(col("draw") <= lit(cutoff_key)).drop("size")


def collect_sample(
    sample: DataFrame, *columns: Column | str
) -> list[np.ndarray | Ragged]:
    """Collect columns of a ``sample_labelled_documents`` result in ``draw`` order, then free the Arrow copy."""
    sort_keys, *arrow_columns = sample.select("draw", *columns).toArrow().columns
    order = np.argsort(sort_keys.to_numpy())
    sorted_columns = [_reorder_column(column, order) for column in arrow_columns]
    del sort_keys, arrow_columns
    pa.default_memory_pool().release_unused()
    return sorted_columns


def _reorder_column(column: pa.ChunkedArray, order: np.ndarray) -> np.ndarray | Ragged:
    if not pa.types.is_list(column.type):
        return column.to_numpy()[order]
    lists = [
        chunk[row]
        for chunk in map(Ragged.of_arrow, column.chunks)
        for row in range(len(chunk))
    ]
    values = np.concatenate(
        [Ragged.of_arrow(column[:0]).values, *(lists[row] for row in order)]
    )
    return Ragged.of_sizes(values, np.fromiter(map(len, lists), np.int64)[order])
