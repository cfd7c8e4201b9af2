"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    crc32,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

MAX_BROADCAST_BYTES = 8 << 20
MAX_BATCH_BYTES = 4 << 20
ROW_KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"
ROW_KEY_BYTES = 64

_SPLITS_PER_PARTITION = 4


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Spark's default suits narrow rows. With text columns it uses hundreds of megabytes of off-heap memory per core.
    The config is read at query execution time, so it must remain set on the session.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, MAX_BATCH_BYTES)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    rows: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the given fields of ``struct_col`` as top-level columns, evaluating the struct once."""
    temp_col = unique_column_name(rows, "result")
    return (
        rows.withColumn(temp_col, struct_col)
        .withColumns({name: col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def row_key() -> Column:
    """Build a key that distinguishes documents even with duplicate or null ids. It sorts by id, nulls last."""
    doc_id = col("doc_id").cast("bigint")
    text_hash = xxhash64("text", isnull("text"))
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def broadcast_if_small(rows: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to materialized ``rows`` if their estimated size is at most ``MAX_BROADCAST_BYTES``.

    Larger inputs fall back to a shuffle join. Use ``salted_join`` if the join keys may be skewed.
    """
    total_bytes = rows.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(rows) if total_bytes <= MAX_BROADCAST_BYTES else rows


def num_balanced_splits(rows: DataFrame) -> int:
    """Return the number of equal splits needed for hash partitioning to balance the shuffle partitions."""
    return _SPLITS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def salted_join(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    *,
    members: str,
    spread_by: str,
    row_bytes: Column | int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to materialized ``groups``, salting skewed keys based on the row counts in column ``members``.

    Groups larger than one split (see ``num_balanced_splits``) are salted with a hash of ``spread_by``. There are
    fewer hot keys than splits, so their list is broadcast. If ``row_bytes`` is given and ``groups`` is small enough,
    a plain broadcast join is used instead.
    """
    total_rows, total_bytes = groups.agg(
        F.sum(members), F.sum(lit(0 if row_bytes is None else row_bytes))
    ).first()
    if row_bytes is not None and (total_bytes or 0) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(groups), list(keys), how)
    num_salts = greatest(
        lit(1),
        ceil(col(members) / max(1, (total_rows or 0) / num_balanced_splits(rows))),
    )
    hot_keys = (
        groups.where(num_salts > 1).select(*keys, num_salts.alias("_parts")).distinct()
    )
    salt = pmod(xxhash64(spread_by), coalesce("_parts", lit(1)))
    salted_rows = rows.join(broadcast(hot_keys), list(keys), "left").withColumn(
        "_part", salt
    )
    replicated_groups = groups.withColumn(
        "_part", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_groups, [*keys, "_part"], how).drop(
        "_parts", "_part"
    )


def lookup_texts(documents: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return ``row`` and ``text`` once for each distinct ``row`` key in materialized ``lookup_keys``."""
    keys = broadcast_if_small(lookup_keys.select("row").distinct(), ROW_KEY_BYTES)
    return (
        documents.select(row_key().alias("row"), "text")
        .join(keys, "row", "left_semi")
        .dropDuplicates(["row"])
    )


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``folds``, equals ``fold``. False for a null id."""
    return coalesce(crc32(col(id_column).cast("string")) % folds == fold, lit(False))
