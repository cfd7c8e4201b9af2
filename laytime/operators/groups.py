"""Per-group aggregations and joins that stay parallel under data skew."""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_or,
    broadcast,
    col,
    desc,
    expr,
    pmod,
    shiftright,
    xxhash64,
)

from laytime.session import materialize

MAX_BROADCAST_ROWS = 100_000
_SALTS_PER_PARTITION = 4


def get_latest_records(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the latest record per key by ``order``. Partial aggregation shuffles one row per key per task."""
    value_cols = [name for name in rows.columns if name != key]
    latest = expr(
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order)})) AS _winner"
    )
    return rows.groupBy(key).agg(latest).select(key, "_winner.*")


def limit_duplicates(
    rows: DataFrame, value: str, order: str, max_rows: int
) -> DataFrame:
    """Keep the first ``max_rows`` rows by ``order`` for each distinct value of the wide column ``value``.

    Hashes are counted first so that only rows with over-limit values are shuffled. If there are too many
    such hashes to broadcast, all rows are shuffled.
    """
    value_hash = xxhash64(value)
    frequent_hashes = (
        rows.groupBy(value_hash.alias("_digest"))
        .count()
        .where(f"count > {max_rows}")
        .select("_digest")
    )
    row_number_expr = f"row_number() OVER (PARTITION BY xxhash64({value}), {value} ORDER BY {order}) AS _place"

    def drop_excess_rows(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr("*", row_number_expr)
            .where(f"_place <= {max_rows}")
            .drop("_place")
        )

    collected = _collect_if_broadcastable(frequent_hashes)
    if collected is None:
        return drop_excess_rows(rows)
    if not collected.num_rows:
        return rows
    join_args = _broadcast(collected, like=frequent_hashes), value_hash == col(
        "_digest"
    )
    return rows.join(*join_args, "left_anti").union(
        drop_excess_rows(rows.join(*join_args, "left_semi"))
    )


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``rows`` to a large ``table`` with unique keys, salting to handle skewed or null join keys.

    Only matching table rows are replicated, and only to the salts that occur with their key.
    """
    salted = _with_salt(rows, spread_by)
    salted_lookup = salted.select(*keys, "salt").distinct().join(table, list(keys))
    return salted.join(salted_lookup, [*keys, "salt"], "left").drop("salt")


def build_summary_joiner(
    summary: DataFrame, keys: Sequence[str], spread_by: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that left-joins a one-row-per-group ``summary``, broadcast if small and salted otherwise."""
    collected = _collect_if_broadcastable(summary)
    if collected is None:
        return lambda rows: look_up(rows, summary, keys, spread_by)
    return lambda rows: rows.join(
        _broadcast(collected, like=summary), list(keys), "left"
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``rows`` to ``summary`` using ``build_summary_joiner``."""
    return build_summary_joiner(summary, keys, spread_by)(rows)


def prefilter_by_join_key(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter a large ``table`` at scan time, without shuffling it, before a join on an integer key.

    The key range of ``rows`` enables file skipping. Scanned rows are then checked against a bitmap of the
    keys modulo its fixed size, so the false positive rate grows with the number of keys.
    """
    slot = pmod(shiftright(key, 6), MAX_BROADCAST_ROWS)
    bit_mask = expr(f"shiftleft(1L, int({key} & 63))")
    key_bounds = F.min(key).alias("_low"), F.max(key).alias("_high")
    bitmap = (
        rows.dropna(subset=key)
        .groupBy(slot.alias("_slot"))
        .agg(bit_or(bit_mask).alias("_bits"), *key_bounds)
    )
    collected = bitmap.toArrow()
    in_range = table.where(
        col(key).between(
            pc.min(collected["_low"]).as_py(), pc.max(collected["_high"]).as_py()
        )
    )
    is_bit_set = (slot == col("_slot")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return in_range.join(_broadcast(collected, like=bitmap), is_bit_set, "left_semi")


def with_group_size(
    rows: DataFrame, keys: Sequence[str], name: str, spread_by: str
) -> DataFrame:
    """Add each group's row count as column ``name``. The ``keys`` must be non-null."""
    salted = _with_salt(rows, spread_by)
    partial_counts = salted.groupBy(*keys, "salt").count()
    totals = partial_counts.selectExpr(
        *keys, "salt", f"sum(count) OVER (PARTITION BY {', '.join(keys)}) AS {name}"
    )
    return salted.join(totals, [*keys, "salt"]).drop("salt")


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    counts: Sequence[str],
    *,
    descending: bool = False,
) -> DataFrame:
    """Compute cumulative sums by ``order`` within each group.

    The ``keys`` must be non-null, and rows must be unique on ``keys`` and ``order`` together. For each
    column in ``counts``, this adds ``running_<name>`` (including the current row), ``total_<name>``
    (the group total) and ``next_<name>`` (the next row's value).

    A window partitioned only by the keys would sort a whole group in one task. Instead, rows are
    range-partitioned evenly, and each partition's local sums are offset by the preceding partitions' totals.
    The partitioning is materialized because its bounds are sampled, and both uses must see the same ones.
    """
    direction, first_agg = ("DESC", "max_by") if descending else ("ASC", "min_by")
    range_partitioned = rows.repartitionByRange(
        *keys, desc(order) if descending else asc(order)
    )
    partitioned = materialize(
        range_partitioned.selectExpr("*", "spark_partition_id() AS _slice")
    )

    group_window = f"PARTITION BY {', '.join(keys)}"
    offset_window = f"{group_window} ORDER BY _slice"
    local_window = f"{group_window}, _slice ORDER BY {order} {direction}"
    agg_exprs = []
    offset_exprs = []
    local_exprs = []
    output_exprs = []
    for name in counts:
        agg_exprs += [
            f"sum({name}) AS _sum_{name}",
            f"{first_agg}({name}, {order}) AS _first_{name}",
        ]
        offset_exprs += [
            f"sum(_sum_{name}) OVER ({offset_window}) - _sum_{name} AS _before_{name}",
            f"lead(_first_{name}) OVER ({offset_window}) AS _after_{name}",
            f"sum(_sum_{name}) OVER ({group_window}) AS total_{name}",
        ]
        local_exprs += [
            f"sum({name}) OVER ({local_window} ROWS UNBOUNDED PRECEDING) AS _running_{name}",
            f"lead({name}) OVER ({local_window}) AS _next_{name}",
        ]
        output_exprs += [
            f"_before_{name} + _running_{name} AS running_{name}",
            f"coalesce(_next_{name}, _after_{name}) AS next_{name}",
            f"total_{name}",
        ]

    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*map(expr, agg_exprs))
        .selectExpr(*keys, "_slice", *offset_exprs)
    )
    collected = _collect_if_broadcastable(offsets)
    if collected is not None:
        # Hash partitioning on so few values would cause skew, so give each _slice its own partition.
        partitioned = partitioned.repartitionById(
            max(1, partitioned.rdd.getNumPartitions()), "_slice"
        )
        offsets = _broadcast(collected, like=offsets)
    return (
        partitioned.selectExpr("*", *local_exprs)
        .join(offsets, [*keys, "_slice"])
        .selectExpr(*rows.columns, *output_exprs)
    )


def group_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values, for any number and size of groups."""
    value_counts = rows.where(f"{value} IS NOT NULL").groupBy(*keys, value).count()
    lower_median = f"min(IF(2 * running_count >= total_count, {value}, NULL))"
    upper_median = f"min(IF(2 * running_count > total_count, {value}, NULL))"
    cumulative_counts = running_totals(value_counts, keys, value, ["count"])
    return cumulative_counts.groupBy(*keys).agg(
        expr(f"({lower_median} + {upper_median}) / 2 AS median")
    )


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    """Add a ``salt`` hashed from ``spread_by`` to distribute a hot key across all shuffle partitions."""
    num_salts = _SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return rows.selectExpr("*", f"pmod(xxhash64({spread_by}), {num_salts}) AS salt")


def _collect_if_broadcastable(rows: DataFrame) -> pa.Table | None:
    """Collect ``rows`` as an Arrow table, or return ``None`` if there are too many to broadcast."""
    head = rows.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    return head if head.num_rows <= MAX_BROADCAST_ROWS else None


def _broadcast(arrow_table: pa.Table, like: DataFrame) -> DataFrame:
    return broadcast(like.sparkSession.createDataFrame(arrow_table, like.schema))
