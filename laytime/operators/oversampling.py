"""Synthetic minority oversampling (SMOTE; Chawla et al., 2002) of encoded training rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from laytime.operators.groups import look_up
from laytime.operators.neighbours import NeighbourIndex
from laytime.operators.splits import SEED, number_within_class
from laytime.session import materialize, run_concurrently
from laytime.sources.tables import create_small_table

NEIGHBOURS = 5
_ROWS_PER_TASK, _MIN_POPULAR_DRAWS = 32_768, 64
_SYNTHETIC_SCHEMA = "shipment_id bigint, base_id bigint, neighbour_id bigint, fraction double, delayed int, features array<double>"


def filter_minority_class(train: DataFrame, on_time: int, delayed: int) -> DataFrame:
    """Return the minority class rows, given both class counts. Ties select the delayed class."""
    return train.where(f"delayed = {int(delayed <= on_time)}").select(
        "shipment_id", "delayed", "features"
    )


def find_minority_neighbours(train: DataFrame, on_time: int, delayed: int) -> DataFrame:
    """Find each minority row's nearest neighbours within its class, excluding itself."""
    if min(on_time, delayed) < 2:
        return create_small_table(
            train.sparkSession,
            [],
            "shipment_id bigint, rank int, neighbour_id bigint, distance double",
        )
    minority = filter_minority_class(train, on_time, delayed)
    return NeighbourIndex.build(minority, NEIGHBOURS).search(
        minority, exclude_self=True
    )


def generate_synthetic_rows(
    train: DataFrame, on_time: int, delayed: int, seed: int = SEED
) -> DataFrame:
    """Generate rows to balance the classes by interpolating between minority rows and their neighbours.

    Every random draw is a hash of the row number, so task retries produce the same rows. ``shipment_id``
    is derived the same way and is used only to seed per-row sampling during training.
    """
    spark = train.sparkSession
    minority_size = min(on_time, delayed)
    if minority_size < 2 or on_time == delayed:
        return create_small_table(spark, [], _SYNTHETIC_SCHEMA)
    minority = filter_minority_class(train, on_time, delayed)
    draws = spark.range(abs(on_time - delayed)).selectExpr(
        f"xxhash64({seed}, 'row', id) AS draw_id",
        f"pmod(xxhash64({seed}, 'base', id), {minority_size}) AS number",
        f"int(pmod(xxhash64({seed}, 'neighbour', id), {min(NEIGHBOURS, minority_size - 1)})) + 1 AS rank",
        f"shiftrightunsigned(xxhash64({seed}, 'fraction', id), 11) / {2**53} AS fraction",
    )
    numbered = number_within_class(minority.drop("features"), minority_size)
    base_rows, index = run_concurrently(
        spark,
        lambda: materialize(numbered.join(draws, "number").drop("number", "delayed")),
        lambda: NeighbourIndex.build(minority, NEIGHBOURS),
    )
    # Bound the partition size for the feature joins. The base and neighbour joins reuse the same shuffle.
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        minority_size // _ROWS_PER_TASK,
    )
    features_by_id = minority.drop("delayed").repartition(num_partitions, "shipment_id")
    # Search for neighbours of the sampled base rows only.
    queries = features_by_id.join(
        base_rows.select("shipment_id")
        .repartition(num_partitions, "shipment_id")
        .distinct(),
        "shipment_id",
    )
    neighbours = index.search(queries, exclude_self=True).drop("distance")
    pairs = materialize(
        base_rows.join(neighbours, ["shipment_id", "rank"]).drop("rank")
    )
    pairs_with_target = _join_neighbour_features(
        pairs, features_by_id, num_partitions
    ).repartition(num_partitions, "shipment_id")
    return pairs_with_target.join(features_by_id, "shipment_id").selectExpr(
        "draw_id AS shipment_id",
        "shipment_id AS base_id",
        "neighbour_id",
        "fraction",
        f"{int(delayed <= on_time)} AS delayed",
        "zip_with(features, target, (start, stop) -> start + fraction * (stop - start)) AS features",
    )


def _join_neighbour_features(
    pairs: DataFrame, features_by_id: DataFrame, num_partitions: int
) -> DataFrame:
    """Add the neighbour's features as ``target``. Salting adds a shuffle, so it is used only if the join key is skewed."""
    targets = features_by_id.selectExpr(
        "shipment_id AS neighbour_id", "features AS target"
    )
    max_draws, total_draws = (
        pairs.groupBy("neighbour_id")
        .count()
        .selectExpr("max(count)", "sum(count)")
        .first()
    )
    if total_draws and max_draws > max(
        _MIN_POPULAR_DRAWS, min(_ROWS_PER_TASK, total_draws // num_partitions // 4)
    ):
        return look_up(pairs, targets, ["neighbour_id"], spread_by="draw_id")
    return pairs.repartition(num_partitions, "neighbour_id").join(
        targets, "neighbour_id"
    )


def append_synthetic_rows(train: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Union the original and synthetic rows, adding an ``is_synthetic`` flag."""
    columns = ("shipment_id", "delayed", "features")
    return train.selectExpr(*columns, "false AS is_synthetic").union(
        synthetic.selectExpr(*columns, "true")
    )


def balance_report(balanced: DataFrame) -> DataFrame:
    """Report total and per-class row counts before and after oversampling."""
    counts = balanced.agg(
        expr("count_if(delayed = 0 AND NOT is_synthetic) AS on_time_before"),
        expr("count_if(delayed = 1 AND NOT is_synthetic) AS delayed_before"),
        expr("count_if(delayed = 0) AS on_time_after"),
        expr("count_if(delayed = 1) AS delayed_after"),
    )
    stack_expr = "stack(2, 'before', on_time_before, delayed_before, 'after', on_time_after, delayed_after)"
    return counts.selectExpr(
        f"{stack_expr} AS (stage, on_time_rows, delayed_rows)"
    ).selectExpr("*", "on_time_rows + delayed_rows AS total_rows")
