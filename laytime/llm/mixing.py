"""Mix sources to target weights with exact word counts, using only DataFrame functions.

Each document gets a pseudorandom hash sort key. Within each source, documents are range-partitioned and
sorted by that key, and a prefix sum of their sizes locates the cutoff for the source's budget. If the budget
exceeds the source's size, the source is first repeated for full epochs. Only keys and sizes are sorted: a
second scan selects the texts by comparing each key with its source's cutoff.

A word is a run of characters other than ASCII whitespace. A null source is treated as a regular source, and
a null or blank text has size 0. Duplicate rows count as separate documents.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_extract_all,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from laytime.llm.frames import num_balanced_splits, salted_join
from laytime.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
_SPACED_WORD = rf"\G[\x20\x09-\x0D]*+{WORD}"
_WORDS_TAKEN_EXPR = "epochs * size + least(size, greatest(rest - before, 0))"


def with_size_and_sort_key(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Add each document's word count (``size``) and its hash sort key within its source (``draw``)."""
    size = coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("bigint")
    return documents.withColumns(
        {"size": size, "draw": xxhash64(lit(seed), "doc_id", "text")}
    )


def cyclic_weights(
    documents: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = (
        documents.select("source")
        .distinct()
        .repartitionByRange(asc_nulls_last("source"))
    )
    # Range boundaries are sampled, so materialize to ensure both consumers see the same partitions.
    partitioned = materialize(sources.withColumn("range", spark_partition_id()))
    # There is only one offset per partition, so a single-task window and a broadcast are safe.
    counts = partitioned.groupBy("range").count()
    offsets = counts.select(
        "range",
        (F.sum("count").over(Window.orderBy("range")) - col("count")).alias("shift"),
    )
    index = (
        col("shift")
        + row_number().over(
            Window.partitionBy("range").orderBy(asc_nulls_last("source"))
        )
        - 1
    )
    weight = lit([float(weight) for weight in cycle])[(index % len(cycle)).cast("int")]
    return partitioned.join(broadcast(offsets), "range").select(
        "source", weight.alias("weight")
    )


def allocate_words(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return the mix plan: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and words ``taken``.

    A fraction ``share`` of all words is split across sources by ``weight``. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed by weight. A source without a
    positive weight gets nothing, and multiple weights for one source are summed. Per source, ``taken`` sums
    to the rounded target, with at most one document truncated. Empty input produces an empty plan.
    """
    doc_sizes = _materialize_sizes(documents, seed)
    plan = _join_sources(
        _with_prefix_sum(doc_sizes),
        _compute_budgets(doc_sizes, weights, share, max_epochs),
    )
    return plan.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        f"{_WORDS_TAKEN_EXPR} AS taken",
    )


def build_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Build the corpus planned by ``allocate_words``: one row per document per ``epoch`` (1-based), with ``words``.

    A partially allocated document has its ``text`` truncated after the last allocated word. Documents with
    no allocation are dropped. Other columns are unchanged, and row order is not guaranteed.
    """
    doc_sizes = _materialize_sizes(documents, seed)
    cutoffs = _compute_cutoffs(
        doc_sizes, _compute_budgets(doc_sizes, weights, share, max_epochs)
    )
    other_columns = [
        col(f"`{name.replace('`', '``')}`")
        for name in documents.columns
        if name.lower() != "text"
    ]
    packed = documents.select(
        "doc_id", _source_key(), "text", struct(*other_columns).alias("others")
    )
    allocated = _apply_cutoffs(with_size_and_sort_key(packed, seed), cutoffs).where(
        "taken > 0"
    )
    exploded = allocated.withColumn(
        "epoch", explode(expr("sequence(1, int(ceil(taken / size)))"))
    )
    exploded = exploded.withColumn(
        "words", expr("least(size, taken - (epoch - 1) * size)")
    )
    truncated = array_join(
        F.slice(
            regexp_extract_all("text", lit(_SPACED_WORD), 0), 1, expr("int(words)")
        ),
        "",
    )
    text = when(col("words") < col("size"), truncated).otherwise(col("text"))
    output_names = [
        name for name in documents.columns if name.lower() not in ("epoch", "words")
    ]
    columns = [
        (text if name.lower() == "text" else col("others")[name]).alias(name)
        for name in output_names
    ]
    return exploded.select(*columns, "epoch", "words")


def _source_key() -> Column:
    """Return the null-safe join key ``of``, which wraps the source in a struct."""
    return struct(col("source").alias("source")).alias("of")


def _materialize_sizes(documents: DataFrame, seed: int) -> DataFrame:
    return materialize(
        with_size_and_sort_key(documents, seed).select(
            "doc_id", "source", "size", "draw"
        )
    ).select("*", _source_key())


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    row_bytes = 128 + coalesce(octet_length("of.source"), lit(0))
    return salted_join(
        df, sources, ["of"], members="documents", spread_by="draw", row_bytes=row_bytes
    )


def _with_prefix_sum(df: DataFrame) -> DataFrame:
    """Add the exclusive prefix sum ``before`` to a materialized DataFrame, using per-range sums plus offsets."""
    # The keys are uniform, so their leading bits split each source into balanced ranges without sampling.
    bucketed = df.withColumn(
        "range", shiftright("draw", 64 - num_balanced_splits(df).bit_length())
    )
    totals = bucketed.groupBy("of", "range").agg(F.sum("size").alias("size"))
    offset = F.sum("size").over(Window.partitionBy("of").orderBy("range")) - col("size")
    with_offsets = bucketed.join(
        totals.select("of", "range", offset.alias("shift")), ["of", "range"]
    )
    window = (
        Window.partitionBy("of", "range")
        .orderBy("draw", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("shift") + F.sum("size").over(window) - col("size")
    return with_offsets.withColumn("before", prefix_sum).drop("range", "shift")


def _compute_cutoffs(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return each non-empty source's cutoff key ``cut``, its row count ``copies`` and remaining budget ``rest``."""
    keys = materialize(
        doc_sizes.groupBy("of", "draw").agg(
            F.sum("size").alias("size"), count("*").alias("copies")
        )
    )
    cutoffs = _join_sources(_with_prefix_sum(keys), budgets).where(
        "before <= rest AND rest < before + size"
    )
    return materialize(
        cutoffs.selectExpr(
            "of",
            "documents",
            "epochs",
            "draw AS cut",
            "copies",
            "rest - before AS rest",
        )
    )


def _apply_cutoffs(documents: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``taken``. Duplicate rows at a cutoff get unique keys and their own prefix sum to break the tie."""
    last_epoch_expr = (
        "CASE WHEN draw < cut THEN size WHEN draw = cut THEN rest ELSE 0 END"
    )
    allocated = _join_sources(documents, cutoffs).withColumn(
        "taken", expr(f"epochs * size + {last_epoch_expr}")
    )
    if cutoffs.where("copies > 1").isEmpty():
        return allocated
    is_tied = expr("draw = cut AND copies > 1")
    rekeyed = materialize(
        allocated.where(is_tied).withColumn(
            "draw", xxhash64(monotonically_increasing_id())
        )
    )
    resolved_ties = (
        _with_prefix_sum(rekeyed)
        .withColumn("taken", expr(_WORDS_TAKEN_EXPR))
        .drop("before")
    )
    return allocated.where(~is_tied).unionByName(resolved_ties)


def _compute_budgets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target`` and split its rounded value into full ``epochs`` and a remainder ``rest``."""
    sizes = doc_sizes.groupBy("of").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    valid_weights = weights.where((col("weight") > 0) & (col("weight") < float("inf")))
    source_weights = valid_weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    targets = _with_targets(
        materialize(sizes.join(source_weights, "of", "left").fillna({"weight": 0.0})),
        share,
        max_epochs,
    )
    budget = F.round("target").cast("bigint")
    epoch_size = greatest("source_size", lit(1))
    return targets.withColumns(
        {
            "epochs": call_function("div", budget, epoch_size),
            "rest": budget % epoch_size,
        }
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until the capped targets meet the budget."""
    cap = max_epochs * col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * weight
        remaining = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", least(cap, words_per_weight * weight))
        words_per_weight = next_words_per_weight
