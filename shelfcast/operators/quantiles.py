"""Exact quantiles that do not hold a group in one aggregation buffer.

Spark's exact ``percentile``/``median`` keep every value of a group in one
buffer, which fails once a group (or a whole column) no longer fits in an
executor.  For large inputs the quantiles are found by position instead:

1. values are range-partitioned and sorted on (group keys, value) and
   checkpointed, so every later read sees the same partitions;
2. a per-(group, partition) count gives each partition's offset inside its
   group (a table of groups x partitions rows);
3. the ranks each quantile needs (floor and ceiling of q*(n-1)) are mapped to
   (partition, index) pairs without any join, and the few rows holding them
   are picked from the checkpoint through a broadcast semi-join;
4. the two neighbours are interpolated linearly, as NumPy and pandas do.

``method="auto"`` uses the in-buffer aggregate while the largest group has at
most ``buffer_limit`` values and the positional method above it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.broadcast import sized_broadcast

#: Largest group whose values an exact aggregate may hold in one buffer.
BUFFER_LIMIT = 5_000_000


def quantile_name(q: float) -> str:
    """Output column of probability ``q``: q_25 for 0.25, q_12_5 for 0.125."""
    return "q_" + format(q * 100, "g").replace(".", "_")


def largest_group(df: DataFrame, value: str, by: Sequence[str]) -> int:
    counts = df.where(F.col(value).isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.agg(F.max("_n")).first()[0]
    return int(top or 0)


def buffered_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    qs = F.percentile(F.col(value), list(probs))
    out = df.where(F.col(value).isNotNull()).groupBy(*by).agg(qs.alias("_q"))
    return out.select(*by, *[F.col("_q")[i].cast("double").alias(quantile_name(q)) for i, q in enumerate(probs)])


def positional_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    by = list(by)
    vals = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    sorted_vals = (
        vals.repartitionByRange(*by, "_v")
        .sortWithinPartitions(*by, "_v")
        .withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
        .checkpoint(eager=True)
    )
    parts = sorted_vals.groupBy(*by, "_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_first"))
    in_group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    parts = parts.select(
        *by,
        "_pid",
        "_c",
        "_first",
        F.coalesce(F.sum("_c").over(in_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_c").over(in_group).alias("_n"),
    )
    # Ranks needed per quantile: floor and ceiling of q * (n - 1).
    wanted: list[Column] = []
    for i, q in enumerate(probs):
        pos = F.lit(float(q)) * (F.col("_n") - 1)
        lo = F.floor(pos).cast("long")
        hi = F.least(F.ceil(pos).cast("long"), F.col("_n") - 1)
        wanted.append(F.struct(F.lit(i).alias("qi"), F.lit("lo").alias("side"), lo.alias("rank")))
        wanted.append(F.struct(F.lit(i).alias("qi"), F.lit("hi").alias("side"), hi.alias("rank")))
    ranks = parts.withColumn("_w", F.explode(F.array(*wanted))).where(
        (F.col("_w.rank") >= F.col("_off")) & (F.col("_w.rank") < F.col("_off") + F.col("_c"))
    )
    targets = ranks.select(
        *by,
        "_n",
        F.col("_w.qi").alias("qi"),
        F.col("_w.side").alias("side"),
        (F.col("_first") + F.col("_w.rank") - F.col("_off")).alias("_mid"),
    )
    picked = sorted_vals.join(sized_broadcast(targets.select("_mid").distinct()), "_mid", "left_semi").select("_mid", "_v")
    located = targets.join(picked, "_mid")
    grouped = located.groupBy(*by, "_n").agg(
        *[
            F.first(F.when((F.col("qi") == i) & (F.col("side") == side), F.col("_v")), ignorenulls=True).alias(f"_{side}{i}")
            for i in range(len(probs))
            for side in ("lo", "hi")
        ]
    )
    cols = []
    for i, q in enumerate(probs):
        frac = F.lit(float(q)) * (F.col("_n") - 1) - F.floor(F.lit(float(q)) * (F.col("_n") - 1))
        cols.append((F.col(f"_lo{i}") + frac * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(quantile_name(q)))
    return grouped.select(*by, *cols)


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    method: str = "auto",
    buffer_limit: int = BUFFER_LIMIT,
) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per group of ``by``.

    Output: ``by`` columns plus ``q_<percent>`` per probability (see :func:`quantile_name`) (nulls ignored;
    groups without values are absent).
    """
    if method == "auto":
        method = "buffer" if largest_group(df, value, by) <= buffer_limit else "positional"
    if method == "buffer":
        return buffered_quantiles(df, value, probs, by)
    if method == "positional":
        return positional_quantiles(df, value, probs, by)
    raise ValueError(f"unknown method {method!r}")
