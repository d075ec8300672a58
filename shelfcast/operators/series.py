"""Time-series operators over a long table of (series keys, date, value).

Windows are always partitioned by the series keys.  A store x item series
holds at most one row per calendar day plus rare corrections, so its window
partition is bounded by the calendar, not by the data volume.  Orderings
over a whole store (a key that can hold a large share of all rows) go
through :func:`block_row_lag`, which splits the store into day blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.broadcast import sized_broadcast
from shelfcast.operators.profile import sum_or_zero

SERIES_KEYS = ("store_nbr", "item_nbr")
SERIES_ORDER = ("date", "id")


def _cols(names: Sequence) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def series_window(keys: Sequence[str], order: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(*_cols(order))


def add_row_lags(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = SERIES_ORDER,
    value: str = "unit_sales",
    lags: Sequence[int] = (1, 7),
    fill: float = 0.0,
    prefix: str = "lag_",
) -> DataFrame:
    """``value`` k rows earlier in the series (rows, not days), else ``fill``.

    A missing earlier row and a null earlier value both give ``fill``.
    """
    w = series_window(keys, order)
    return df.withColumns({f"{prefix}{k}": F.coalesce(F.lag(value, k).over(w), F.lit(fill)) for k in lags})


def rolling_mean_expr(
    keys: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = SERIES_ORDER,
    value: str = "unit_sales",
    size: int = 7,
    fill: float = 0.0,
) -> Column:
    """Mean of the ``size`` rows before the current one, else ``fill``.

    Only a full window of non-null values gives a mean; fewer earlier rows or
    any null value among them gives ``fill``.
    """
    frame = series_window(keys, order).rowsBetween(-size, -1)
    return F.when(F.count(value).over(frame) == size, F.avg(value).over(frame)).otherwise(F.lit(fill))


def add_rolling_mean(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = SERIES_ORDER,
    value: str = "unit_sales",
    size: int = 7,
    fill: float = 0.0,
    name: str | None = None,
) -> DataFrame:
    return df.withColumn(name or f"roll_mean_{size}", rolling_mean_expr(keys, order, value, size, fill))


def block_row_lag(
    df: DataFrame,
    group: Sequence[str],
    block: str,
    order: Sequence[str],
    value: str,
    k: int,
    out: str,
    fill: float = 0.0,
) -> DataFrame:
    """``value`` k rows earlier within ``group``, rows ordered by (block, *order).

    Equivalent to ``lag(value, k)`` over ``Window.partitionBy(group)
    .orderBy(block, *order)``, but without one task per group: a group may
    be a flagship store holding a large share of all rows.

    1. Block sizes come from a grouped count (partially aggregated before
       the shuffle) and become block offsets through a window per group over
       the small block table (one row per group and block).
    2. A window per (group, block) gives every row after the first k of its
       block its in-block lag.
    3. The first k rows of a block look back across earlier blocks; the row
       they need is among the last k rows of some earlier block.  Heads and
       tails are cut with row-number limits, which Spark applies per
       partition before shuffling, and are joined on the row's position
       within its group.

    A filter on ``block`` applied to the result is pushed below the
    per-block window by the optimizer, so only the kept blocks (plus at most
    k tail rows of every block) are shuffled.
    """
    keys = [*group, block]
    asc = Window.partitionBy(*keys).orderBy(*_cols(order))
    desc = Window.partitionBy(*keys).orderBy(*[c.desc() for c in _cols(order)])
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        *keys,
        "_cnt",
        F.coalesce(
            F.sum("_cnt").over(Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    tails = (
        df.select(*keys, *order, value)
        .withColumn("_rd", F.row_number().over(desc))
        .where(F.col("_rd") <= k)
        .join(offsets, keys)
        .select(*group, (F.col("_off") + F.col("_cnt") - F.col("_rd") + 1).alias("_pos"), F.col(value).alias("_tv"))
    )
    heads = (
        df.withColumn("_rn", F.row_number().over(asc))
        .where(F.col("_rn") <= k)
        .join(offsets.select(*keys, "_off"), keys)
        .withColumn("_pos", F.col("_off") + F.col("_rn") - k)
        .join(tails, [*group, "_pos"], "left")
        .withColumn(out, F.coalesce(F.col("_tv"), F.lit(fill)))
    )
    body = (
        df.withColumns({"_rn": F.row_number().over(asc), "_inblock": F.lag(value, k).over(asc)})
        .where(F.col("_rn") > k)
        .withColumn(out, F.coalesce(F.col("_inblock"), F.lit(fill)))
    )
    cols = [*df.columns, out]
    return body.select(*cols).unionByName(heads.select(*cols))


def recent_share(df: DataFrame, keys: Sequence[str], flag: Column, out: str, days: int = 7, date: str = "date") -> DataFrame:
    """Add ``out``: the share of rows with ``flag`` among the group's rows of the ``days`` calendar days before the row's own.

    0 if there are none; a null key is a group of its own.  Rows are first
    gathered per group and day, so the window runs over days and no row is
    joined to its share.
    """
    others = [c for c in df.columns if c not in (*keys, date)]
    daily = df.groupBy(*keys, date).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(flag).alias("_flagged"), F.collect_list(F.struct(*others)).alias("_rows")
    )
    before = Window.partitionBy(*keys).orderBy(F.unix_date(date)).rangeBetween(-days, -1)
    share = F.coalesce(F.sum("_flagged").over(before) / F.sum("_n").over(before), F.lit(0.0))
    return daily.select(*keys, date, "_rows", share.alias(out)).select(*keys, date, out, F.inline("_rows")).select(*df.columns, out)


def difference(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str = "diff"
) -> DataFrame:
    """First difference against the previous row; the first row is dropped.

    Without ``keys`` the whole input is one series, which is only meant for
    small inputs such as one total per calendar day.
    """
    w = series_window(keys, order) if keys else Window.partitionBy(F.lit(0)).orderBy(*_cols(order))
    stepped = df.withColumns({"_rn": F.row_number().over(w), out: F.col(value) - F.lag(value, 1).over(w)})
    return stepped.where(F.col("_rn") > 1).drop("_rn")


def autocorrelation(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, max_lag: int = 30, z_crit: float = 1.959964
) -> DataFrame:
    """Sample autocorrelation per series at lags 0..max_lag with its band.

    With z_t = x_t - mean(x): acf_k = sum_{t>k} z_t z_{t-k} / sum z_t^2
    (0 when k >= n, null when every z is 0), and the Bartlett band is
    z_crit * sqrt((1 + 2 sum_{j<k} acf_j^2) / n) for k >= 1, 0 at lag 0.  A
    constant series has a band up to lag 1, which needs no earlier acf.
    The lagged products are built with window lags in one projection and
    exploded in a second, then summed per (series, lag).
    """
    keys = list(keys)
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    ordered = series_window(keys, order) if keys else Window.partitionBy(F.lit(0)).orderBy(*_cols(order))
    centred = df.select(
        *keys,
        *order,
        (F.col(value) - F.avg(value).over(whole)).alias("_z"),
        F.count(F.lit(1)).over(whole).alias("n"),
    )
    lagged = centred.select(
        *keys,
        "n",
        "_z",
        F.array(*[F.lag("_z", k).over(ordered) for k in range(max_lag + 1)]).alias("_lags"),
    )
    products = lagged.select(*keys, "n", "_z", F.posexplode("_lags").alias("lag", "_zl"))
    sums = products.groupBy(*keys, "lag").agg(
        F.first("n").alias("n"),
        F.coalesce(F.sum(F.col("_z") * F.col("_zl")), F.lit(0.0)).alias("_num"),
        F.sum(F.when(F.col("lag") == 0, F.col("_z") * F.col("_z"))).alias("_den0"),
    )
    per_series = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    acf = sums.withColumn("_den", F.max("_den0").over(per_series)).withColumn(
        "acf", F.when(F.col("_den") != 0, F.col("_num") / F.col("_den"))
    )
    lag_order = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy("lag")
    prior = F.sum(F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf"))).over(
        lag_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    band = F.when(F.col("lag") == 0, F.lit(0.0)).otherwise(
        F.when((F.col("lag") == 1) | F.col("acf").isNotNull(), F.lit(z_crit) * F.sqrt((F.lit(1.0) + F.lit(2.0) * F.coalesce(prior, F.lit(0.0))) / F.col("n")))
    )
    return acf.select(*keys, F.col("lag").cast("int").alias("lag"), "acf", band.alias("band"), F.col("n").cast("long").alias("n"))


def densify(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    value: str = "unit_sales",
    date: str = "date",
    fill: float = 0.0,
) -> DataFrame:
    """One row per series and calendar day in [start, end].

    A day's value is the sum of the series' non-null values that day, ``fill``
    when it has none; ``filled`` marks days without any row.  The daily sums
    of a series (at most one per calendar day) are gathered into one map per
    series and looked up along the calendar, so the fill needs no join.
    """
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    daily = (
        df.where((F.col(date) >= s) & (F.col(date) <= e))
        .groupBy(*keys, date)
        .agg(F.sum(value).alias("_v"))
    )
    per_series = daily.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(date, "_v"))).alias("_m"))
    grid = per_series.select(*keys, "_m", F.explode(F.sequence(s, e)).alias(date))
    return grid.select(
        *keys,
        date,
        F.coalesce(F.element_at("_m", F.col(date)), F.lit(fill)).alias(value),
        (~F.map_contains_key("_m", F.col(date))).alias("filled"),
    )


def make_sequences(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "unit_sales",
    window: int = 14,
    date: str = "date",
    x: str = "x",
    y: str = "y",
) -> DataFrame:
    """Pair each value with the ``window`` values before it, oldest first.

    ``n`` rows of a series give ``n - window`` pairs.
    """
    frame = series_window(keys, [date]).rowsBetween(-window, -1)
    out = df.select(
        *keys,
        date,
        F.collect_list(F.col(value).cast("double")).over(frame).alias(x),
        F.col(value).cast("double").alias(y),
    )
    return out.where(F.size(x) == window)


LEVEL_KEYS = {"store": ["store_nbr"], "family": ["store_nbr", "family"], "item": ["store_nbr", "item_nbr"]}


def series_at_level(df: DataFrame, level: str) -> DataFrame:
    """Series of one forecast level, for every store at once.

    'store' sums each store's day (item_nbr -1, family null); 'family' sums
    each store and family's day (item_nbr -1); 'item' keeps the store x item
    rows.  Totals of an all-null day are 0.
    """
    if level == "store":
        return df.groupBy("store_nbr", "date").agg(sum_or_zero("unit_sales").alias("unit_sales")).select(
            "store_nbr", F.lit(-1).cast("long").alias("item_nbr"), F.lit(None).cast("string").alias("family"), "date", "unit_sales"
        )
    if level == "family":
        return df.groupBy("store_nbr", "family", "date").agg(sum_or_zero("unit_sales").alias("unit_sales")).select(
            "store_nbr", "family", F.lit(-1).cast("long").alias("item_nbr"), "date", "unit_sales"
        )
    if level == "item":
        return df
    raise ValueError(f"unknown level {level!r}; expected 'store', 'family' or 'item'")


def first_rows_from(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], start: str, n: int, date: str = "date", position: str = "position"
) -> DataFrame:
    """First ``n`` rows of each series dated on or after ``start``.

    Rows, not days: gaps are skipped.  With a constant ``n`` Spark applies a
    per-partition group limit before the shuffle.
    """
    w = series_window(keys, order)
    return (
        df.where(F.col(date) >= F.lit(start).cast("date"))
        .withColumn(position, F.row_number().over(w))
        .where(F.col(position) <= n)
        .withColumn(position, F.col(position).cast("int"))
    )


def ordered_positions(df: DataFrame, order: Sequence, out: str = "position", group: Sequence[str] = ()) -> DataFrame:
    """0-based position of every row in a total order (within ``group``),
    without putting a whole order or group into one task.

    Rows are range-partitioned and sorted on (group, order) and checkpointed,
    so every later read sees the same partitions.  Each (group, partition)
    count gives the partition's offset inside its group (a table of one row
    per group and partition, broadcast after a size check), and a row's
    position is that offset plus its index inside the partition.  ``order``
    must make the order total (end it with a unique key); it may hold
    descending columns.
    """
    group = list(group)
    order_cols = [*_cols(group), *_cols(order)]
    sorted_rows = (
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
        .checkpoint(eager=True)
    )
    counts = sorted_rows.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_first"))
    in_group = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    offsets = counts.select(
        *group,
        "_pid",
        "_first",
        F.coalesce(F.sum("_c").over(in_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    return (
        sorted_rows.join(sized_broadcast(offsets), [*group, "_pid"])
        .withColumn(out, (F.col("_off") + F.col("_mid") - F.col("_first")).cast("long"))
        .drop("_pid", "_mid", "_first", "_off")
    )


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence, out: str = "rank") -> DataFrame:
    """1-based row number within ``group`` in a total ``order``.

    For groups that a catalogue bounds, such as the items of a store; see
    :func:`ordered_positions` for groups of any size.
    """
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*group).orderBy(*_cols(order))).cast("int"))
