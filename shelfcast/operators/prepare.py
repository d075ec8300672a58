"""Preparation operators: de-duplication, cleaning, region and family filters.

All of them are narrow (row-wise) except ``dedupe_ids``, ``top_families`` and
``sample_exact``; joins against dimension tables broadcast the dimension
only after a size check.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.cleaning import clip_returns, false_if_null
from shelfcast.operators.broadcast import bounded_broadcast, sized_broadcast


#: Rows that a task gets when many are grouped at once, few enough to stay in memory.
ROWS_PER_TASK = 500_000


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` dealt out by ``keys`` to as many tasks as its number of rows needs.

    For keys with few rows each.  Grouping by them then needs no other exchange,
    and the memory of a task does not grow with the table.
    """
    return df.repartition(max(1, -(-df.count() // ROWS_PER_TASK)), *keys)


def dedupe_ids(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per delivered id (copies of an id are identical rows)."""
    return df.dropDuplicates([key])


def clean_sales(df: DataFrame) -> DataFrame:
    """Missing promotion flag becomes false; returns (negative sales) become 0.

    Null sales stay null: a missing value is not a zero sale.
    """
    return df.withColumns(
        {
            "onpromotion": false_if_null("onpromotion"),
            "unit_sales": clip_returns("unit_sales"),
        }
    )


def region_stores(stores: DataFrame, state: str) -> DataFrame:
    """Store numbers of one state (exact, case-sensitive match)."""
    return stores.where(F.col("state") == F.lit(state)).select("store_nbr").distinct()


def filter_region(sales: DataFrame, stores: DataFrame, state: str) -> DataFrame:
    """Keep sales of the stores in ``state`` (a semi-join on store_nbr)."""
    keys = sized_broadcast(region_stores(stores, state))
    return sales.join(keys, "store_nbr", "left_semi")


def top_families(products: DataFrame, k: int = 3) -> DataFrame:
    """Families with the most distinct catalogue items, ranked 1..k.

    Null families are ignored; family text is compared exactly; ties are
    broken by family ascending.  The ranking is a global top-k, which Spark
    plans as a partial per-partition top-k followed by a final merge of at
    most k rows per partition.
    """
    counts = (
        products.where(F.col("family").isNotNull())
        .groupBy("family")
        .agg(F.count_distinct("item_nbr").alias("n_items"))
    )
    top = counts.orderBy(F.desc("n_items"), F.asc("family")).limit(k)
    w = Window.orderBy(F.desc("n_items"), F.asc("family"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def attach_columns(
    df: DataFrame, dim: DataFrame, key: str, columns: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add ``columns`` of ``dim`` by ``key``; only columns not yet present.

    Unmatched rows are kept (left join) with null attributes.  The dimension
    is de-duplicated on its key first, so a join never multiplies rows.
    """
    wanted = [c for c in columns if c not in df.columns]
    if not wanted:
        return df
    side = dim.select(key, *wanted).dropDuplicates([key])
    return df.join(sized_broadcast(side), key, how)


def attach_items(sales: DataFrame, products: DataFrame, columns: Sequence[str] = ("family",)) -> DataFrame:
    return attach_columns(sales, products, "item_nbr", columns)


def attach_stores(sales: DataFrame, stores: DataFrame, columns: Sequence[str] = ("city", "type", "cluster")) -> DataFrame:
    return attach_columns(sales, stores, "store_nbr", columns)


def keep_top_families(sales: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """Attach ``family`` and keep rows of the top-k catalogue families.

    The catalogue is first cut down to items of the k families (a broadcast
    of k rows), so the join that attaches family also filters the fact.
    """
    top = bounded_broadcast(top_families(products, k).select("family"))
    items = products.select("item_nbr", "family").join(top, "family", "left_semi").dropDuplicates(["item_nbr"])
    return sales.join(sized_broadcast(items), "item_nbr", "inner")


def filter_dates(df: DataFrame, start=None, end=None, closed: str = "both", col: str = "date") -> DataFrame:
    """Keep a date range; ``closed`` is 'both' or 'left' (end excluded)."""
    c = F.col(col)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & ((c <= F.lit(end).cast("date")) if closed == "both" else (c < F.lit(end).cast("date")))
    return df.where(cond)


def split_label(cutoff, col: str = "date") -> Column:
    """'train' before ``cutoff``, 'test' on or after it."""
    return F.when(F.col(col) < F.lit(cutoff).cast("date"), "train").otherwise("test")


def split_by_date(df: DataFrame, cutoff, col: str = "date") -> tuple[DataFrame, DataFrame]:
    c = F.col(col)
    d = F.lit(cutoff).cast("date")
    return df.where(c < d), df.where(c >= d)


def filter_values(df: DataFrame, **conditions) -> DataFrame:
    """AND of equalities, or membership when the value is a list/tuple/set."""
    out = df
    for name, value in conditions.items():
        if isinstance(value, (list, tuple, set, frozenset)):
            out = out.where(F.col(name).isin(list(value)))
        else:
            out = out.where(F.col(name) == F.lit(value))
    return out


def sample_exact(df: DataFrame, key: str = "id", n: int | None = 300_000, seed: int = 42) -> DataFrame:
    """A seeded sample of exactly ``min(n, rows)`` rows without replacement.

    Each row gets a pseudo-random score in [0, 1) from a hash of (seed, key),
    so the choice depends only on the seed and the keys, never on input order
    or partitioning; the ``n`` lowest (score, key) pairs are kept.  Rows are
    first filtered to scores below a threshold expected to pass about 5%
    more than ``n`` rows (raised until at least ``n`` pass), so the final
    ordered merge sees about ``n`` rows however many partitions the input
    has, and the result is still exactly the ``n`` lowest scores.
    ``n=None`` returns every row.
    """
    if n is None:
        return df
    total = df.count()
    if total <= n:
        return df
    scored = df.withColumn("_score", F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(2**53)) / F.lit(float(2**53)))
    threshold = min(1.0, 1.05 * n / total + 64.0 / total)
    while True:
        candidates = scored.where(F.col("_score") < threshold)
        if threshold >= 1.0 or candidates.count() >= n:
            break
        threshold = min(1.0, threshold * 2)
    return candidates.orderBy("_score", key).limit(n).drop("_score")


def union_batches(dfs: Iterable[DataFrame]) -> DataFrame:
    """Concatenate by column name, keeping duplicates."""
    dfs = list(dfs)
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def normalize_columns(df: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Trim and lower-case headers and map known aliases to standard names.

    ``toDF`` renames positionally, which is safe for names holding dots.
    """
    names = []
    for name in df.columns:
        key = name.strip().lower()
        names.append(aliases.get(key, key))
    return df.toDF(*names)


def ensure_columns(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Add absent columns with a literal default."""
    missing = {k: F.lit(v) for k, v in defaults.items() if k not in df.columns}
    return df.withColumns(missing) if missing else df


def one_hot(df: DataFrame, col: str, categories: Sequence[str], prefix: str | None = None) -> DataFrame:
    """``<col>_<value>`` 0/1 indicators for the given categories.

    The category list is passed in (for example the trained model's list), so
    scoring never needs a data-dependent collect; a null or unlisted value
    gives all zeros.
    """
    prefix = prefix if prefix is not None else col
    return df.withColumns({f"{prefix}_{v}": F.col(col).eqNullSafe(F.lit(v)).cast("int") for v in categories})


def align_features(df: DataFrame, feature_cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Exactly ``feature_cols`` in training order; absent ones become 0."""
    cols = [F.col(k) for k in keep]
    for name in feature_cols:
        cols.append(F.col(f"`{name}`") if name in df.columns else F.lit(0).alias(name))
    return df.select(*cols)
