"""Exploratory jobs: size, quality, distributions, coverage and effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import weekday
from shelfcast.operators import prepare, profile
from shelfcast.operators.series import autocorrelation, difference
from shelfcast.plans import datasets
from shelfcast.plans.outputs import output_path, write_table
from shelfcast.sources.tables import Tables, read_inferred

REGION_TABLES = ["store_item_sales", "stores", "products"]


def profile_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows as delivered (copies included), columns, first and last day,
    inclusive span and number of distinct ids of the sales fact."""
    return profile.profile_table(Tables(spark, data_dir).sales(), "date", "id")


def sales_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the fact as delivered (NaN is missing)."""
    return profile.null_counts(Tables(spark, data_dir).sales())


def describe_unit_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of raw
    unit sales (one row per id, negatives kept, nulls ignored)."""
    return profile.describe_numeric(datasets.ingested_sales(spark, data_dir), "unit_sales")


def approx_unit_sales_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Like describe_unit_sales with sketch quartiles: bounded memory at any
    size, each quartile a data value within 1/accuracy of its rank."""
    d = profile.describe_numeric(datasets.ingested_sales(spark, data_dir), "unit_sales", approx=True, accuracy=accuracy)
    return d.select("count", "mean", "min", "q25", "median", "q75", "max")


def describe_oil_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the daily oil price, read with the table's own types."""
    oil = read_inferred(spark, Tables(spark, data_dir).path("oil_prices"))
    extent = [F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")]
    stats = profile.describe_numeric(oil, "dcoilwtico", extra=extent)
    return stats.select(
        "n_rows", "count", "mean", "std", "min", "q25", "median", "q75", "max", "first_date", "last_date"
    )


def family_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the region dataset per product family."""
    return profile.value_counts(datasets.region_dataset(spark, data_dir), "family")


def families_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted families each store sold in the prepared quarter, with rows."""
    quarter = datasets.prepared_quarter(spark, data_dir)
    counts = quarter.where(F.col("family").isNotNull()).groupBy("store_nbr", "family").agg(F.count(F.lit(1)).alias("n_rows"))
    rank = F.row_number().over(Window.partitionBy("store_nbr").orderBy("family")).cast("int")
    return counts.withColumn("rank", rank).select("store_nbr", "family", "rank", "n_rows")


def series_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store, item and day of every delivered row, each series in one task; copies of a row add no day."""
    keys = ["store_nbr", "item_nbr"]
    return prepare.spread(Tables(spark, data_dir).sales().select(*keys, "date"), keys)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct days, first and last day of every store x item series."""
    return profile.series_coverage(series_days(spark, data_dir))


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing days of each series between its own first and last day."""
    return profile.gap_report(series_days(spark, data_dir))


def coverage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of distinct sales days per series of the region dataset."""
    region = datasets.region_dataset(spark, data_dir)
    days = profile.series_coverage(region).withColumn("n_days", F.col("n_days").cast("double"))
    span = (F.datediff(F.max("last_date"), F.min("first_date")) + 1).cast("int").alias("expected_days")
    return profile.describe_numeric(days, "n_days", extra=[span])


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales and rows per day of the region dataset."""
    return profile.daily_totals(datasets.region_dataset(spark, data_dir)).select("date", "total_sales", "n_rows")


def daily_totals_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales and rows per day and family of the region dataset."""
    return profile.daily_totals(datasets.region_dataset(spark, data_dir), ["family"]).select(
        "date", "family", "total_sales", "n_rows"
    )


def weekday_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw unit sales and rows per weekday over the whole history."""
    return profile.weekday_totals(datasets.ingested_sales(spark, data_dir))


def promo_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales per row with and without promotion (region dataset)."""
    return profile.promo_effect(datasets.region_dataset(spark, data_dir))


def promo_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales per row by weekday and promotion (region dataset)."""
    return profile.promo_by_weekday(datasets.region_dataset(spark, data_dir))


def promo_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales per row by family and promotion (region dataset)."""
    return profile.promo_by_family(datasets.region_dataset(spark, data_dir))


def fewest_day_series(df: DataFrame, k: int = 1) -> DataFrame:
    """Rows of the k store x item series with the fewest distinct days
    (ties by store, then item), each row carrying its series' day count."""
    days = profile.series_coverage(df).select("store_nbr", "item_nbr", "n_days")
    chosen = days.orderBy("n_days", "store_nbr", "item_nbr").limit(k)
    return df.join(F.broadcast(chosen), ["store_nbr", "item_nbr"])


def sparsest_series(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Every row of the k thinnest series of the region dataset."""
    rows = fewest_day_series(datasets.region_dataset(spark, data_dir), k)
    return rows.select("id", "store_nbr", "item_nbr", "date", "unit_sales", "onpromotion", "n_days")


def quality_report(region: DataFrame) -> DataFrame:
    """The exploratory report as one long (section, name, value) table.

    Shape, nulls, calendar span, coverage and the promotion means each come
    from a single aggregate pass; weekday sums from one grouped pass.
    """
    cols = region.columns
    overall = region.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.datediff(F.max("date"), F.min("date")) + 1).alias("expected_days"),
        F.avg(F.when(F.col("onpromotion"), F.col("unit_sales"))).alias("promo_true"),
        F.avg(F.when(~F.col("onpromotion"), F.col("unit_sales"))).alias("promo_false"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols],
    )
    entries = [
        ("shape", "rows", F.col("rows")),
        ("shape", "columns", F.lit(len(cols))),
        ("calendar", "expected_days", F.col("expected_days")),
        ("promotion", "true", F.col("promo_true")),
        ("promotion", "false", F.col("promo_false")),
    ] + [("nulls", c, F.col(f"null_{c}")) for c in cols]
    main = overall.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("section"), F.lit(n).alias("name"), v.cast("double").alias("value"))
                    for s, n, v in entries
                ]
            )
        ).alias("e")
    ).select("e.*")
    days = profile.series_coverage(region)
    coverage = days.agg(
        F.count(F.lit(1)).cast("double").alias("series"),
        F.min("n_days").cast("double").alias("min_days"),
        F.avg("n_days").alias("mean_days"),
        F.max("n_days").cast("double").alias("max_days"),
    ).unpivot([], ["series", "min_days", "mean_days", "max_days"], "name", "value")
    coverage = coverage.select(F.lit("coverage").alias("section"), "name", "value")
    weekdays = region.groupBy(weekday("date").alias("wd")).agg(profile.sum_or_zero("unit_sales").alias("value"))
    weekdays = region.sparkSession.range(7).withColumnRenamed("id", "wd").join(weekdays, "wd", "left")
    weekdays = weekdays.select(
        F.lit("weekday").alias("section"), F.col("wd").cast("string").alias("name"), F.coalesce("value", F.lit(0.0)).alias("value")
    )
    return main.unionByName(coverage).unionByName(weekdays)


def explore_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, nulls, span, coverage, promotion and weekday effects of the
    region dataset; the report and the thinnest series' rows are written."""
    region = datasets.region_dataset(spark, data_dir)
    base = output_path(spark, "quality_report", data_dir, REGION_TABLES)
    write_table(
        fewest_day_series(region, 1).select("id", "store_nbr", "item_nbr", "date", "unit_sales", "onpromotion", "n_days"),
        base + "/sparsest_series",
    )
    return write_table(quality_report(region), base + "/report")


def differenced_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of the prepared quarter minus the previous present day."""
    totals = profile.daily_totals(datasets.prepared_quarter(spark, data_dir))
    return difference(totals, [], ["date"], "total_sales").select("date", "total_sales", "diff")


def autocorrelation_daily_totals(spark: SparkSession, data_dir: str, max_lag: int = 30) -> DataFrame:
    """Autocorrelation of the differenced quarter totals at lags 0..max_lag."""
    diffs = differenced_daily_totals(spark, data_dir)
    return autocorrelation(diffs, [], ["date"], "diff", max_lag).select("lag", "acf", "band")


def store_daily_diffs(sales: DataFrame) -> DataFrame:
    """Per store: daily total of cleaned sales, differenced day over day."""
    cleaned = sales.withColumn("unit_sales", F.when(F.col("unit_sales") < 0, F.lit(0.0)).otherwise(F.col("unit_sales")))
    totals = profile.daily_totals(cleaned, ["store_nbr"])
    return difference(totals, ["store_nbr"], ["date"], "total_sales")


def autocorrelation_per_store(spark: SparkSession, data_dir: str, max_lag: int = 30) -> DataFrame:
    """Autocorrelation of every store's differenced daily totals.

    The daily totals are a partial aggregate (one row per store and day), so
    a store's series is bounded by the calendar whatever its sales volume.
    """
    diffs = store_daily_diffs(datasets.ingested_sales(spark, data_dir))
    return autocorrelation(diffs, ["store_nbr"], ["date"], "diff", max_lag).select("store_nbr", "lag", "acf", "band", "n")
