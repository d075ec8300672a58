"""Feature jobs: calendar parts, row lags, rolling means, dense series,
sequence windows and cross-validation folds over the prepared quarter.

All per-series windows share one partitioning (store_nbr, item_nbr) and one
sort (date, id), so a feature table costs one shuffle of the quarter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.calendar import calendar_features as add_calendar
from shelfcast.functions.calendar import is_weekend, weekday
from shelfcast.functions.cleaning import false_if_null
from shelfcast.operators import prepare
from shelfcast.operators.asof import last_known
from shelfcast.operators.series import (
    add_rolling_mean,
    add_row_lags,
    densify,
    first_rows_from,
    make_sequences,
    ordered_positions,
    recent_share,
    rolling_mean_expr,
)
from shelfcast.plans import datasets
from shelfcast.sources.tables import Tables

KEYS = ["store_nbr", "item_nbr"]
ORDER = ["date", "id"]

#: Feature order of the earlier (12-feature) model.
WEEK2_FEATURES = [
    "store_nbr", "item_nbr", "onpromotion", "weekday", "is_weekend", "month",
    "lag_1", "lag_7", "roll_mean_7", "perishable", "class", "cluster",
]

#: Feature order of the current model before the family indicators.
WEEK3_BASE_FEATURES = [
    "store_nbr", "item_nbr", "onpromotion", "weekday", "month", "is_weekend",
    "perishable", "lag_1", "lag_7", "roll_mean_7",
]


def family_indicator_names(families: list[str]) -> list[str]:
    """Indicator column names for the model's families, sorted by value."""
    return [f"family_{f}" for f in sorted(families)]


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, weekday (Monday 0) and weekend flag of each quarter row."""
    quarter = datasets.prepared_quarter(spark, data_dir)
    return add_calendar(quarter).select("id", "date", "year", "month", "weekday", "is_weekend")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales one and seven rows earlier in the row's store x item series."""
    quarter = datasets.prepared_quarter(spark, data_dir)
    return add_row_lags(quarter, KEYS, ORDER, "unit_sales", (1, 7)).select(
        "id", "store_nbr", "item_nbr", "date", "unit_sales", "lag_1", "lag_7"
    )


def rolling_mean_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales of the seven previous rows of the series (0 unless all
    seven exist and are known)."""
    quarter = datasets.prepared_quarter(spark, data_dir)
    return add_rolling_mean(quarter, KEYS, ORDER, "unit_sales", 7).select("id", "store_nbr", "item_nbr", "date", "roll_mean_7")


def history_features(df: DataFrame, keys: list[str] = KEYS, order: list[str] = ORDER) -> DataFrame:
    """lag_1, lag_7 and roll_mean_7 in one window pass over ``keys``."""
    w_lags = add_row_lags(df, keys, order, "unit_sales", (1, 7))
    return w_lags.withColumn("roll_mean_7", rolling_mean_expr(keys, order, "unit_sales", 7))


def week2_matrix(quarter: DataFrame, products: DataFrame, stores: DataFrame, test_start: str) -> DataFrame:
    """The 12-feature table: split first, history restarting at the split."""
    split = quarter.withColumn("split", prepare.split_label(test_start))
    feats = history_features(split, KEYS + ["split"])
    feats = feats.withColumns({"weekday": weekday("date"), "is_weekend": is_weekend("date"), "month": F.month("date")})
    feats = prepare.attach_columns(feats, products, "item_nbr", ["perishable", "class"])
    feats = prepare.attach_columns(feats, stores, "store_nbr", ["cluster"])
    return feats.select("id", "date", "unit_sales", "split", *WEEK2_FEATURES)


def feature_matrix_week2(spark: SparkSession, data_dir: str, test_start: str = datasets.TEST_START) -> DataFrame:
    """12 features of the earlier model, class/perishable/cluster joined in,
    lags restarting at the train/test split."""
    tables = Tables(spark, data_dir)
    return week2_matrix(datasets.prepared_quarter(spark, data_dir), tables.products(), tables.stores(), test_start)


def model_features(df: DataFrame, families: list[str], keys: list[str] = KEYS, order: list[str] = ORDER) -> DataFrame:
    """The current model's features on any store x item (or rolled-up) series.

    Absent columns get their defaults (no promotion, unknown family,
    perishable 0); lags and the rolling mean run over the whole series; the
    family indicators use the model's own family list, so scoring never
    depends on which families a batch happens to contain.
    """
    base = prepare.ensure_columns(df, {"onpromotion": False, "family": "UNKNOWN", "perishable": 0})
    base = base.withColumns(
        {
            "onpromotion": F.coalesce(F.col("onpromotion").cast("boolean"), F.lit(False)),
            "weekday": weekday("date"),
            "month": F.month("date"),
            "is_weekend": is_weekend("date"),
            "perishable": F.col("perishable").cast("int"),
        }
    )
    feats = history_features(base, keys, order)
    return prepare.one_hot(feats, "family", sorted(families))


def model_families(spark: SparkSession, data_dir: str, k: int = datasets.DEFAULT_TOP_K) -> list[str]:
    """The families the model is trained on: the top-k catalogue families
    (k rows, the only values brought to the driver)."""
    top = prepare.top_families(Tables(spark, data_dir).products(), k)
    return sorted(r["family"] for r in top.select("family").collect())


def week3_feature_names(families: list[str]) -> list[str]:
    return WEEK3_BASE_FEATURES + family_indicator_names(families)


def week3_matrix(quarter: DataFrame, families: list[str], test_start: str) -> DataFrame:
    feats = model_features(quarter, families)
    feats = feats.withColumn("split", prepare.split_label(test_start))
    names = week3_feature_names(families)
    return feats.select("id", "date", "unit_sales", "split", *[F.col(f"`{n}`") for n in names])


def feature_matrix_week3(spark: SparkSession, data_dir: str, test_start: str = datasets.TEST_START) -> DataFrame:
    """13 features of the current model: lags over the whole quarter (then
    split), calendar parts, perishable 0 and one indicator per family."""
    families = model_families(spark, data_dir)
    return week3_matrix(datasets.prepared_quarter(spark, data_dir), families, test_start)


def densify_item_series(
    spark: SparkSession, data_dir: str, start: str = datasets.QUARTER_START, end: str = datasets.QUARTER_END
) -> DataFrame:
    """Every store x item series of the quarter on every calendar day, days
    without sales filled with 0 and flagged."""
    quarter = datasets.prepared_quarter(spark, data_dir)
    return densify(quarter, KEYS, start, end).select("store_nbr", "item_nbr", "date", "unit_sales", "filled")


def calendar_lags_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-based lags and seven-day mean on the gap-filled series."""
    dense = densify_item_series(spark, data_dir)
    feats = history_features(dense, KEYS, ["date"])
    return feats.select("store_nbr", "item_nbr", "date", "unit_sales", "lag_1", "lag_7", "roll_mean_7")


def family_daily_dense(spark: SparkSession, data_dir: str, start: str, end: str) -> DataFrame:
    region = datasets.region_dataset(spark, data_dir)
    return densify(region, ["family"], start, end)


def split_sequences(seqs: DataFrame, test_start: str) -> DataFrame:
    return seqs.withColumn("split", prepare.split_label(test_start))


def family_sequences(
    spark: SparkSession,
    data_dir: str,
    start: str = datasets.QUARTER_START,
    end: str = datasets.QUARTER_END,
    test_start: str = datasets.TEST_START,
    window: int = 14,
) -> DataFrame:
    """14-day input windows of gap-filled daily family totals with the
    next-day target, split by target date."""
    dense = family_daily_dense(spark, data_dir, start, end)
    seqs = make_sequences(dense, ["family"], "unit_sales", window)
    return split_sequences(seqs, test_start).select("family", "date", "x", "y", "split")


def assign_folds(train: DataFrame, n_folds: int = 3) -> DataFrame:
    """Unshuffled contiguous folds over rows in (store, item, date, id) order.

    Fold sizes are floor(n/k), plus one for the first n mod k folds.
    """
    pos = ordered_positions(train.select("id", "store_nbr", "item_nbr", "date"), ["store_nbr", "item_nbr", "date", "id"])
    total = train.count()
    base, extra = divmod(total, n_folds)
    bounds = []
    upto = 0
    for f in range(n_folds):
        upto += base + (1 if f < extra else 0)
        bounds.append(upto)
    fold = F.lit(n_folds - 1)
    for f in reversed(range(n_folds - 1)):
        fold = F.when(F.col("position") < bounds[f], F.lit(f)).otherwise(fold)
    return pos.withColumn("fold", fold.cast("int"))


def assign_cv_folds(spark: SparkSession, data_dir: str, n_folds: int = 3) -> DataFrame:
    """Training rows of the 13-feature table in three contiguous folds."""
    train = feature_matrix_week3(spark, data_dir).where(F.col("split") == "train")
    return assign_folds(train, n_folds).select("id", "position", "fold")


def forecast_window_rows(
    spark: SparkSession, data_dir: str, start: str = datasets.TEST_START, n: int = 7
) -> DataFrame:
    """First n rows on or after ``start`` of every store x item series."""
    quarter = datasets.prepared_quarter(spark, data_dir)
    return first_rows_from(quarter, KEYS, ORDER, start, n).select(
        "store_nbr", "item_nbr", "position", "id", "date", "unit_sales"
    )


def oil_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The oil price last known on the day of every sales row; weekends and
    days without a price carry the one before."""
    sales = datasets.ingested_sales(spark, data_dir).select("id", "date", "store_nbr", "item_nbr")
    return last_known(sales, Tables(spark, data_dir).oil(), "dcoilwtico", "oil_price")


def promo_share_features(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """How intensely the store promoted the row's product family in the week
    before: the share of its rows that were on promotion.

    Copies of an id are identical, so they are in one group and day, and each id
    is kept once where the rows of a day are gathered.
    """
    tables, day = Tables(spark, data_dir), ["store_nbr", "family", "date"]
    sales = prepare.attach_items(tables.sales().select("id", "date", "store_nbr", "item_nbr", "onpromotion"), tables.products(), ["family"])
    sales = prepare.spread(sales.select("id", *day, "onpromotion"), day).dropDuplicates(["id", *day])
    shares = recent_share(sales, ["store_nbr", "family"], false_if_null("onpromotion"), "promo_share_7", days)
    return shares.select("id", "date", "store_nbr", "family", "promo_share_7")
