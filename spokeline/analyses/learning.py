"""Station behaviour models: usage clustering, next-hour stock forecasting and shortage risk.

Readings are first aggregated to one row per station and hour, so the row count per station is
bounded by the date range regardless of polling frequency. Both predictive models hold out the last
day for prediction and train on the preceding days.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeline.functions.calendar import (
    HOUR,
    elapsed_micros,
    timestamp_literal,
    is_weekend,
    local_date,
    with_calendar_columns,
)
from spokeline.functions.indicators import is_critical
from spokeline.models import BIKES
from spokeline.models.hourly import HOUR_KEY, hour_slot
from spokeline.models.readings import build_station_timeline, versioned_snapshots
from spokeline.models.staging import deduplicate_snapshots
from spokeline.operators.clustering import fit_kmeans
from spokeline.operators.joins import get_max_micros
from spokeline.runtime import materialize

NUM_USAGE_CLUSTERS = 4

# Light regularization keeps the fits well defined with constant features or perfect separation.
_REG_PARAM = 1e-4
# Round weights to this many significant digits; the rest is noise from summation order.
_WEIGHT_DIGITS = 5


def _compute_fill_ratios(status: DataFrame, history: DataFrame) -> DataFrame:
    """Return snapshots with a non-null bike count and positive capacity, and their `fill` ratio."""
    snapshots = versioned_snapshots(
        status, build_station_timeline(history, ["capacity"]), BIKES
    )
    valid_snapshots = snapshots.filter(F.isnotnull(BIKES) & (F.col("capacity") > 0))
    return valid_snapshots.withColumn("fill", F.try_divide(BIKES, "capacity"))


def cluster_stations_by_usage(
    status: DataFrame, history: DataFrame, num_clusters: int = NUM_USAGE_CLUSTERS
) -> DataFrame:
    """Cluster stations with k-means on their 24-hour weekday profile of mean fill ratios."""
    weekday_snapshots = with_calendar_columns(
        _compute_fill_ratios(status, history), "extracted_at"
    ).filter(~is_weekend("day_date"))
    hourly_means = weekday_snapshots.groupBy("station_id", "hour_of_day").agg(
        F.avg("fill").alias("fill")
    )
    fill_by_hour = F.sort_array(F.collect_list(F.struct("hour_of_day", "fill")))["fill"]
    fill_cols = [f"fill_{hour}" for hour in range(24)]
    profiles = materialize(
        hourly_means.groupBy("station_id")
        .agg(fill_by_hour.alias("profile"))
        .filter(F.size("profile") == len(fill_cols))
        .select(
            "station_id",
            *[F.col("profile")[i].alias(name) for i, name in enumerate(fill_cols)],
        )
    )
    return profiles.select(
        "station_id",
        (sum(map(F.col, fill_cols)) / len(fill_cols)).alias("mean_fill"),
        (F.greatest(*fill_cols) - F.least(*fill_cols)).alias("fill_range"),
        fit_kmeans(profiles, fill_cols, [num_clusters])[num_clusters]
        .assign(fill_cols)
        .alias("cluster"),
    )


def _with_lag_features(
    hourly_stats: DataFrame, target_col: str, extra_lag_cols: Sequence[str] = ()
) -> DataFrame:
    """Add lag features known at the start of each hour, dropping hours with no preceding hour.

    `hourly_stats` must have `mean` and `closing` columns. `opening` is the previous hour's closing
    level, and `drift` is `opening` minus the previous hour's mean. `habit` is the average of
    `target_col` minus `opening` for the same station and hour on earlier days of the same type.
    """
    station_window = Window.partitionBy("station_id").orderBy("hour_slot")
    lag_exprs = {
        f"previous_{name}": F.lag(name).over(station_window)
        for name in ("mean", *extra_lag_cols)
    }
    lagged = hourly_stats.withColumns(
        {
            **lag_exprs,
            "opening": F.lag("closing").over(station_window),
            "follows": elapsed_micros(
                F.lag("hour_slot").over(station_window), "hour_slot"
            )
            == HOUR,
        }
    )
    same_hour_window = Window.partitionBy(
        "station_id", "day_type", "hour_of_day"
    ).orderBy("hour_slot")
    prior_days_window = same_hour_window.rowsBetween(Window.unboundedPreceding, -1)
    avg_prior_change = F.avg(F.col(target_col) - F.col("opening")).over(
        prior_days_window
    )
    return with_calendar_columns(lagged.filter("follows"), "hour_slot").withColumns(
        {
            "drift": F.col("opening") - F.col("previous_mean"),
            "habit": F.coalesce(avg_prior_change, F.lit(0.0)),
        }
    )


def _train_test_split_by_last_day(
    examples: DataFrame, status: DataFrame
) -> tuple[DataFrame, DataFrame]:
    examples = materialize(examples)
    day = F.col("day_date")
    last_day = local_date(timestamp_literal(get_max_micros(status, "extracted_at")))
    return examples.filter(day < last_day), examples.filter(day == last_day)


def _fit_linear_score_expr(
    estimator: Estimator, train_df: DataFrame, feature_cols: Sequence[str]
) -> Column:
    """Fit a linear model on `label` and return its linear predictor as a column expression."""
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    model = estimator.fit(assembled)
    intercept, *weights = (
        float(f"{weight:.{_WEIGHT_DIGITS}g}")
        for weight in (model.intercept, *model.coefficients)
    )
    return sum(
        (F.col(name) * weight for name, weight in zip(feature_cols, weights)),
        F.lit(intercept),
    )


def forecast_hourly_stock(status: DataFrame) -> DataFrame:
    """Forecast each station's mean stock for every hour of the last day, as of the hour's start."""
    hourly_stats = (
        deduplicate_snapshots(status, BIKES)
        .dropna()
        .groupBy("station_id", hour_slot())
        .agg(
            F.avg(BIKES).alias("mean"), F.max_by(BIKES, "extracted_at").alias("closing")
        )
    )
    feature_cols = ["drift", "habit", "opening"]
    label = (F.col("mean") - F.col("opening")).alias("label")
    examples = _with_lag_features(hourly_stats, "mean").select(
        *HOUR_KEY, "day_date", "mean", "previous_mean", *feature_cols, label
    )
    train_df, test_df = _train_test_split_by_last_day(examples, status)
    predicted_change = F.lit(0.0)
    if not train_df.isEmpty():
        regression = LinearRegression(solver="normal", regParam=_REG_PARAM)
        predicted_change = _fit_linear_score_expr(regression, train_df, feature_cols)
    return test_df.select(
        *HOUR_KEY,
        F.col("mean").alias("actual_bikes"),
        F.col("previous_mean").alias("previous_bikes"),
        F.greatest(F.col("opening") + predicted_change, F.lit(0.0)).alias(
            "predicted_bikes"
        ),
    )


def predict_shortage_risk(status: DataFrame, history: DataFrame) -> DataFrame:
    """Predict shortage probability for each station-hour of the last day that starts non-critical."""
    hourly_stats = (
        _compute_fill_ratios(status, history)
        .groupBy("station_id", hour_slot())
        .agg(
            F.avg("fill").alias("mean"),
            F.min("fill").alias("lowest"),
            F.max_by("fill", "extracted_at").alias("closing"),
            F.max_by(BIKES, "extracted_at").alias("stock"),
            F.max_by(is_critical(BIKES), "extracted_at").alias("ends_critical"),
            F.bool_or(is_critical(BIKES)).alias("became_critical"),
        )
    )
    features = {
        "log_opening": F.log("opening"),
        "log_stock": F.log("previous_stock"),
        **{name: F.col(name) for name in ("opening", "drift", "habit")},
    }
    examples = (
        _with_lag_features(hourly_stats, "lowest", ["stock", "ends_critical"])
        .filter(~F.col("previous_ends_critical"))
        .withColumns({**features, "label": F.col("became_critical").cast("double")})
        .select(*HOUR_KEY, "day_date", "became_critical", *features, "label")
    )
    train_df, test_df = _train_test_split_by_last_day(examples, status)
    # Fallback when the training data lacks one of the classes: a lower fill means a higher risk.
    log_odds = -F.log(10 * F.col("opening"))
    if train_df.select("label").distinct().count() == 2:
        classifier = LogisticRegression(regParam=_REG_PARAM, tol=1e-4)
        log_odds = _fit_linear_score_expr(classifier, train_df, list(features))
    risk = (1 / (1 + F.exp(-log_odds))).alias("risk")
    return test_df.select(*HOUR_KEY, "became_critical", risk)
