"""Forecast each zone's parking occupancy one hour ahead."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    lit,
    when,
)

from citytide.functions.numbers import is_finite
from citytide.functions.times import (
    HOUR,
    period_number,
    period_start,
    timestamp_ntz_lit,
)
from citytide.operators.profiles import compute_hourly_means, select_valid_facts
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import checkpoint

TRAIN_BEFORE = "2026-07-08"

# Deviations older than this are not predictive and are ignored.
_LOOKBACK_HOURS = 6

# An hourly change above this fraction of capacity is more likely a bad reading than the start of a trend.
_SPIKE_THRESHOLD = 0.15

_MEDIAN_SQL = "(last_1 + last_2 + last_3 - least(last_1, last_2, last_3) - greatest(last_1, last_2, last_3))"
_FEATURE_EXPRS = (
    "last_1",
    "last_2",
    "last_3",
    _MEDIAN_SQL,
    f"least(greatest(last_1 - {_MEDIAN_SQL}, -{_SPIKE_THRESHOLD}D), {_SPIKE_THRESHOLD}D)",
)


def _with_history_features(hourly: DataFrame) -> DataFrame:
    """Add ``typical``, the mean for that hour on earlier days of the same type, and three lagged deviations from it.

    All windows share one shuffle by zone, and each holds at most one row per clock hour.
    """
    hour_window = Window.partitionBy("code", "hour_of_day")
    day_type_window = Window.partitionBy("code", "hour_of_day", "weekend").orderBy(
        "clock_hour"
    )
    zone_window = Window.partitionBy("code").orderBy("clock_hour")
    finite_actual = when(is_finite("actual"), col("actual"))

    def lag_deviation(offset: int) -> Column:
        is_recent = (
            col("clock_hour") - lag("clock_hour", offset).over(zone_window)
            <= _LOOKBACK_HOURS
        )
        return coalesce(
            when(is_recent, lag("deviation", offset).over(zone_window)), lit(0.0)
        )

    return (
        hourly.repartition("code")
        .withColumns(
            {
                "hour_of_day": expr("clock_hour % 24"),
                "weekend": expr("clock_hour DIV 24 % 7 >= 5"),
            }
        )
        .withColumn(
            "typical",
            avg(finite_actual).over(
                day_type_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "baseline", avg(when(col("is_training"), col("actual"))).over(hour_window)
        )
        .withColumn("deviation", finite_actual - col("typical"))
        .withColumns({f"last_{offset}": lag_deviation(offset) for offset in (1, 2, 3)})
    )


def parking_occupancy_forecast(
    spark: SparkSession, location: Location, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Return the forecast, actual value and hour-of-day ``baseline`` for each zone and hour from ``train_before`` on.

    The forecast is the zone's historical mean for that hour and day type, plus a deviation predicted by linear
    regression on lagged deviations. One model serves all zones; it is fitted only on hours before ``train_before``.
    """
    facts = select_valid_facts(read_table(spark, location, "zone_hourly")).filter(
        "parking IS NOT NULL"
    )
    is_training = (
        col("clock_hour") < period_number(timestamp_ntz_lit(train_before), HOUR)
    ).alias("is_training")
    hourly = compute_hourly_means(facts).select(
        "code", "clock_hour", col("parking").alias("actual"), is_training
    )
    hourly = checkpoint(_with_history_features(hourly).drop("hour_of_day", "weekend"))

    features = [expr(feature) for feature in _FEATURE_EXPRS]
    training_data = hourly.filter("is_training AND deviation IS NOT NULL")
    predicted_deviation = lit(0.0)
    if not training_data.isEmpty():
        vectors = training_data.select(
            "deviation", array_to_vector(array(*features)).alias("features")
        )
        model = LinearRegression(
            labelCol="deviation", solver="normal", regParam=1e-6
        ).fit(vectors)
        terms = [
            float(weight) * feature
            for weight, feature in zip(model.coefficients, features)
        ]
        predicted_deviation = sum(terms, lit(model.intercept))

    seasonal_mean = coalesce(
        "typical", when(is_finite("baseline"), col("baseline")), lit(0.0)
    )
    return hourly.filter("NOT is_training AND baseline IS NOT NULL").select(
        "code",
        period_start("clock_hour", HOUR).alias("hour_at"),
        "actual",
        "baseline",
        greatest(seasonal_mean + predicted_deviation, lit(0.0)).alias("forecast"),
    )
