"""ETA estimation for trains that report a position but no countdown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    nullif,
    trim,
    when,
)

from citytide.functions.arrivals import (
    COUNTDOWN_MARKER,
    IS_VALID_COUNTDOWN,
    STOPPED_MARKER,
    parse_message_fields,
)
from citytide.functions.times import timestamp_ntz_lit
from citytide.operators.joins import null_safe_join
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import checkpoint

TRAIN_BEFORE = "2026-07-13"

# Grouping keys from coarsest to finest; each level refines the previous level's estimate.
_GROUPING_LEVELS = (
    ("kind", "stops", "is_standing"),
    ("subway_id", "kind", "stops", "is_standing"),
)

# Weight of the previous level's estimate, as a pseudo-count of rows in the finer group.
_PRIOR_ROWS = 2


def missing_eta_model(
    spark: SparkSession, location: Location, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Estimate the seconds to arrival for every line and position message.

    The estimate is the median countdown of training rows with the same position, per line where there is enough data.
    Unseen positions fall back to the number of stops times the median time per stop, and then to the global median.
    Countdowns have at most 3,600 distinct values, so exact medians need little memory regardless of group size.
    """
    arrivals = read_table(spark, location, "subway_arrivals").dropna(
        subset=["event_at", "subway_id", "arvl_msg2"]
    )
    is_labelled = coalesce(expr(IS_VALID_COUNTDOWN), lit(False))
    is_training = col("event_at") < timestamp_ntz_lit(train_before)
    seconds = when(is_labelled & is_training, col("barvl_dt_sec")).alias("seconds")
    counts = (
        arrivals.filter(~col("arvl_msg2").contains(COUNTDOWN_MARKER))
        .groupBy("subway_id", col("arvl_msg2").alias("msg"), seconds)
        .agg(
            count("*").alias("copies"),
            count_if(~is_labelled).alias("unlabelled_rows"),
            count_if(is_labelled & ~is_training).alias("test_rows"),
        )
    )
    fields = parse_message_fields(col("msg"))
    position_features = {
        "kind": fields["kind"],
        "stops": fields["stops"],
        "is_standing": trim("msg").endswith(STOPPED_MARKER),
    }
    messages = counts.groupBy("subway_id", "msg").agg(
        F.sum("unlabelled_rows").alias("unlabelled_rows"),
        F.sum("test_rows").alias("test_rows"),
        expr(
            "collect_list((seconds, copies)) FILTER (WHERE seconds IS NOT NULL) AS training"
        ),
    )
    messages = checkpoint(messages.withColumns(position_features))
    training_data = messages.select("subway_id", *position_features, inline("training"))

    global_median, median_per_stop = training_data.selectExpr(
        "percentile(seconds, 0.5, copies)",
        "percentile(seconds DIV nullif(stops, 0), 0.5, copies)",
    ).first()
    eta_from_stops = nullif("stops", lit(0)) * lit(median_per_stop).cast("double")
    estimates = messages.withColumn(
        "estimate", coalesce(eta_from_stops, lit(global_median or 0.0))
    )
    smoothed = expr(
        f"coalesce((median * n + estimate * {_PRIOR_ROWS}) / (n + {_PRIOR_ROWS}), estimate)"
    )
    for keys in _GROUPING_LEVELS:
        medians = training_data.groupBy(*keys).agg(
            expr("percentile(seconds, 0.5, copies) AS median"),
            F.sum("copies").alias("n"),
        )
        estimates = (
            null_safe_join(estimates, medians, keys, "left")
            .withColumn("estimate", smoothed)
            .drop("median", "n")
        )
    return estimates.selectExpr(
        "subway_id",
        "msg",
        "unlabelled_rows",
        "test_rows",
        "estimate AS estimated_eta_s",
    )
