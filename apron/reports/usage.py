"""GPU and PCA usage reports: monthly statements, dashboard totals and peak concurrency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    lit,
    trunc,
    when,
)

from apron.columns import SESSION_IDS, DEVICE_KEY
from apron.functions.measures import sum_minutes_by_type
from apron.functions.times import (
    DAY,
    HOUR,
    from_epoch_day,
    seconds_to_minutes,
    to_epoch_period,
    from_epoch_seconds,
    sum_minutes,
)
from apron.operators import facts
from apron.operators.facts import SESSION_SPAN
from apron.operators.intervals import (
    explode_endpoints,
    merge_intervals,
    split_by_period,
)
from apron.settings import DEFAULT_RULES, Limits, Rules
from apron.sizing import in_small_tasks
from apron.sources.table import Table, WriteReport
from apron.sources.warehouse import Layer, Warehouse


def monthly_statements(equipment: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate equipment usage by airline and month.

    Returns normal session counts and minutes by type, plus the abnormal session count. Each
    session is attributed entirely to its start month, regardless of when it was received.
    """
    is_normal = facts.is_duration_within(SESSION_SPAN, rules.usage)
    equipment_type = col("type_of_event")
    gpu_mins, pca_mins = sum_minutes_by_type(
        when(is_normal, facts.length(SESSION_SPAN))
    )
    month = trunc(from_epoch_day(to_epoch_period("start", DAY)), "month")
    return (
        facts.sessions(equipment, rules)
        .dropna(subset=["airline_id", "start"])
        .groupBy("airline_id", month.alias("usage_month"))
        .agg(
            count_if(is_normal & (equipment_type == "GPU")).alias("gpu_sessions"),
            gpu_mins,
            count_if(is_normal & (equipment_type == "PCA")).alias("pca_sessions"),
            pca_mins,
            count_if(~is_normal).alias("abnormal_sessions"),
        )
    )


def statement_table(warehouse: Warehouse) -> Table:
    """Return the gold table that stores ``monthly_statements``."""
    return warehouse.table(Layer.GOLD, "airline_monthly_usage")


def publish_statements(
    warehouse: Warehouse, equipment: DataFrame, rules: Rules = DEFAULT_RULES
) -> WriteReport:
    """Overwrite the statement table with monthly statements computed from ``equipment``."""
    return statement_table(warehouse).overwrite(monthly_statements(equipment, rules))


def usage_cube(equipment: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate sessions, devices and minutes for every combination of type, flag and airline.

    ``level`` is the grouping ID, a bitmask of the rolled-up dimensions (type 4, flag 2, airline 1).
    It distinguishes subtotals from sessions with a null airline. Sessions are pre-aggregated per
    device and group because the cube expands each input row into eight.
    """
    dimensions = ("type_of_event", "operation_flag", "airline_id")
    return (
        facts.sessions(equipment, rules)
        .groupBy(*DEVICE_KEY, facts.session_flag(rules), "airline_id")
        .agg(
            count("*").alias("sessions"),
            F.sum(facts.length(SESSION_SPAN)).alias("seconds"),
        )
        .withColumn("unit", concat("type_of_event", lit("/"), "device_id"))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("sessions").alias("sessions"),
            count_distinct("unit").alias("devices"),
            sum_minutes("seconds").alias("usage_mins"),
        )
        .filter("sessions > 0")
        .select("level", *dimensions, "sessions", "devices", "usage_mins")
    )


def peak_concurrency(equipment: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return peak concurrent normal sessions and the earliest peak time per type and local hour.

    Sessions are split at hour boundaries so the sweep line runs independently for each hour.
    Starts and ends are pre-aggregated into a net change per second, which bounds each window
    partition to one row per second.
    """
    group_keys = ("type_of_event", "hour")
    hourly_segments = split_by_period(
        facts.get_normal_sessions(equipment, rules), SESSION_SPAN, HOUR, "hour"
    )
    concurrency = F.sum("change").over(Window.partitionBy(*group_keys).orderBy("time"))
    return (
        explode_endpoints(hourly_segments, SESSION_SPAN)
        .groupBy(*group_keys, "time")
        .agg(F.sum("change").alias("change"))
        .withColumn("running", concurrency)
        .groupBy(*group_keys)
        .agg(
            from_epoch_seconds(col("hour") * HOUR).alias("hour_start"),
            F.max("running").alias("peak_sessions"),
            from_epoch_seconds(expr("max_by(time, struct(running, -time))")).alias(
                "peak_time"
            ),
            sum_minutes(expr(f"change * (hour * {HOUR} - time)")).alias("running_mins"),
        )
        .drop("hour")
    )


@in_small_tasks
def stitch_sessions(
    equipment: DataFrame, max_gap_seconds: int = 120, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge sessions split by brief disconnects into connections, each with a quality flag.

    Sessions are merged if device, airline and gate match and no gap exceeds ``max_gap_seconds``.
    Sessions with a negative or excessive duration are excluded so they cannot absorb adjacent ones.
    """
    valid_sessions = (
        facts.sessions(equipment, rules)
        .dropna()
        .filter(facts.is_duration_within(SESSION_SPAN, Limits(0, rules.usage.high)))
    )
    return merge_intervals(
        valid_sessions, SESSION_IDS, SESSION_SPAN, max_gap=max_gap_seconds
    ).select(
        *SESSION_IDS,
        from_epoch_seconds("start").alias("connection_start"),
        from_epoch_seconds("end").alias("connection_end"),
        "pieces",
        seconds_to_minutes(facts.length(SESSION_SPAN)).alias("usage_in_mins"),
        facts.session_flag(rules),
    )
