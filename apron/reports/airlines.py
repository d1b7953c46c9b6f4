"""Airline punctuality and turnaround reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    isnotnull,
    to_date,
    when,
)

from apron.columns import FLIGHT_COLUMNS, FLIGHT_IDS, SESSION_COLUMNS
from apron.functions.measures import INVESTIGATE, NORMAL, floor_at_zero, turnaround_flag
from apron.functions.times import (
    DAY,
    MINUTE,
    from_epoch_day,
    seconds_to_minutes,
    to_local_time,
    to_epoch_period,
)
from apron.operators import facts
from apron.operators.facts import (
    ARRIVAL_DELAY_SPAN,
    DEPARTURE_DELAY_SPAN,
    TURNAROUND_SPAN,
)
from apron.operators.joins import lookup_join
from apron.operators.ranking import exact_percentiles, top_n_per_group
from apron.settings import DEFAULT_RULES, Rules


def flight_lateness(flights: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute arrival and departure delay in minutes for every flight row, including duplicates.

    ``lateness_added`` is the delay added at the airport, negative if time was made up.
    """
    return flights.select(
        *FLIGHT_IDS,
        to_date(to_local_time("estimated_time_of_departure", rules)).alias(
            "departure_date"
        ),
        *facts.as_local_seconds(rules, *ARRIVAL_DELAY_SPAN, *DEPARTURE_DELAY_SPAN),
    ).select(
        *FLIGHT_IDS,
        "departure_date",
        seconds_to_minutes(floor_at_zero(facts.length(ARRIVAL_DELAY_SPAN))).alias(
            "arrival_lateness"
        ),
        seconds_to_minutes(floor_at_zero(facts.length(DEPARTURE_DELAY_SPAN))).alias(
            "departure_lateness"
        ),
        expr("departure_lateness - arrival_lateness AS lateness_added"),
    )


def daily_punctuality(flights: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute on-time arrival and departure rates per airline and planned departure date."""
    arrival_delay = facts.length(ARRIVAL_DELAY_SPAN)
    departure_delay = facts.length(DEPARTURE_DELAY_SPAN)

    def on_time_share(delay: Column) -> Column:
        return avg((delay <= rules.on_time_mins * MINUTE).cast("int"))

    return (
        facts.flights(flights, rules)
        .dropna(subset=["airline_id", "planned_departure"])
        .groupBy(
            "airline_id",
            from_epoch_day(to_epoch_period("planned_departure", DAY)).alias(
                "flight_date"
            ),
        )
        .agg(
            F.count("*").alias("flights"),
            F.count(arrival_delay).alias("arrivals"),
            F.count(departure_delay).alias("departures"),
            on_time_share(arrival_delay).alias("on_time_arrival_share"),
            on_time_share(departure_delay).alias("on_time_departure_share"),
            seconds_to_minutes(avg(floor_at_zero(departure_delay))).alias(
                "avg_departure_lateness"
            ),
        )
    )


def rolling_turnaround(flights: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute daily, 7-day and prior 7-day mean normal turnaround per airline and take-off date.

    The trailing windows span calendar days. They sum daily totals, so each window holds one row
    per day while the means remain weighted by flight count.
    """
    window = Window.partitionBy("airline_id").orderBy("day")
    this_week = window.rangeBetween(-6, 0)
    prior_week = window.rangeBetween(-13, -7)
    total_seconds = F.sum("seconds")
    flight_count = F.sum("flights")
    return (
        facts.flights(flights, rules)
        .filter(
            isnotnull("airline_id")
            & facts.is_duration_within(TURNAROUND_SPAN, rules.turnaround)
        )
        .groupBy("airline_id", to_epoch_period("take_off", DAY).alias("day"))
        .agg(
            F.count("*").alias("flights"),
            F.sum(facts.length(TURNAROUND_SPAN)).alias("seconds"),
        )
        .select(
            "airline_id",
            from_epoch_day("day").alias("flight_date"),
            "flights",
            seconds_to_minutes(expr("seconds / flights")).alias("avg_turnaround"),
            flight_count.over(this_week).alias("flights_7d"),
            seconds_to_minutes(
                total_seconds.over(this_week) / flight_count.over(this_week)
            ).alias("avg_turnaround_7d"),
            seconds_to_minutes(
                total_seconds.over(prior_week) / flight_count.over(prior_week)
            ).alias("avg_turnaround_prior_7d"),
        )
    )


def turnaround_outliers(flights: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find flights whose turnaround is an outlier for their airline, using Tukey's fences.

    The fences lie 1.5 interquartile ranges outside the airline's exact quartiles.
    ``turnaround_flag`` shows whether the fixed thresholds would also have flagged the flight.
    """
    turnarounds = (
        facts.flights(flights, rules)
        .withColumn("seconds", facts.length(TURNAROUND_SPAN))
        .dropna(subset=["airline_id", "seconds"])
    )
    quartiles = exact_percentiles(
        turnarounds, ["airline_id"], "seconds", {"q1": 25, "q3": 75}
    )
    minutes = seconds_to_minutes("seconds")
    return (
        lookup_join(turnarounds, quartiles, ["airline_id"], "inner")
        .filter("2 * greatest(q1 - seconds, seconds - q3) > 3 * (q3 - q1)")
        .select(
            *FLIGHT_IDS,
            *facts.as_timestamps("on_block"),
            minutes.alias("turnaround_time"),
            seconds_to_minutes("q1").alias("q1_mins"),
            seconds_to_minutes("q3").alias("q3_mins"),
            expr("if(seconds < q1, 'short', 'long') AS side"),
            turnaround_flag(minutes, rules.turnaround).alias("turnaround_flag"),
        )
    )


def worst_gates(
    flights: DataFrame, count: int = 3, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each airline's top gates by departure delay, with their share of its total delay."""
    delay = floor_at_zero(facts.length(DEPARTURE_DELAY_SPAN))
    gate_delays = (
        facts.flights(flights, rules)
        .dropna(subset=["airline_id", "gate_id", *DEPARTURE_DELAY_SPAN])
        .groupBy("airline_id", "gate_id")
        .agg(F.count("*").alias("flights"), F.sum(delay).alias("late"))
        .filter("late > 0")
    )
    airline_totals = gate_delays.groupBy("airline_id").agg(
        F.sum("late").alias("airline_late")
    )
    top_gates = top_n_per_group(
        gate_delays, ["airline_id"], [desc("late"), "gate_id"], count, "gate_rank"
    )
    return top_gates.join(airline_totals, "airline_id").select(
        "airline_id",
        "gate_rank",
        "gate_id",
        "flights",
        seconds_to_minutes("late").alias("late_mins"),
        expr("late / airline_late AS share_of_airline"),
    )


def scorecard(gold: DataFrame) -> DataFrame:
    """Summarize gold rows per airline, counting each flight and each session once.

    Gold joins flights and sessions many-to-many, so each is first deduplicated to its own
    grain. Flights with a null airline form one group.
    """
    measures = ("turnaround_time", "delay_in_arrival", "delay_in_departure")
    flight_stats = (
        gold.groupBy(*FLIGHT_COLUMNS, *measures, "turnaround_flag")
        .agg(F.count("*").alias("gold_rows"))
        .groupBy("airline_id")
        .agg(
            F.sum("gold_rows").alias("gold_rows"),
            F.count("*").alias("flights"),
            count_if(col("turnaround_flag") == INVESTIGATE).alias(
                "investigate_flights"
            ),
            *(avg(name).alias(f"avg_{name}") for name in measures),
        )
    )
    normal_usage = when(col("operation_flag") == NORMAL, col("usage_in_mins"))
    session_stats = (
        gold.dropna(subset=["type_of_event"])
        .select(*SESSION_COLUMNS, normal_usage.alias("normal_usage"))
        .distinct()
        .groupBy("airline_id")
        .agg(
            F.count("*").alias("sessions"),
            F.sum("normal_usage").alias("normal_usage_mins"),
        )
    )
    destination_counts = gold.groupBy("airline_id").agg(
        count_distinct("destination").alias("destinations")
    )
    with_sessions = lookup_join(flight_stats, session_stats, ["airline_id"])
    return lookup_join(with_sessions, destination_counts, ["airline_id"]).fillna(
        0, ["sessions", "normal_usage_mins"]
    )
