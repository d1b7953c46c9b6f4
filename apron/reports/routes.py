"""Traffic, ground times and equipment usage by route and airport.

The flight-to-route join key includes the take-off time at sub-second precision, so these reports
join before truncating it to whole seconds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    pmod,
    struct,
)

from apron.columns import (
    AIRPORT_COLUMNS,
    EQUIPMENT_JOIN_KEY,
    FLIGHT_COLUMNS,
    ROUTE_DETAILS,
    ROUTE_JOIN_KEY,
)
from apron.functions.measures import sum_minutes_by_type
from apron.functions.ordering import nulls_last_sort_key
from apron.functions.times import HOUR, MINUTE, seconds_to_minutes, to_epoch_period
from apron.operators import facts
from apron.operators.facts import (
    DEPARTURE_DELAY_SPAN,
    SESSION_SPAN,
    STAY_SPAN,
    TURNAROUND_SPAN,
)
from apron.operators.intervals import with_longest_overlap
from apron.operators.joins import lookup_join
from apron.operators.ranking import exact_percentiles
from apron.settings import DEFAULT_RULES, Rules
from apron.sizing import in_small_tasks


def performance(
    flights: DataFrame, routes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return traffic, turnaround percentiles and late departures per route and flight type.

    Percentiles cover normal turnarounds only. A flight that matches conflicting routes is counted
    once for each route.
    """
    flight_routes = _join_flights_to_routes(flights, routes, ROUTE_DETAILS, rules)
    flight_routes = flight_routes.withColumn(
        "turnaround", facts.length(TURNAROUND_SPAN)
    )
    is_normal = facts.is_duration_within(TURNAROUND_SPAN, rules.turnaround)
    is_late = facts.length(DEPARTURE_DELAY_SPAN) > rules.on_time_mins * MINUTE
    traffic = flight_routes.groupBy(*ROUTE_DETAILS).agg(
        count("*").alias("flights"),
        count_distinct("airline_id").alias("airlines"),
        count_if(isnotnull("turnaround") & ~is_normal).alias("investigate_flights"),
        count_if(is_late).alias("late_departures"),
    )
    turnaround_percentiles = exact_percentiles(
        flight_routes.filter(is_normal),
        ROUTE_DETAILS,
        "turnaround",
        {"p50": 50, "p90": 90},
    )
    return lookup_join(traffic, turnaround_percentiles, ROUTE_DETAILS).select(
        *ROUTE_DETAILS,
        "flights",
        "airlines",
        "investigate_flights",
        seconds_to_minutes("p50").alias("median_turnaround"),
        seconds_to_minutes("p90").alias("p90_turnaround"),
        "late_departures",
    )


def taxi_times(
    flights: DataFrame, routes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return mean taxi-in, stand and taxi-out minutes per airport and local off-block hour.

    A flight's airport is the source of its route. Only flights with a normal turnaround and all
    four actual timestamps in chronological order are included.
    """
    taxi_in = facts.length(("touch_down", "on_block"))
    taxi_out = facts.length(("off_block", "take_off"))
    hour_of_day = pmod(to_epoch_period("off_block", HOUR), lit(24)).cast("int")
    return (
        _join_flights_to_routes(
            flights, routes.dropna(subset=["source"]), ("source",), rules
        )
        .filter(
            "touch_down <= on_block AND on_block <= off_block AND off_block <= take_off"
        )
        .filter(facts.is_duration_within(TURNAROUND_SPAN, rules.turnaround))
        .groupBy(col("source").alias("airport"), hour_of_day.alias("hour_of_day"))
        .agg(
            count("*").alias("flights"),
            seconds_to_minutes(avg(taxi_in)).alias("avg_taxi_in_mins"),
            seconds_to_minutes(avg(facts.length(STAY_SPAN))).alias("avg_stand_mins"),
            seconds_to_minutes(avg(taxi_out)).alias("avg_taxi_out_mins"),
            seconds_to_minutes(F.max(taxi_out)).alias("max_taxi_out_mins"),
        )
    )


@in_small_tasks
def equipment_usage(
    flights: DataFrame,
    equipment: DataFrame,
    routes: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate normal sessions and their minutes by airport pair, counting each exactly once.

    Each session is attributed to the flight with the same airline and gate whose stay overlaps it
    longest, with ties broken by earliest take-off. That flight is assigned the lexicographically
    smallest of its complete routes. Sessions with no matching flight or route are grouped under
    null airports.
    """
    stays = facts.stays(flights, rules, *EQUIPMENT_JOIN_KEY, "take_off_time")
    sessions = facts.get_normal_sessions(equipment, rules)
    attributed_sessions = with_longest_overlap(
        sessions,
        stays,
        EQUIPMENT_JOIN_KEY,
        SESSION_SPAN,
        STAY_SPAN,
        nulls_last_sort_key("take_off_time"),
    ).select(*sessions.columns, "chosen.take_off_time")
    deduplicated_routes = (
        routes.dropna(subset=[*ROUTE_JOIN_KEY, *AIRPORT_COLUMNS])
        .groupBy(*ROUTE_JOIN_KEY)
        .agg(F.min(struct(*AIRPORT_COLUMNS)).alias("route"))
        .select(*ROUTE_JOIN_KEY, "route.*")
    )
    return (
        lookup_join(attributed_sessions, deduplicated_routes, ROUTE_JOIN_KEY)
        .groupBy(*AIRPORT_COLUMNS)
        .agg(
            count("*").alias("sessions"),
            *sum_minutes_by_type(facts.length(SESSION_SPAN)),
        )
    )


def _join_flights_to_routes(
    flights: DataFrame, routes: DataFrame, route_columns: tuple[str, ...], rules: Rules
) -> DataFrame:
    """Inner join deduplicated flights and routes, converting flight times to local seconds."""
    return (
        flights.select(*FLIGHT_COLUMNS)
        .distinct()
        .join(
            routes.select(*ROUTE_JOIN_KEY, *route_columns).distinct(),
            list(ROUTE_JOIN_KEY),
        )
        .select(
            "airline_id",
            *route_columns,
            *facts.as_local_seconds(rules, *facts.MILESTONES),
        )
    )
