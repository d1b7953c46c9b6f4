"""Route quality checks: join key conflicts, unmatched departures and diffs between extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, expr, when

from apron.columns import AIRPORT_COLUMNS, FLIGHT_COLUMNS, ROUTE_DETAILS, ROUTE_JOIN_KEY
from apron.functions.ordering import nulls_last_sort_key
from apron.operators.cleaning import to_local_times, union_tagged
from apron.operators.joins import lookup_join
from apron.operators.sequences import nearest_join
from apron.settings import DEFAULT_RULES, Rules


def key_conflicts(
    routes: DataFrame, flights: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find join keys with multiple distinct routes and count the flights each fans out in gold."""
    conflicts = (
        routes.dropna(subset=list(ROUTE_JOIN_KEY))
        .groupBy(*ROUTE_JOIN_KEY, *ROUTE_DETAILS)
        .agg(count("*").alias("copies"))
        .groupBy(*ROUTE_JOIN_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("variants"),
            count_distinct("destination").alias("destinations"),
        )
        .filter("variants > 1")
    )
    flight_counts = (
        flights.select(*FLIGHT_COLUMNS)
        .distinct()
        .groupBy(*ROUTE_JOIN_KEY)
        .agg(count("*").alias("flights"))
    )
    with_counts = conflicts.join(flight_counts, list(ROUTE_JOIN_KEY), "left").fillna(
        0, "flights"
    )
    return to_local_times(with_counts, ["take_off_time"], rules)


def diff_route_extracts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return routes present in only one of the two extracts, using null-safe equality.

    A route is ``rerouted`` if its join key also appears in the other extract, and otherwise
    ``removed`` or ``added``.
    """
    leg_key = (*ROUTE_JOIN_KEY, *AIRPORT_COLUMNS)
    legs = (
        union_tagged({"old": old.select(*leg_key), "new": new.select(*leg_key)}, "side")
        .groupBy(*leg_key)
        .agg(
            expr("bool_or(side = 'old') AS in_old"),
            expr("bool_or(side = 'new') AS in_new"),
        )
    )
    departures = legs.groupBy(*ROUTE_JOIN_KEY).agg(
        (bool_or("in_old") & bool_or("in_new")).alias("in_both")
    )
    in_old = col("in_old")
    change_type = (
        when(col("in_both"), "rerouted").when(in_old, "removed").otherwise("added")
    )
    return lookup_join(
        legs.filter("in_old != in_new"), departures, ROUTE_JOIN_KEY
    ).select(
        *leg_key,
        when(in_old, "old").otherwise("new").alias("side"),
        change_type.alias("change"),
    )


def nearest_routes(
    flights: DataFrame,
    routes: DataFrame,
    tolerance_seconds: int = 60,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Match each departure with no exact route to its airline's nearest unmatched route.

    A few seconds of clock skew between the feeds breaks the exact join. Ties are broken by the
    earlier route, then the smallest values. Route columns are null if none is within tolerance.
    """
    join_key = list(ROUTE_JOIN_KEY)
    departures = flights.select(*join_key).dropna().distinct()
    deduped_routes = (
        routes.dropna(subset=join_key)
        .groupBy(*join_key)
        .agg(F.min(nulls_last_sort_key(*ROUTE_DETAILS)).alias("route"))
    )
    matched = nearest_join(
        departures.join(deduped_routes, join_key, "anti"),
        deduped_routes.join(departures, join_key, "anti"),
        ["airline_id"],
        "take_off_time",
        tolerance_seconds,
    ).select(
        *join_key,
        col("nearest.take_off_time").alias("route_take_off_time"),
        *(f"nearest.route.{name}" for name in ROUTE_DETAILS),
    )
    return to_local_times(matched, ["take_off_time", "route_take_off_time"], rules)
