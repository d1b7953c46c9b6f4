"""Silver-to-gold transformations that join flights to their equipment sessions and routes.

Gold contains no duplicate rows. The three narrow inputs are deduplicated before the join fans them
out, so the wide result never has to be shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, desc_nulls_last

from apron.columns import (
    EQUIPMENT_JOIN_KEY,
    ROUTE_DETAILS,
    ROUTE_JOIN_KEY,
    SESSION_TIMES,
)
from apron.operators.audit import preview
from apron.operators.intervals import overlap_join
from apron.operators.joins import (
    left_join_distinct,
    tiled_left_join,
    filter_non_null_keys,
)
from apron.scratch import materialize

SESSION_DETAILS = (
    "device_id",
    *SESSION_TIMES,
    "type_of_event",
    "usage_in_mins",
    "operation_flag",
)

_STAY_COLUMNS = ("on_block_time", "off_block_time")


def select_joinable_sessions(equipment: DataFrame) -> DataFrame:
    """Select equipment rows with non-null join keys, keeping only the columns needed for gold."""
    return filter_non_null_keys(equipment, EQUIPMENT_JOIN_KEY).select(
        *EQUIPMENT_JOIN_KEY, *SESSION_DETAILS
    )


def deduplicate_sessions(equipment: DataFrame) -> DataFrame:
    """Return the distinct rows of ``select_joinable_sessions``."""
    return select_joinable_sessions(equipment).distinct()


def join_routes(flights: DataFrame, routes: DataFrame) -> DataFrame:
    """Left join flights to distinct routes on airline and exact take-off time."""
    route_details = routes.select(*ROUTE_JOIN_KEY, *ROUTE_DETAILS)
    return left_join_distinct(flights, route_details, ROUTE_JOIN_KEY).select(
        *flights.columns, *ROUTE_DETAILS
    )


def join_equipment(flights: DataFrame, equipment: DataFrame) -> DataFrame:
    """Left join flights to distinct sessions on airline and gate, regardless of date."""
    sizing_inputs = (flights, select_joinable_sessions(equipment))
    joined = tiled_left_join(
        flights, deduplicate_sessions(equipment), EQUIPMENT_JOIN_KEY, sizing_inputs
    )
    return joined.select(*flights.columns, *SESSION_DETAILS)


def comprehensive_analysis(
    flights: DataFrame, equipment: DataFrame, routes: DataFrame
) -> DataFrame:
    """Build the gold table from the three silver tables.

    Each flight is joined to *every* session for its airline and gate, regardless of time, so a
    plain sum over the result overcounts flights and sessions.
    """
    flights_with_routes = join_routes(flights, routes)
    sessions = select_joinable_sessions(equipment)
    joined = tiled_left_join(
        flights_with_routes,
        sessions,
        EQUIPMENT_JOIN_KEY,
        (flights, sessions),
        distinct=True,
    )
    return joined.select(*flights.columns, *SESSION_DETAILS, *ROUTE_DETAILS)


def stand_time_analysis(
    flights: DataFrame, equipment: DataFrame, routes: DataFrame
) -> DataFrame:
    """Like ``comprehensive_analysis``, but join only sessions that overlap the flight's stay."""
    stays = flights.select(*EQUIPMENT_JOIN_KEY, *_STAY_COLUMNS).dropna().distinct()
    stay_sessions = overlap_join(
        stays,
        deduplicate_sessions(equipment),
        EQUIPMENT_JOIN_KEY,
        _STAY_COLUMNS,
        SESSION_TIMES,
    )
    return (
        join_routes(flights.distinct(), routes)
        .join(stay_sessions, stays.columns, "left")
        .select(*flights.columns, *SESSION_DETAILS, *ROUTE_DETAILS)
    )


def get_latest_departures(df: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` rows by take-off with a ``position``; other columns break ties."""
    tie_breakers = [
        asc_nulls_last(name) for name in df.columns if name != "take_off_time"
    ]
    return preview(df, count, [desc_nulls_last("take_off_time"), *tie_breakers])


def preview_analysis(
    flights: DataFrame, equipment: DataFrame, routes: DataFrame, count: int
) -> DataFrame:
    """Return ``get_latest_departures`` of the gold table without building the full table.

    Flight columns come first in the sort order and every flight yields at least one row, so the
    first ``count`` gold rows all come from the first ``count`` flights.
    """
    latest_flights = materialize(
        get_latest_departures(flights.distinct(), count).drop("position")
    )
    # Safe to broadcast in both joins: at most ``count`` rows.
    equipment = equipment.join(
        broadcast(latest_flights), list(EQUIPMENT_JOIN_KEY), "semi"
    )
    routes = routes.join(broadcast(latest_flights), list(ROUTE_JOIN_KEY), "semi")
    return get_latest_departures(
        comprehensive_analysis(latest_flights, equipment, routes), count
    )
