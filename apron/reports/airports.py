"""Daily operations per airport. No source maps gates to airports, so this is inferred from routes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    min_by,
    struct,
    when,
)

from apron.columns import ROUTE_JOIN_KEY
from apron.functions.measures import sum_minutes_by_type
from apron.functions.times import DAY, MINUTE, from_epoch_day, to_epoch_period
from apron.operators import facts
from apron.operators.facts import DEPARTURE_DELAY_SPAN, SESSION_SPAN
from apron.operators.joins import lookup_join
from apron.settings import DEFAULT_RULES, Rules
from apron.sources.table import Table, WriteReport
from apron.sources.warehouse import Layer, Warehouse


def gate_table(warehouse: Warehouse) -> Table:
    """Return the lookup table of gates with a known airport, used to roll up gate reports."""
    return warehouse.table(Layer.SILVER, "gate_airports")


def gate_airports(flights: DataFrame, routes: DataFrame) -> DataFrame:
    """Infer each gate's ``airport`` as its most frequent origin, breaking ties alphabetically."""
    departures = flights.select(*ROUTE_JOIN_KEY, "gate_id").dropna().distinct()
    origins = routes.select(*ROUTE_JOIN_KEY, "source").dropna().distinct()
    return (
        lookup_join(departures, origins, ROUTE_JOIN_KEY, "inner")
        .groupBy("gate_id", "source")
        .count()
        .groupBy("gate_id")
        .agg(min_by("source", struct(-col("count"), "source")).alias("airport"))
    )


def publish_gates(
    warehouse: Warehouse, flights: DataFrame, routes: DataFrame
) -> WriteReport:
    """Rebuild ``gate_table``."""
    return gate_table(warehouse).overwrite(gate_airports(flights, routes))


def daily_operations(
    flights: DataFrame,
    equipment: DataFrame,
    gates: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report flights, gates used, late departures and equipment minutes per airport and local date.

    Flights count on their on-block date, with or without a route, and normal sessions on their
    start date. Rows whose gate is missing from ``gates`` are grouped under a null airport.
    """
    is_late = facts.length(DEPARTURE_DELAY_SPAN) > rules.on_time_mins * MINUTE
    flight_events = (
        facts.flights(flights, rules)
        .dropna(subset=["on_block"])
        .select("gate_id", "on_block", is_late.alias("is_late"))
    )
    sessions = facts.get_normal_sessions(equipment, rules).select(
        "gate_id", "type_of_event", *SESSION_SPAN
    )
    events = flight_events.unionByName(sessions, allowMissingColumns=True)
    local_date = from_epoch_day(to_epoch_period(coalesce("on_block", "start"), DAY))
    return (
        lookup_join(events, gates, ["gate_id"])
        .groupBy("airport", local_date.alias("local_date"))
        .agg(
            count("on_block").alias("flights"),
            count_distinct(when(isnotnull("on_block"), col("gate_id"))).alias(
                "gates_used"
            ),
            count_if("is_late").alias("late_departures"),
            *sum_minutes_by_type(facts.length(SESSION_SPAN)),
        )
    )
