"""Report queries that read from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from apron.plans.queries import gold_comprehensive_analysis
from apron.reports import (
    airlines,
    airports,
    devices,
    estimates,
    gates,
    ground_power,
    network,
    routes,
    usage,
)
from apron.sources.extracts import Sources
from apron.sources.warehouse import Warehouse


def silver_flight_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the arrival and departure delay of each flight."""
    return airlines.flight_lateness(Sources.in_folder(spark, source_dir).flights)


def airline_daily_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily on-time arrival and departure rates per airline."""
    return airlines.daily_punctuality(Sources.in_folder(spark, source_dir).flights)


def airline_rolling_turnaround(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each airline's rolling 7-day mean turnaround with the previous week's."""
    return airlines.rolling_turnaround(Sources.in_folder(spark, source_dir).flights)


def turnaround_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return turnarounds that are outliers within their airline."""
    return airlines.turnaround_outliers(Sources.in_folder(spark, source_dir).flights)


def worst_gates_per_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each airline's top three gates by total departure delay minutes."""
    return airlines.worst_gates(Sources.in_folder(spark, source_dir).flights)


def airline_scorecard_from_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the gold table by airline, counting each flight and session once."""
    return airlines.scorecard(gold_comprehensive_analysis(spark, source_dir))


def gate_daily_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return occupancy per gate and local day."""
    return gates.daily_occupancy(Sources.in_folder(spark, source_dir).flights)


def gate_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return pairs of flights with overlapping stays at the same gate."""
    return gates.conflicts(Sources.in_folder(spark, source_dir).flights)


def knock_on_delay_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return delay chains where each aircraft waited for the previous one to leave the gate."""
    return gates.knock_on_chains(Sources.in_folder(spark, source_dir).flights)


def flight_equipment_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each gate stay's GPU and PCA coverage and its time without ground power."""
    sources = Sources.in_folder(spark, source_dir)
    return ground_power.stay_coverage(sources.flights, sources.equipment)


def ground_power_hookup_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ground power hookup rate and lag per airline."""
    sources = Sources.in_folder(spark, source_dir)
    return ground_power.hookup_lag(sources.flights, sources.gpu)


def gate_ground_power_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return periods when three or more consecutive aircraft at a gate had no ground power."""
    sources = Sources.in_folder(spark, source_dir)
    return ground_power.outages(sources.flights, sources.gpu)


def airline_monthly_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each airline's monthly GPU and PCA usage statement, as published to gold."""
    warehouse = Warehouse.temporary(spark)
    usage.publish_statements(warehouse, Sources.in_folder(spark, source_dir).equipment)
    return usage.statement_table(warehouse).read()


def equipment_usage_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sessions and usage by equipment type, quality flag and airline, with all subtotals."""
    return usage.usage_cube(Sources.in_folder(spark, source_dir).equipment)


def equipment_peak_concurrency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return peak concurrent sessions per equipment type and local hour."""
    return usage.peak_concurrency(Sources.in_folder(spark, source_dir).equipment)


def stitched_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge sessions split by brief disconnects into continuous connections."""
    return usage.stitch_sessions(Sources.in_folder(spark, source_dir).equipment)


def device_abnormal_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return devices with three or more consecutive abnormal sessions."""
    return devices.abnormal_streaks(Sources.in_folder(spark, source_dir).equipment)


def device_gate_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the gate assignment history of each device."""
    return devices.gate_history(Sources.in_folder(spark, source_dir).equipment)


def device_overlapping_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sessions that started before an earlier session on the same device ended."""
    return devices.overlapping_sessions(Sources.in_folder(spark, source_dir).equipment)


def equipment_sharing_pools(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group gates into pools that share mobile equipment."""
    return devices.sharing_pools(Sources.in_folder(spark, source_dir).equipment)


def route_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return traffic, turnaround percentiles and late departures per route."""
    sources = Sources.in_folder(spark, source_dir)
    return routes.performance(sources.flights, sources.routes)


def taxi_times_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return taxi-in, stand and taxi-out minutes per airport and local hour of day."""
    sources = Sources.in_folder(spark, source_dir)
    return routes.taxi_times(sources.flights, sources.routes)


def route_equipment_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return equipment usage per route, attributing each normal session to one flight."""
    sources = Sources.in_folder(spark, source_dir)
    return routes.equipment_usage(sources.flights, sources.equipment, sources.routes)


def airport_daily_operations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily traffic, late departures and equipment minutes per airport, mapped by gate."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    airports.publish_gates(warehouse, sources.flights, sources.routes)
    gate_lookup = airports.gate_table(warehouse).read()
    return airports.daily_operations(sources.flights, sources.equipment, gate_lookup)


def airport_hub_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score airports by their centrality in the route network."""
    return network.hub_rank(Sources.in_folder(spark, source_dir).routes)


def airport_fewest_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the minimum number of legs from the busiest airport to each airport."""
    return network.fewest_legs(Sources.in_folder(spark, source_dir).routes)


def approx_usage_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate session duration percentiles per equipment type and airline."""
    return estimates.usage_percentiles(Sources.in_folder(spark, source_dir).equipment)


def approx_monthly_distinct_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct devices and gates per airline and month from stored daily summaries."""
    warehouse = Warehouse.temporary(spark)
    estimates.store_daily_summaries(
        warehouse, Sources.in_folder(spark, source_dir).equipment
    )
    return estimates.monthly_distinct_devices(estimates.summary_table(warehouse).read())


def approx_busiest_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the airport pairs that account for a significant share of all departures."""
    return estimates.busiest_routes(Sources.in_folder(spark, source_dir).routes)


def audit_sample_by_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a reproducible random sample of 200 sessions per equipment type and quality flag."""
    return estimates.audit_sample(Sources.in_folder(spark, source_dir).equipment)
