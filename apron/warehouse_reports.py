"""Run reports, data quality checks and models against the warehouse tables.

Report inputs are injected by parameter name: ``flights``, ``equipment``, ``gpu`` and ``routes``
receive the bronze tables, ``gold`` the gold table and ``gates`` the gate-to-airport mapping.
"""

import inspect
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from apron.models import anomalies, demand, maintenance, session_usage
from apron.models.training import Backtest
from apron.quality import feeds, route_matching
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
from apron.settings import DEFAULT_RULES, Rules
from apron.sources.extracts import GPU
from apron.sources.warehouse import Warehouse

_REPORT_FUNCTIONS = (
    airlines.flight_lateness,
    airlines.daily_punctuality,
    airlines.rolling_turnaround,
    airlines.turnaround_outliers,
    airlines.worst_gates,
    airlines.scorecard,
    airports.daily_operations,
    gates.daily_occupancy,
    gates.conflicts,
    gates.knock_on_chains,
    ground_power.stay_coverage,
    ground_power.hookup_lag,
    ground_power.outages,
    usage.monthly_statements,
    usage.usage_cube,
    usage.peak_concurrency,
    usage.stitch_sessions,
    devices.abnormal_streaks,
    devices.gate_history,
    devices.overlapping_sessions,
    devices.sharing_pools,
    routes.performance,
    routes.taxi_times,
    routes.equipment_usage,
    network.hub_rank,
    network.fewest_legs,
    estimates.usage_percentiles,
    estimates.busiest_routes,
    estimates.audit_sample,
    feeds.delivery_lag,
    feeds.clock_faults,
    feeds.join_fanout,
    feeds.orphan_sessions,
    feeds.recover_airlines,
    route_matching.key_conflicts,
    route_matching.nearest_routes,
    anomalies.score_sessions,
    demand.backtest_demand,
    maintenance.cluster_devices,
    session_usage.impute_usage,
)

# Report registry keyed by "<module>.<function>", such as gates.conflicts.
REPORTS: dict[str, Callable[..., DataFrame | Backtest]] = {
    f"{report.__module__.rsplit('.', 1)[1]}.{report.__name__}": report
    for report in _REPORT_FUNCTIONS
}


def run_report(
    name: str, warehouse: Warehouse, cutoff: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the named report on the warehouse tables. Models train on dates before ``cutoff``."""
    providers = {
        "flights": warehouse.bronze_flights.read,
        "equipment": warehouse.read_equipment,
        "gpu": warehouse.bronze_feed(GPU).read,
        "routes": warehouse.bronze_routes.read,
        "gold": warehouse.gold_analysis.read,
        "gates": airports.gate_table(warehouse).read,
        "cutoff": lambda: cutoff,
        "rules": lambda: rules,
    }
    report = REPORTS[name]
    parameters = inspect.signature(report).parameters
    result = report(
        **{key: provider() for key, provider in providers.items() if key in parameters}
    )
    return result.predictions if isinstance(result, Backtest) else result
