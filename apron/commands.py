"""CLI command handlers. Each handler's docstring is used as its help text."""

from argparse import Namespace
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from apron import catalog, warehouse_reports
from apron.models import departures, maintenance
from apron.models.training import Backtest
from apron.operators.analysis import get_latest_departures
from apron.operators.cleaning import union_tagged
from apron.plans import (
    archive,
    backfill,
    bronze,
    daily,
    flight_versions,
    gold,
    gold_refresh,
    names,
    silver,
)
from apron.quality import flights as flight_quality
from apron.quality import reconciliation
from apron.reports import airports, usage
from apron.session import build_session
from apron.settings import Limits, Rules
from apron.sources.extracts import FEEDS, Sources
from apron.sources.warehouse import Warehouse
from apron.streaming import equipment, flights, matching, silence
from apron.streaming.landing import run_available_now, open_landing


class CommandContext:
    """Parsed CLI options and the Spark session, tables and rules built from them."""

    def __init__(self, options: Namespace) -> None:
        self.options = options

    @cached_property
    def spark(self) -> SparkSession:
        """The Spark session, created lazily."""
        return build_session()

    @cached_property
    def sources(self) -> Sources:
        """The source tables, read from a directory or a catalog database."""
        if self.options.sources:
            return Sources.in_folder(self.spark, self.options.sources)
        return Sources.in_database(self.spark, self.options.source_database)

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse containing the bronze, silver and gold tables."""
        return Warehouse(self.spark, self.options.warehouse, self.options.environment)

    @property
    def rules(self) -> Rules:
        """The business rules, including time zones and thresholds."""
        return Rules(
            source_zone=self.options.source_zone,
            local_zone=self.options.local_zone,
            usage=Limits(*self.options.usage_limits),
            turnaround=Limits(*self.options.turnaround_limits),
            late_positive=self.options.late_positive,
            clean_keys=self.options.clean_keys,
        )

    def deliver(self, df: DataFrame, num_rows: int = 20) -> None:
        """Write the DataFrame as Parquet if ``--output`` is set, otherwise show its first rows."""
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            df.show(num_rows, truncate=40)


Command = Callable[[CommandContext], None]


class ModelSpec(NamedTuple):
    """A model's backtest, prediction and input selection functions."""

    backtest: Callable[..., Backtest]
    predict: Callable[..., DataFrame]
    input_of: Callable[[Sources], DataFrame]


MODELS = {
    "lateness": ModelSpec(
        departures.backtest_lateness,
        departures.predict_lateness,
        lambda sources: sources.flights,
    ),
    "turnaround": ModelSpec(
        departures.backtest_turnaround,
        departures.predict_turnaround,
        lambda sources: sources.flights,
    ),
    "failure-risk": ModelSpec(
        maintenance.backtest_failure_risk,
        maintenance.predict_failure_risk,
        lambda sources: sources.equipment,
    ),
}

STREAMS: dict[str, Callable[[Sources, Warehouse, Rules], DataStreamWriter]] = {
    "bronze-equipment": lambda sources, warehouse, _: equipment.ingest_feeds(
        sources.feeds, warehouse
    ),
    "sessions": lambda sources, warehouse, rules: equipment.deduplicate_sessions(
        sources.equipment, warehouse, rules
    ),
    "hourly-usage": lambda sources, warehouse, rules: equipment.track_hourly_usage(
        sources.equipment, warehouse, rules=rules
    ),
    "silence-alerts": lambda sources, warehouse, rules: silence.monitor_inactivity(
        sources.equipment, warehouse, rules=rules
    ),
    "status-board": lambda sources, warehouse, rules: flights.upsert_status_board(
        sources.flight_updates, warehouse, rules
    ),
    "turnaround-alerts": lambda sources, warehouse, rules: flights.emit_turnaround_alerts(
        sources.flights, warehouse.bronze_routes.read, warehouse, rules
    ),
    "session-matches": lambda sources, warehouse, rules: matching.match_sessions(
        sources.flights, sources.equipment, warehouse, rules
    ),
}


def run_daily(run: CommandContext) -> None:
    """Start or resume the daily pipeline: bronze, silver, gold and export."""
    options = run.options
    daily.run_daily(
        run.warehouse,
        run.sources.delivery,
        options.export,
        options.run_date,
        month=options.month,
        rules=run.rules,
        horizon_days=options.horizon_days,
        revision=options.revision,
        stop_after=options.stop_after,
        register=options.register,
        compress=not options.plain_csv,
    )


def run_bronze(run: CommandContext) -> None:
    """Load new flights, snapshot and append the equipment feeds, and overwrite the routes."""
    warehouse, options = run.warehouse, run.options
    reports = bronze.run_bronze(
        warehouse,
        run.sources.delivery,
        options.run_date,
        options.idempotent,
        options.horizon_days,
    )
    bronze.audit_run(warehouse, options.run_date, reports).show(truncate=False)


def run_silver(run: CommandContext) -> None:
    """Rebuild the three silver tables from bronze."""
    silver.run_silver(run.warehouse, run.options.month, run.rules)
    silver.summarize_silver(run.warehouse).show(truncate=False)


def run_gold(run: CommandContext) -> None:
    """Rebuild the gold table from silver and export it as CSV."""
    reports = gold.run_gold(
        run.warehouse, run.options.export, compress=not run.options.plain_csv
    )
    gold.stage_counts(run.warehouse, *reports).show(truncate=False)


def build_stand_time_gold(run: CommandContext) -> None:
    """Rebuild the gold table that joins each flight only to sessions during its stand time."""
    gold.build_stand_time_analysis(run.warehouse)


def refresh_gold(run: CommandContext) -> None:
    """Add the equipment sessions of one bronze run to silver and gold and show what changed."""
    run.deliver(
        gold_refresh.apply_bronze_run(run.warehouse, run.options.run_date, run.rules)
    )


def record_manifest(run: CommandContext) -> None:
    """Write a manifest of exported file names, sizes and record counts, and report the totals."""
    run.deliver(gold.record_manifest(run.warehouse, run.options.export))


def preview_gold(run: CommandContext) -> None:
    """Show the most recent rows of the gold table."""
    num_rows = run.options.rows
    run.deliver(
        get_latest_departures(run.warehouse.gold_analysis.read(), num_rows), num_rows
    )


def register_tables(run: CommandContext) -> None:
    """Register the bronze, silver and gold tables in the catalog, e.g. as dev_gold.<table>."""
    for name in names.publish_names(run.warehouse):
        print(name)


def compact_tables(run: CommandContext) -> None:
    """Compact the small files created by appends and streams. Stop those writers first."""
    warehouse = run.warehouse
    append_tables = [
        *map(warehouse.bronze_feed, FEEDS),
        flight_versions.observation_table(warehouse),
        equipment.session_table(warehouse),
        flights.alert_table(warehouse),
        matching.match_table(warehouse),
        matching.join_state_table(warehouse),
    ]
    for table in append_tables:
        if table.exists():
            table.compact()


def reconcile_sources(run: CommandContext) -> None:
    """Reconcile source rows with gold and warn of any mismatch with the stored table."""
    run.deliver(
        reconciliation.reconcile(run.warehouse, run.sources.delivery, run.options.month)
    )


def publish_gate_airports(run: CommandContext) -> None:
    """Infer and publish each gate's airport from the bronze flights and routes."""
    warehouse = run.warehouse
    airports.publish_gates(
        warehouse, warehouse.bronze_flights.read(), warehouse.bronze_routes.read()
    )


def backfill_feeds(run: CommandContext) -> None:
    """Backfill bronze equipment rows, using the day after each row arrived as its run date."""
    for feed, feed_df in run.sources.feeds.items():
        backfill.backfill_feed(run.warehouse, feed, feed_df)


def repair_month(run: CommandContext) -> None:
    """Repair missing or duplicated days in a bronze month from the daily snapshots."""
    month = run.options.month
    findings = {
        feed: backfill.repair_month(run.warehouse, feed, month) for feed in FEEDS
    }
    run.deliver(union_tagged(findings, "feed"))


def refile_sessions(run: CommandContext) -> None:
    """Deduplicate sessions and store them partitioned by local start month."""
    backfill.rebuild_event_month_partitions(
        run.warehouse, run.sources.equipment, run.options.month, run.rules
    )


def load_archive(run: CommandContext) -> None:
    """Load archived flights with string timestamps and quarantine rows that fail to parse."""
    archive.load_archive(run.warehouse, run.sources.flight_archive, run.rules)


def merge_flights(run: CommandContext) -> None:
    """Upsert flight rows into the current flights table and update the history table."""
    is_extract = run.options.table == "extract"
    flights_df = run.sources.flights if is_extract else run.sources.flight_updates
    flight_versions.upsert_flights(run.warehouse, flights_df)
    flight_versions.update_history(run.warehouse, flights_df)


def validate_flights(run: CommandContext) -> None:
    """Split the flight extract into valid and quarantined rows."""
    flight_quality.validate_flights(run.warehouse, run.sources.flights)


def publish_statements(run: CommandContext) -> None:
    """Publish each airline's monthly usage statement from the bronze equipment rows."""
    usage.publish_statements(run.warehouse, run.warehouse.read_equipment(), run.rules)


def run_stream(run: CommandContext) -> None:
    """Run a streaming job that updates a table from files in a landing directory."""
    stream_sources = open_landing(run.spark, run.options.landing)
    writer = STREAMS[run.options.job](stream_sources, run.warehouse, run.rules)
    if run.options.every:
        writer.trigger(processingTime=run.options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def train_model(run: CommandContext) -> None:
    """Train a model on data before a cutoff date, save it, and test it on the remaining data."""
    model_spec = MODELS[run.options.model]
    options = run.options
    input_df = model_spec.input_of(run.sources)
    result = model_spec.backtest(
        input_df, options.cutoff, options.model_dir, rules=run.rules
    )
    run.deliver(result.predictions)


def apply_model(run: CommandContext) -> None:
    """Score the source data with a saved model."""
    model_spec = MODELS[run.options.model]
    run.deliver(
        model_spec.predict(
            model_spec.input_of(run.sources), run.options.model_dir, run.rules
        )
    )


def run_report(run: CommandContext) -> None:
    """Run a report, check or model on the warehouse with the given rules."""
    name = run.options.name
    cutoff = run.options.cutoff
    run.deliver(warehouse_reports.run_report(name, run.warehouse, cutoff, run.rules))


def run_query(run: CommandContext) -> None:
    """Run a named query over a directory of source tables."""
    run.deliver(catalog.queries()[run.options.name](run.spark, run.options.sources))


def list_queries(_run: CommandContext) -> None:
    """List the named queries."""
    for name, query in catalog.queries().items():
        print(f"{name}: {query.__doc__}")
