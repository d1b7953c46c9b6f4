"""Locations and partitioning of the tables in each warehouse layer."""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit, when

from apron.columns import LOAD_DATE
from apron.functions.periods import to_load_month
from apron.scratch import create_scratch_dir
from apron.sources.extracts import FEEDS, FLIGHTS, ROUTES, union_feeds
from apron.sources.table import Partition, Table

# The single partition used by tables that declare no partition columns.
WHOLE_TABLE_PARTITION = {"table_part": "all"}

# The two partitions of the gold table.
WITH_EQUIPMENT_PARTITION = {"equipment": "some"}
WITHOUT_EQUIPMENT_PARTITION = {"equipment": "none"}


class Layer(StrEnum):
    """Layers of the medallion architecture."""

    BRONZE = "bronze"
    BACKUP = "bronze_bkp"
    SILVER = "silver"
    GOLD = "gold"


@dataclass(frozen=True)
class Warehouse:
    """The tables under one root path. Layer directories such as ``dev_gold`` are created lazily.

    Attributes:
        ids_per_range: Number of consecutive flight IDs that share a partition in upserted tables,
            and therefore roughly the number of rows rewritten when one flight changes.
        id_buckets: Maximum number of partitions in an upserted table; ID ranges are assigned to
            them round-robin. Neither setting may change once those tables exist.
    """

    spark: SparkSession
    root: str
    environment: str = "dev"
    ids_per_range: int = 20_000
    id_buckets: int = 65_536

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on shared storage that lasts until the application exits."""
        return cls(spark, create_scratch_dir(spark))

    def table(
        self, layer: Layer, name: str, *partition_by: str, **derived: Column
    ) -> Table:
        """Return a table partitioned by the ``derived`` expressions, then by ``partition_by``.

        If neither is given, it has a single partition, since only partition overwrites are safe.
        """
        layer_dir = f"{self.environment}_{layer}"
        if not derived and not partition_by:
            derived = {
                column: lit(value) for column, value in WHOLE_TABLE_PARTITION.items()
            }
        return Table(
            self.spark, self.root, layer_dir, name, (*derived, *partition_by), derived
        )

    def flight_table(self, layer: Layer, name: str) -> Table:
        """Return a table for upserts by ``flight_id``, partitioned to colocate consecutive IDs."""
        bucket = expr(f"pmod(flight_id div {self.ids_per_range}, {self.id_buckets})")
        return self.table(layer, name, bucket=bucket)

    def folder(self, category: str, name: str) -> str:
        """Return the path for a non-table artifact, such as a run journal, checkpoint or model."""
        return f"{self.root}/{self.environment}_{category}/{name}"

    @property
    def bronze_flights(self) -> Table:
        """Raw flight records, partitioned by load date."""
        return self.table(Layer.BRONZE, FLIGHTS, LOAD_DATE)

    @property
    def bronze_routes(self) -> Table:
        """The latest route extract."""
        return self.table(Layer.BRONZE, ROUTES)

    def bronze_feed(self, feed: str) -> Table:
        """Return an equipment feed's raw table, partitioned by load month and load date."""
        return self.table(
            Layer.BRONZE, feed, LOAD_DATE, load_month=to_load_month(LOAD_DATE)
        )

    def read_equipment(self, partition: Partition | None = None) -> DataFrame:
        """Union both bronze feeds with ``type_of_event``, optionally for one month or run."""
        return union_feeds(
            {feed: self.bronze_feed(feed).read(partition) for feed in FEEDS}
        )

    def backup(self, feed: str) -> Table:
        """Return an equipment feed's backup table, which holds one copy per run date."""
        return self.table(Layer.BACKUP, feed, LOAD_DATE)

    @property
    def silver_flights(self) -> Table:
        """Flights in local time, with their metrics and flag."""
        return self.table(Layer.SILVER, FLIGHTS)

    @property
    def silver_equipment(self) -> Table:
        """One month of both feeds (bridge-mounted equipment) in local time, with usage and flag."""
        return self.table(Layer.SILVER, "bme_data")

    @property
    def silver_routes(self) -> Table:
        """Routes in local time."""
        return self.table(Layer.SILVER, ROUTES)

    @property
    def gold_analysis(self) -> Table:
        """Flights joined to their equipment sessions and routes.

        Flights without a session have their own partition. A new session can make only those rows
        stale, so an incremental refresh rewrites that small partition and appends to the other.
        """
        equipment = when(isnull("type_of_event"), "none").otherwise("some")
        return self.table(Layer.GOLD, "comprehensive_analysis", equipment=equipment)

    @property
    def silver_tables(self) -> tuple[Table, Table, Table]:
        """The inputs to the gold layer: silver flights, equipment and routes."""
        return self.silver_flights, self.silver_equipment, self.silver_routes

    @property
    def daily_tables(self) -> list[Table]:
        """All tables written by a daily run."""
        feed_tables = [
            get_table(feed)
            for get_table in (self.bronze_feed, self.backup)
            for feed in FEEDS
        ]
        bronze_tables = [self.bronze_flights, self.bronze_routes, *feed_tables]
        return [*bronze_tables, *self.silver_tables, self.gold_analysis]
