"""Schemas and readers for the raw tables delivered by the airport's source systems."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from apron.columns import EQUIPMENT_TYPES, FLIGHT_TIMES
from apron.operators.cleaning import union_tagged

FLIGHTS = "flight_schedule_data"
FLIGHT_UPDATES = "flight_schedule_updates"
FLIGHT_ARCHIVE = "flight_schedule_archive"
GPU = "gpu_dataset"
PCA = "pca_dataset"
ROUTES = "location_reference_data"
NEXT_ROUTES = "location_reference_next"

# Maps each equipment feed to its type_of_event value.
FEEDS = dict(zip((GPU, PCA), EQUIPMENT_TYPES))

_FLIGHT_IDS_DDL = "flight_id bigint, airline_id string, gate_id string"
_FLIGHT_DDL = ", ".join(
    [_FLIGHT_IDS_DDL, *(f"{name} timestamp_ntz" for name in FLIGHT_TIMES)]
)
_SESSION_DDL = (
    "device_id string, airline_id string, gate_id string, "
    "event_start_time timestamp_ntz, event_end_time timestamp_ntz"
)
_DELIVERY_METADATA_DDL = "received_at timestamp_ntz, remarks string"
_ROUTE_DDL = (
    "airline_id string, take_off_time timestamp_ntz, source string, destination string"
)

# Expected schema of each table. Streaming reads require an explicit schema; batch reads infer it
# from the source.
SCHEMAS = {
    FLIGHTS: _FLIGHT_DDL,
    FLIGHT_UPDATES: f"{_FLIGHT_DDL}, {_DELIVERY_METADATA_DDL}",
    FLIGHT_ARCHIVE: ", ".join(
        [_FLIGHT_IDS_DDL, *(f"{name} string" for name in FLIGHT_TIMES)]
    ),
    GPU: f"{_SESSION_DDL}, {_DELIVERY_METADATA_DDL}",
    PCA: f"{_SESSION_DDL}, {_DELIVERY_METADATA_DDL}",
    ROUTES: f"{_ROUTE_DDL}, type_of_flight string",
    NEXT_ROUTES: f"{_ROUTE_DDL}, published_at timestamp_ntz",
}


@dataclass(frozen=True)
class Delivery:
    """Input tables for one run. ``feeds`` holds the equipment feeds keyed by table name."""

    flights: DataFrame
    feeds: Mapping[str, DataFrame]
    routes: DataFrame

    @property
    def tables(self) -> dict[str, DataFrame]:
        """All four tables, keyed by table name."""
        return {FLIGHTS: self.flights, **self.feeds, ROUTES: self.routes}


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the equipment feeds, tagging each row with its ``type_of_event``."""
    return union_tagged(
        {FEEDS[feed_name]: df for feed_name, df in feeds.items()}, "type_of_event"
    )


class Sources:
    """Raw source tables, loaded lazily without enforcing a schema."""

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self._open_table = open_table

    @classmethod
    def in_folder(cls, spark: SparkSession, source_dir: str) -> "Sources":
        """Read tables from ``<source_dir>/<name>.parquet``, each a file or a directory."""
        return cls(lambda name: spark.read.parquet(f"{source_dir}/{name}.parquet"))

    @classmethod
    def in_database(cls, spark: SparkSession, database: str) -> "Sources":
        """Read tables or views registered in a catalog as ``<database>.<name>``."""
        return cls(lambda name: spark.table(f"{database}.{name}"))

    @cached_property
    def flights(self) -> DataFrame:
        """The flight extract, with one row per aircraft visit."""
        return self._open_table(FLIGHTS)

    @cached_property
    def flight_updates(self) -> DataFrame:
        """New, late-arriving and corrected flight records, with a ``received_at`` timestamp."""
        return self._open_table(FLIGHT_UPDATES)

    @cached_property
    def all_flights(self) -> DataFrame:
        """The union of the flight extract and its updates, without deduplication."""
        return self.flights.unionByName(self.flight_updates, allowMissingColumns=True)

    @cached_property
    def flight_archive(self) -> DataFrame:
        """Historical flights, with timestamps stored as strings."""
        return self._open_table(FLIGHT_ARCHIVE)

    @cached_property
    def gpu(self) -> DataFrame:
        """Ground power sessions."""
        return self._open_table(GPU)

    @cached_property
    def feeds(self) -> dict[str, DataFrame]:
        """Both equipment feeds, keyed by table name."""
        return {GPU: self.gpu, PCA: self._open_table(PCA)}

    @cached_property
    def equipment(self) -> DataFrame:
        """The union of both equipment feeds, tagged with ``type_of_event``."""
        return union_feeds(self.feeds)

    @cached_property
    def routes(self) -> DataFrame:
        """The route extract, with the source and destination of each departure."""
        return self._open_table(ROUTES)

    @cached_property
    def next_routes(self) -> DataFrame:
        """The route extract that is due to replace ``routes``."""
        return self._open_table(NEXT_ROUTES)

    @property
    def delivery(self) -> Delivery:
        """The four input tables for a daily run."""
        return Delivery(self.flights, self.feeds, self.routes)
