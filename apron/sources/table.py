"""Parquet tables with schema evolution.

A table is a plain partitioned Parquet directory that any tool can read. Its current schema is
stored in a sidecar file, so readers see every column added so far without scanning the footers of
all data files. Concurrent writes to the same table are not supported.

A failed write leaves the table unchanged. Spark stages the new files and commits the partitions
only after every task has succeeded, and the schema is saved after that.
"""

import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from itertools import starmap

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, collect_set, count, count_if, lit
from pyspark.sql.types import StructField, StructType

from apron import files
from apron.columns import quoted
from apron.operators.joins import likely_matches, lookup_join
from apron.scratch import PARQUET_CODEC, materialized
from apron.shuffles import released_shuffles

logger = logging.getLogger(__name__)

Partition = Mapping[str, str | int | date | None]

_DATA_FILE_GLOB = "*.parquet"


class SchemaConflictError(ValueError):
    """Raised when incoming columns are incompatible with the stored or expected schema."""


@dataclass(frozen=True)
class WriteReport:
    """Summary of a single write. ``details`` holds any additional metrics the job reports."""

    layer: str
    data_set: str
    rows: int
    columns: list[str]
    details: dict[str, int | str | None] = field(default_factory=dict)

    def __str__(self) -> str:
        details = "".join(f", {name} {value}" for name, value in self.details.items())
        return f"{self.rows} rows{details}; {len(self.columns)} columns: {', '.join(self.columns)}"


@dataclass(frozen=True, eq=False)
class Table:
    """A partitioned Parquet table stored at ``root/layer/name``.

    Attributes:
        partition_by: Partition columns. At least one is required.
        derived: Partition columns used only for the storage layout. They are computed on every
            write and hidden from readers.
    """

    spark: SparkSession
    root: str
    layer: str
    name: str
    partition_by: Sequence[str]
    derived: Mapping[str, Column] = field(default_factory=dict)

    @property
    def path(self) -> str:
        """The table's data directory."""
        return f"{self.root}/{self.layer}/{self.name}"

    def exists(self) -> bool:
        """Return whether any write to the table has succeeded, even an empty one."""
        return bool(self._schema_versions())

    def schema(self) -> StructType:
        """Return the table schema, including derived columns."""
        schema = self._recorded_schema()
        if schema is None:
            raise FileNotFoundError(f"There is no finished table at {self.path}")
        return schema

    def version(self, partition: Partition) -> str:
        """Return a partition's version token, which changes whenever a write adds a file."""
        listing_args = (self.spark, self._folder(partition), _DATA_FILE_GLOB)
        return f"{files.count_entries(*listing_args)}-{files.find_first_entry(*listing_args)}"

    def read(self, partition: Partition | None = None) -> DataFrame:
        """Read the table, or a partition prefix without listing the other partitions."""
        return self._scan([self._folder(partition)])

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions that ``df`` would be written to.

        Only the distinct partition values are collected to the driver.
        """
        return self._scan_partitions(
            self._with_derived(df).agg(self._touched()).first()[0]
        )

    def append(self, df: DataFrame, partition: Partition | None = None) -> WriteReport:
        """Append rows and add any new columns. Columns missing on either side read as null."""
        return self._save(self._widened(df, partition), "append", partition)

    def overwrite(
        self,
        df: DataFrame,
        partition: Partition | None = None,
        counts: Mapping[str, Column] | None = None,
    ) -> WriteReport:
        """Overwrite the table or one partition, even if ``df`` is empty, keeping all columns.

        ``df`` may be computed from the table itself. ``counts`` maps metric names to conditions;
        the number of rows matching each is added to the report's details.
        """
        return self._rebuild(self._widened(df, partition), partition, counts)

    def replace(self, df: DataFrame) -> WriteReport:
        """Overwrite both the data and the schema."""
        return self._rebuild(self._with_derived(df))

    def overwrite_partitions(self, df: DataFrame) -> WriteReport:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        return self._save(self._gathered(df), "overwrite")

    def append_partitions(self, df: DataFrame) -> WriteReport:
        """Append rows that span many partitions, rebalancing them before the write."""
        return self._save(self._gathered(df), "append")

    def merge(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> WriteReport:
        """Upsert by key, replacing each updated key's rows with ``merge_fn(existing + updates)``.

        Without ``merge_fn``, the updates replace the existing rows. The key must determine the
        partition. Only the affected partitions are rewritten, and their unchanged rows are kept
        by an anti join, which needs no shuffle as long as ``updates_df`` is small.
        """
        if not self.exists():
            return self.overwrite_partitions(
                merge_fn(updates_df) if merge_fn else updates_df
            )
        with self._staged(updates_df) as (source_df, target_df):
            updated_keys_df = source_df.select(*map(quoted, keys)).distinct()
            if merge_fn:
                matched_df = lookup_join(target_df, updated_keys_df, keys, "semi")
                source_df = merge_fn(
                    matched_df.unionByName(source_df, allowMissingColumns=True)
                )
            unchanged_df = self._with_derived(
                lookup_join(target_df, updated_keys_df, keys, "anti")
            )
            merged_df = self._gathered(source_df).unionByName(
                unchanged_df, allowMissingColumns=True
            )
            return self._save(merged_df, "overwrite")

    def insert_missing(
        self, df: DataFrame, keys: Sequence[str] | None = None
    ) -> WriteReport:
        """Insert one row for each key not already in the table, using null-safe equality.

        ``keys`` defaults to all columns. The affected partitions are prefiltered by the incoming
        keys to avoid shuffling unrelated rows.
        """
        df = self._widened(df).drop(*self.derived)
        df, keys = df.dropDuplicates(keys and list(keys)), keys or df.columns
        if not self.exists():
            return self.append(df)
        with self._staged(df) as (source_df, target_df):
            target_df = _align_to_schema(target_df, [df.schema[key] for key in keys])
            with likely_matches(target_df, source_df, keys) as pruned_df, materialized(
                pruned_df
            ) as candidates_df:
                return self.append(lookup_join(source_df, candidates_df, keys, "anti"))

    def compact(self, target_file_bytes: int = 32 << 20) -> WriteReport:
        """Compact partitions that have more files than their size requires, preserving all rows.

        Do not use on tables written by Spark's streaming file sink, which keeps its own file log.
        """
        fragmented_paths = [
            path
            for path in self._partition_folders()
            if files.count_entries(self.spark, path, _DATA_FILE_GLOB)
            > 1 + files.get_folder_size(self.spark, path) // target_file_bytes
        ]
        return self.overwrite_partitions(self._scan(fragmented_paths))

    def admit(self, df: DataFrame) -> DataFrame:
        """Align ``df`` to the table schema and register new columns, for an external writer."""
        df = self._widened(df)
        self._record_schema(df.schema)
        return df

    def _widened(self, df: DataFrame, partition: Partition | None = None) -> DataFrame:
        """Align ``df`` to the merged schema: existing columns first, then any new ones."""
        df = self._with_derived(_with_literal_columns(df, partition))
        existing_schema = self._recorded_schema()
        if existing_schema is None:
            return df
        return _align_to_schema(
            df, merge_schemas(existing_schema, df.schema.toNullable()).fields
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Apply ``_widened``, then rebalance to coalesce small partitions and split large ones."""
        return self._widened(df).hint("rebalance", *self.partition_by)

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield ``df``, materialized so its size is known, and its partitions' existing rows."""
        observation = Observation()
        observed_df = self._with_derived(df).observe(observation, self._touched())
        with materialized(observed_df.drop(*self.derived)) as staged_df:
            yield staged_df, self._scan_partitions(observation.get["touched"])

    def _touched(self) -> Column:
        """Build an aggregate that collects the distinct partitions, each as an array of values."""
        partition_values = (col(name).cast("string") for name in self.partition_by)
        return collect_set(array(*partition_values)).alias("touched")

    def _scan_partitions(self, partitions: list[list[str | None]]) -> DataFrame:
        return self._scan(
            [
                self._folder(dict(zip(self.partition_by, values)))
                for values in partitions
            ]
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = self.schema()
        if existing_paths := files.filter_existing_paths(self.spark, paths):
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*existing_paths)
            )
        else:
            df = self.spark.range(0).drop("id")
        return _align_to_schema(
            df, [column for column in schema if column.name not in self.derived]
        )

    def _rebuild(
        self,
        df: DataFrame,
        partition: Partition | None = None,
        counts: Mapping[str, Column] | None = None,
    ) -> WriteReport:
        """Overwrite the partitions present in ``df``, then truncate the others in scope."""
        old_files = {
            path: files.find_first_entry(self.spark, path, _DATA_FILE_GLOB)
            for path in self._partition_folders(partition)
        }
        report = self._save(df, "overwrite", partition, counts)
        for path, old_file in old_files.items():
            if old_file and files.exists(self.spark, f"{path}/{old_file}"):
                self._scan([]).drop(*self.partition_by).write.parquet(
                    path, mode="overwrite"
                )
        return report

    def _save(
        self,
        df: DataFrame,
        mode: str,
        partition: Partition | None = None,
        counts: Mapping[str, Column] | None = None,
    ) -> WriteReport:
        target_path = self._folder(partition)
        observation = Observation()
        metrics = [
            count_if(condition).alias(name)
            for name, condition in (counts or {}).items()
        ]
        observed_df = df.observe(observation, count("*").alias("rows"), *metrics)
        with released_shuffles(df.sparkSession):
            # Spark sorts by partition columns unless they are literals. Reapply the literals here
            # because observe() hides them from the optimizer.
            (
                _with_literal_columns(self._with_derived(observed_df), partition)
                .write.mode(mode)
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*self.partition_by)
                .parquet(self.path, compression=PARQUET_CODEC)
            )
        self._record_schema(df.schema)
        details = dict(observation.get)
        columns = [name for name in df.columns if name not in self.derived]
        report = WriteReport(
            self.layer, self.name, details.pop("rows"), columns, details
        )
        logger.info("%s %s: %s", mode, target_path, report)
        return report

    def _partition_folders(self, partition: Partition | None = None) -> list[str]:
        """List the leaf partition directories, optionally under a partition prefix."""
        paths = [self._folder(partition)]
        for column in self.partition_by[len(partition or ()) :]:
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in files.list_names(self.spark, path)
                if name.startswith(f"{column}=")
            ]
        return paths

    def _folder(self, partition: Partition | None) -> str:
        partition = partition or {}
        if list(partition) != list(self.partition_by[: len(partition)]):
            raise ValueError(
                f"{self.name} is partitioned by {self.partition_by}, not {partition}"
            )
        return "/".join([self.path, *starmap(_partition_dir_name, partition.items())])

    def _with_derived(self, df: DataFrame) -> DataFrame:
        return df.withColumns(dict(self.derived)) if self.derived else df

    @property
    def _schema_folder(self) -> str:
        return f"{self.root}/{self.layer}/_schemas/{self.name}"

    def _schema_versions(self) -> list[str]:
        names = files.list_names(self.spark, self._schema_folder)
        return [name for name in names if name.endswith(".json")]

    def _recorded_schema(self) -> StructType | None:
        versions = self._schema_versions()
        if not versions:
            return None
        latest_path = f"{self._schema_folder}/{versions[-1]}"
        return StructType.fromJson(files.read_json(self.spark, latest_path))

    def _record_schema(self, schema: StructType) -> None:
        schema = schema.toNullable()
        if schema == self._recorded_schema():
            return
        files.create_folder(self.spark, self.path)
        schema_path = f"{self._schema_folder}/{len(self._schema_versions()):06d}.json"
        files.create_json(self.spark, schema_path, schema.jsonValue())


def merge_schemas(
    existing_schema: StructType, incoming_schema: StructType
) -> StructType:
    """Return the existing fields followed by new ones. Names are case-insensitive, as in Spark."""
    existing_fields = {column.name.lower(): column for column in existing_schema}
    new_fields = []
    for column in incoming_schema:
        existing_field = existing_fields.get(column.name.lower())
        if existing_field is None:
            new_fields.append(column)
        elif existing_field.dataType != column.dataType:
            raise SchemaConflictError(
                f"Column {column.name} is stored as {existing_field.dataType.simpleString()} "
                f"but arrived as {column.dataType.simpleString()}"
            )
    return StructType([*existing_schema, *new_fields])


def _with_literal_columns(df: DataFrame, values: Partition | None) -> DataFrame:
    literals = {name: lit(value) for name, value in (values or {}).items()}
    return df.withColumns(literals) if literals else df


def _align_to_schema(df: DataFrame, columns: Sequence[StructField]) -> DataFrame:
    """Select exactly ``columns``, in order, filling any missing ones with nulls."""
    names = [column.name for column in columns]
    if df.columns == names:
        return df
    existing_names = {name.lower() for name in df.columns}
    missing_columns = {
        column.name: lit(None).cast(column.dataType)
        for column in columns
        if column.name.lower() not in existing_names
    }
    return df.withColumns(missing_columns).selectExpr(*map(quoted, names))


def _partition_dir_name(column: str, value: str | int | date | None) -> str:
    """Return the Hive-style partition directory name for a value that needs no escaping."""
    value_str = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
    if not re.fullmatch(r"[\w+-]+", value_str):
        raise ValueError(f"{value!r} cannot name a partition of {column}")
    return f"{column}={value_str}"
