"""A catalog database of Parquet tables and views, for jobs that may be interrupted at any point.

Each table is a regular external table. Replacing it writes a new version directory (see ``versions``)
and only then updates its location in the catalog. Each table supports one writer at a time.
"""

import hashlib
import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendlens.plans.concurrency import run_concurrently
from spendlens.sources.folders import Folder
from spendlens.sources.scratch import new_scratch_folder
from spendlens.sources.versions import TableFolder, TableVersion

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z]\w*", re.ASCII)


class Namespace:
    """Tables and views in one catalog database.

    Initialization registers the latest committed version of every table in ``location``, so a job can
    resume in a new process with or without a persistent metastore.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = _validate_identifier(name)
        self.root = Folder(spark, location).absolute()
        self._current: dict[str, TableVersion] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {_quote_literal(self.root.uri)}"
        )
        for table in filter(_IDENTIFIER_PATTERN.fullmatch, self.root.names()):
            if version := TableFolder(self.root / table).current():
                self._register(table, version)

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> "Namespace":
        """Create an empty namespace in shared scratch space for a one-off run."""
        folder = new_scratch_folder(spark, prefix)
        return cls(spark, folder.uri.rpartition("/")[2], folder.uri)

    def reopened(self) -> "Namespace":
        """Return a new instance loaded from storage alone, as a restarted job would see it."""
        return Namespace(self.spark, self.name, self.root.uri)

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified SQL name of a table or view."""
        return f"`{self.name}`.`{_validate_identifier(name)}`"

    def has_table(self, name: str) -> bool:
        return name in self._current

    def location(self, name: str) -> str:
        """Return the directory URI of the table's current version."""
        return self._current[name].folder.uri

    def stamp(self, *names: str) -> str:
        """Return a fingerprint that changes when any of the tables is replaced or appended to. Reads only metadata."""
        state = [
            (self.location(name), self._current[name].folder.extent()) for name in names
        ]
        return hashlib.sha256(repr(state).encode()).hexdigest()

    def run_if_changed(
        self, step: str, input_tables: Sequence[str], action: Callable[[], object]
    ) -> None:
        """Run a step unless it has already completed for the current state of its input tables."""
        marker_folder = self.root / "_steps"
        marker_name = f"{step}_{self.stamp(*input_tables)}"
        if not marker_folder.has(marker_name):
            action()
            marker_folder.write_note(marker_name, "")

    def superseded_folders(self) -> list[tuple[str, str]]:
        """Return the table name and directory URI of every superseded version. New readers never open these."""
        return [
            (name, old.uri)
            for name in sorted(self._current)
            for old in TableFolder(self.root / name).superseded()
        ]

    def table(self, name: str) -> DataFrame:
        """Read the current contents of a table or view, with all columns."""
        return self.spark.table(self.qualified(name))

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table with the given schema if it does not exist."""
        if not self.has_table(name):
            self.commit(name, self._own_folder(name).stage(schema))

    def clear(self, name: str) -> None:
        """Truncate the table, if it exists, by committing an empty version."""
        if self.has_table(name):
            self.commit(name, self._own_folder(name).stage(self._current[name].schema))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows by column name, creating the table if needed. Columns missing from ``df`` are set to null.

        Appends are not atomic and may leave a partial write, so jobs append only keys not yet in the table.
        """
        self.create(name, df.schema)
        schema = self._current[name].schema
        if unknown_columns := set(df.columns) - set(schema.names):
            raise ValueError(f"{name} has no columns {sorted(unknown_columns)}")
        df.to(schema).write.mode("append").parquet(self.location(name))
        self.refresh(name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may read from the same table, and return the stored rows."""
        self.commit(name, self.stage(name, df))
        return self.table(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables concurrently. Each table commits independently."""
        run_concurrently(
            self.spark,
            *[partial(self.replace, name, df) for name, df in tables.items()],
        )

    def stage(self, name: str, df: DataFrame) -> TableVersion:
        """Write the table's next version without making it visible to readers."""
        return self._own_folder(name).stage(df.schema, df)

    def left_staged(self, name: str) -> TableVersion | None:
        """Return the version that an interrupted run fully staged but did not commit, if any."""
        return self._own_folder(name).left_staged()

    def commit(self, name: str, version: TableVersion) -> None:
        """Commit a staged version and register it in the catalog."""
        version.commit()
        self._register(name, version)

    def seed(self, name: str, df: DataFrame) -> DataFrame:
        """Initialize the table from ``df`` if it does not exist. Return the stored rows in either case."""
        return self.table(name) if self.has_table(name) else self.replace(name, df)

    def snapshot(self, source: str, target: str) -> DataFrame:
        """Create an independent copy of a table. An existing ``target`` is never overwritten."""
        return self.seed(target, self.table(source))

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a catalog view. The view is not materialized."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def refresh(self, name: str) -> None:
        """Refresh the table's cached metadata so that this session sees newly added files."""
        self.spark.catalog.refreshTable(self.qualified(name))

    def _own_folder(self, name: str) -> TableFolder:
        if not self.has_table(name) and self.spark.catalog.tableExists(
            self.qualified(name)
        ):
            raise ValueError(
                f"{self.qualified(name)} exists and is not a table of this namespace"
            )
        return TableFolder(self.root / _validate_identifier(name))

    def _register(self, name: str, version: TableVersion) -> None:
        catalog = self.spark.catalog
        table = self.qualified(name)
        location = _quote_literal(version.folder.uri)
        is_registered = catalog.tableExists(table)
        if is_registered and catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and is not a table of this namespace")
        if is_registered and self.spark.table(table).schema == version.schema:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
        else:
            if is_registered:
                # Dropping an external table removes its catalog entry but keeps its data files.
                self.spark.sql(f"DROP TABLE {table}")
            self.spark.sql(
                f"CREATE TABLE {table} ({version.schema.toDDL()}) USING parquet LOCATION {location}"
            )
        self._current[name] = version


def _validate_identifier(identifier: str) -> str:
    if not _IDENTIFIER_PATTERN.fullmatch(identifier):
        raise ValueError(
            f"{identifier!r} must be a letter followed by letters, digits or underscores"
        )
    return identifier


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
