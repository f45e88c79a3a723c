"""Readers for uploaded files in the staging directory.

A table's uploads are either CSV files in a subdirectory (``csv_expenses/``) or a Parquet table with
one row per line of each file (``csv_expenses.parquet``). Loaders use the same interface for both.
"""

import logging
import math
import re
from collections.abc import Iterator
from dataclasses import replace
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.plans.lookups import join_lookup
from spendlens.schemas import STAGED_LINES, TableSpec
from spendlens.sources.csv_files import read_lines, source_file_name
from spendlens.sources.folders import Folder
from spendlens.sources.inputs import Inputs
from spendlens.sources.scratch import Measured

UPLOAD_NAMES = {
    "areas": "csv_areas",
    "expenses_raw": "csv_expenses",
    "budget": "csv_budget",
}

_FILE_LISTING = "path string, modificationTime timestamp, length long, content binary"
_MAX_FILES_PER_BATCH = 10_000

log = logging.getLogger(__name__)


class Uploads(Protocol):
    """Interface for reading a table's staged files."""

    def file_names(self) -> DataFrame:
        """Return one ``file_name`` row per loadable file."""

    def batches(self, files: Measured) -> Iterator[Measured]:
        """Split the given files into batches to be read sequentially."""

    def lines(self, files: Measured | None = None) -> DataFrame:
        """Return ``file_name, line_no, line_text`` for the given files, or for all files by default."""

    def arrivals(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a stream of the uploads added to the staging directory."""

    def arrived_lines(self, batch_df: DataFrame) -> DataFrame:
        """Return the lines for one micro-batch of ``arrivals``."""


def find_uploads(spark: SparkSession, staging_dir: str, spec: TableSpec) -> Uploads:
    """Return a reader for a table's uploads, based on the format found in the staging directory."""
    staging = Folder(spark, str(staging_dir))
    name = UPLOAD_NAMES[spec.name]
    if staging.has(f"{name}.parquet"):
        return LineTable(Inputs(spark, staging.uri), replace(STAGED_LINES, name=name))
    if staging.has(name):
        return CsvFolder(staging / name)
    raise FileNotFoundError(f"{staging.uri} holds neither {name}/ nor {name}.parquet")


class LineTable:
    """Uploads stored as a Parquet table with one row per line."""

    def __init__(self, inputs: Inputs, spec: TableSpec):
        self._inputs = inputs
        self._spec = spec
        # List the files once, so that a load's file names and lines come from the same snapshot.
        self._lines = inputs.read(spec)

    def file_names(self) -> DataFrame:
        return self._lines.select("file_name").distinct()

    def batches(self, files: Measured) -> Iterator[Measured]:
        yield files

    def lines(self, files: Measured | None = None) -> DataFrame:
        selected_lines = (
            join_lookup(self._lines, files, ["file_name"], "left_semi")
            if files
            else self._lines
        )
        return self._inputs.spread(self._spec, selected_lines)

    def arrivals(self, files_per_batch: int | None = None) -> DataFrame:
        return self._inputs.stream(self._spec, files_per_batch)

    def arrived_lines(self, batch_df: DataFrame) -> DataFrame:
        return self._inputs.spread(self._spec, batch_df)


class CsvFolder:
    """Uploads stored as CSV files. Only the requested files are opened."""

    def __init__(self, folder: Folder):
        self._spark = folder.spark
        self._folder = folder
        self._uri = folder.uri

    def listing(self) -> DataFrame:
        """List each entry's ``file_name`` and ``bytes``, with a ``skip_reason`` if it cannot be loaded."""
        schema = pa.schema(
            {"file_name": pa.string(), "bytes": pa.int64(), "skip_reason": pa.string()}
        )
        entries = (
            (name, size, _skip_reason(name, size))
            for name, size in self._folder.entries()
        )
        return self._spark.createDataFrame(
            pa.Table.from_struct_array(pa.array(entries, pa.struct(schema)))
        )

    def file_names(self) -> DataFrame:
        listing = self.listing()
        skip_count, example = (
            listing.filter(F.isnotnull("skip_reason"))
            .agg(F.count("*"), F.min("file_name"))
            .first()
        )
        if skip_count:
            log.warning(
                "%s holds %d entries that cannot be loaded, such as %s",
                self._uri,
                skip_count,
                example,
            )
        return listing.filter(F.isnull("skip_reason")).select("file_name")

    def batches(self, files: Measured) -> Iterator[Measured]:
        batch_count = math.ceil(files.row_count / _MAX_FILES_PER_BATCH) or 1
        for index in range(batch_count):
            yield replace(
                files,
                frame=files.frame.filter(
                    F.pmod(F.xxhash64("file_name"), F.lit(batch_count)) == index
                ),
            )

    def lines(self, files: Measured | None = None) -> DataFrame:
        return (
            self.arrived_lines(files.frame)
            if files
            else read_lines(self._spark, self._uri)
        )

    def arrivals(self, files_per_batch: int | None = None) -> DataFrame:
        reader = self._spark.readStream.format("binaryFile").schema(_FILE_LISTING)
        files = reader.load(
            self._uri, maxFilesPerTrigger=files_per_batch or _MAX_FILES_PER_BATCH
        )
        return files.select(source_file_name().alias("file_name"))

    def arrived_lines(self, batch_df: DataFrame) -> DataFrame:
        # Safe to collect: both batch loads and streams bound the number of file names per batch.
        escaped_names = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.file_name)
            for row in batch_df.collect()
        ]
        if not escaped_names:
            return self._spark.createDataFrame([], STAGED_LINES.schema)
        return read_lines(
            self._spark, [f"{self._uri}/{name}" for name in escaped_names]
        )


def _skip_reason(name: str, size: int | None) -> str | None:
    if size is None:
        return "subfolder"
    # Spark's readers ignore hidden files and in-progress copies, and Hadoop paths do not support colons in names.
    return (
        "unreadable_name"
        if name.startswith(("_", ".")) or name.endswith("._COPYING_") or ":" in name
        else None
    )
