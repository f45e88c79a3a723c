"""Input tables: one Parquet file or directory per table, read with its declared schema."""

from pyspark.sql import DataFrame, SparkSession

from spendlens import schemas
from spendlens.schemas import TableSpec
from spendlens.sources.folders import Folder
from spendlens.sources.versions import TableFolder

# Prevents a backlog from being processed as a single all-or-nothing micro-batch.
MAX_BYTES_PER_BATCH = 64 * 2**30

_ROW_GROUP_BYTES = 64 * 2**20

# Repartitioning beyond these limits would only produce tiny tasks and small files.
_MIN_BYTES_PER_TASK = 256 * 2**10
_MAX_FAN_OUT = 8


class Inputs:
    """Reader for a directory of tables, each either ``<table>.parquet`` or a versioned table written by a job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @property
    def expenses_raw(self) -> DataFrame:
        return self.read(schemas.EXPENSES_RAW)

    @property
    def budget(self) -> DataFrame:
        return self.read(schemas.BUDGET)

    @property
    def areas(self) -> DataFrame:
        return self.read(schemas.AREAS)

    @property
    def budget_patches(self) -> DataFrame:
        return self.read(schemas.BUDGET_PATCHES)

    @property
    def expense_feed(self) -> DataFrame:
        return self.read(schemas.EXPENSE_FEED)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(spec.schema).parquet(self._path(spec.name))

    def stream(self, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
        """Read ``<table>.parquet`` as a stream, including files that are added later."""
        reader = self.spark.readStream.schema(spec.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        # The file stream source rejects a single-file path but accepts a glob matching a file or directory.
        return reader.parquet(f"{self.folder}/{{{spec.name}.parquet}}")

    def spread(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Repartition ``df`` if the table's file layout would leave most cores idle.

        A small file often has a single row group, which only one task can read. Repartitioning is worthwhile
        when downstream work costs far more per row than a shuffle. Other tables are returned unchanged.
        """
        cores = self.spark.sparkContext.defaultParallelism
        file_count, byte_count = Folder(self.spark, self._path(spec.name)).extent()
        scan_tasks = max(file_count, byte_count // _ROW_GROUP_BYTES, 1)
        target_partitions = min(
            cores, byte_count // _MIN_BYTES_PER_TASK, scan_tasks * _MAX_FAN_OUT
        )
        return (
            df.repartition(target_partitions)
            if target_partitions > 2 * scan_tasks
            else df
        )

    def _path(self, table: str) -> str:
        folder = Folder(self.spark, self.folder)
        if folder.has(f"{table}.parquet"):
            return (folder / f"{table}.parquet").uri
        if version := TableFolder(folder / table).current():
            return version.folder.uri
        raise FileNotFoundError(
            f"{self.folder} holds neither {table}.parquet nor a stored table {table}"
        )
