"""Intermediate results, written to the shared folder that ``spark.checkpoint.dir`` names.

Parquet files there outlive any executor, cut the lineage, can be read column by column and tell
the optimizer their true size.
"""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructType,
)

from spendlens.sources.folders import Folder

_BYTES_PER_FIELD = 16
_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "scoped_folders", default=None
)


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its row count and an upper bound on its uncompressed size."""

    frame: DataFrame
    row_count: int
    byte_count: int

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> "Measured":
        """Apply a transform that filters rows or renames or drops columns. The statistics remain valid upper bounds."""
        return replace(self, frame=transform(self.frame))


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique directory path in shared scratch space."""
    return (
        Folder(spark, _shared_root(spark))
        / "spendlens"
        / f"{prefix}_{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Evaluate ``df`` once, eagerly writing it to scratch space, and return a DataFrame that reads it back.

    The files are deleted when the enclosing ``scratch_scope`` exits, or at application exit if there is none.
    ``compression`` overrides the session's Parquet codec.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark, "step")
    df.write.parquet(folder.uri, compression=compression)
    scope = _scoped_folders.get()
    if scope is None:
        fs, path = folder.resolve()
        fs.deleteOnExit(path)
    else:
        scope.append(folder)
    return spark.read.schema(df.schema).parquet(folder.uri)


def materialize_with_stats(df: DataFrame) -> Measured:
    """Materialize ``df``, collecting its row count and estimated size in the same pass."""
    observation = Observation()
    row_bytes = sum(
        _variable_field_sizes(df.schema),
        F.lit(_BYTES_PER_FIELD * len(df.columns)).cast("long"),
    )
    materialized = materialize(
        df.observe(
            observation, F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
        )
    )
    metrics = observation.get
    return Measured(materialized, metrics["rows"], metrics["bytes"] or 0)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` on the executors for the duration of the block. Spark recomputes lost partitions."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up directories created by ``materialize`` inside the block, so that streams do not leak scratch files."""
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            fs, path = folder.resolve()
            fs.delete(path, True)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_root()


@cache
def _local_root() -> str:
    """Return the fallback scratch directory for local mode. It is deleted at process exit."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="spendlens-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return f"file:{temp_dir.name}"


def _variable_field_sizes(schema: StructType) -> Iterator[Column]:
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size = F.octet_length(field.name)
        elif isinstance(field.dataType, AtomicType):
            continue
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        ):
            size = F.array_size(field.name) * _BYTES_PER_FIELD
        else:
            size = F.octet_length(F.to_json(field.name))
        yield F.coalesce(size, F.lit(0))
