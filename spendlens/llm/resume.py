"""Checkpoint pipeline stages so that an interrupted job resumes after the last completed stage."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.recipe import read_table, table_path
from spendlens.sources.folders import Folder
from spendlens.sources.scratch import scratch_scope
from spendlens.sources.versions import TableFolder

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_checkpointed_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    data_dir: str,
    work_dir: str,
    side_tables: Sequence[str] = (),
) -> Iterator[tuple[str, DataFrame]]:
    """Run the stages on the documents table, yielding each stage's name and its output checkpointed in ``work_dir``.

    A checkpoint is valid only once fully written. It is reused as long as the stage names up to that
    point and the files of the documents table and ``side_tables`` are unchanged. Changes to a stage's
    code or configuration are not detected and require a new ``work_dir``. Scratch files are deleted as
    soon as their stage ends; nothing in ``work_dir`` is ever deleted.
    """
    checkpoint_dir = Folder(spark, work_dir) / _fingerprint_files(
        spark, data_dir, ["documents", *side_tables]
    )
    docs = read_table(spark, data_dir, "documents")
    for stage_name, stage_fn in stages:
        checkpoint_dir /= stage_name
        table = TableFolder(checkpoint_dir / "result")
        checkpoint = table.current()
        if checkpoint is None:
            with scratch_scope():
                result_df = stage_fn(spark, docs, data_dir)
                checkpoint = table.stage(result_df.schema, result_df)
                checkpoint.commit()
        docs = checkpoint.rows
        yield stage_name, docs


def _fingerprint_files(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> str:
    """Hash the paths, sizes and modification times of the tables' files without reading their contents."""
    paths = [table_path(data_dir, table) for table in tables]
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.hex(F.coalesce(digest, F.lit(0)))).first()[0]
