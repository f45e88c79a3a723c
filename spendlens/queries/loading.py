"""Queries on staged CSV files."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs import end_to_end, load
from spendlens.operators import uploads
from spendlens.schemas import AREAS, BUDGET, EXPENSES_RAW, TableSpec
from spendlens.sources.csv_files import split_lines
from spendlens.sources.namespace import Namespace
from spendlens.sources.staging import find_uploads


def read_csv_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged expense lines into string fields and flag malformed lines."""
    return split_lines(
        find_uploads(spark, data_dir, EXPENSES_RAW).lines(), EXPENSES_RAW
    ).drop("line_text")


def load_expense_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw ledger from staged files, keeping dates and amounts as strings."""
    return _load_staged_table(spark, data_dir, EXPENSES_RAW)


def load_budget_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the budget from staged files."""
    return _load_staged_table(spark, data_dir, BUDGET)


def load_area_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the area catalog from staged files."""
    return _load_staged_table(spark, data_dir, AREAS)


def load_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged files for all three tables and return loaded and rejected row counts."""
    namespace = Namespace.fresh(spark, "load")
    load.load_staged_files(namespace, data_dir)
    return load.load_summary(namespace)


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged files and return each rejected line with its reason, for correction and resubmission."""
    namespace = Namespace.fresh(spark, "load")
    load.load_staged_files(namespace, data_dir)
    return namespace.table(load.QUARANTINE_VIEW)


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged expense files that duplicate another file under a new name and would double-count spend."""
    return uploads.repeated_uploads(find_uploads(spark, data_dir, EXPENSES_RAW).lines())


def files_to_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from staged files to the published quarterly report."""
    return end_to_end.files_to_variance(Namespace.fresh(spark, "finance"), data_dir)


def _load_staged_table(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    namespace = Namespace.fresh(spark, "load")
    load.FileLoader(namespace, spec).load(find_uploads(spark, data_dir, spec))
    return namespace.table(spec.name)
