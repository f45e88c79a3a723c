"""Queries that apply the full cleaning pipeline or individual rules to the raw ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.dates import detect_date_format
from spendlens.jobs import clean
from spendlens.operators import cleaning, periods
from spendlens.operators.quality import conversion_failed
from spendlens.queries.data import QueryInputs
from spendlens.sources.namespace import Namespace


def clean_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ledger table with parsed values, filled labels and a unique id per row."""
    namespace = Namespace.fresh(spark, "clean")
    namespace.replace(clean.LEDGER, QueryInputs(spark, data_dir).expenses_raw)
    return clean.rebuild_ledger(namespace)


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw amounts and flag failed conversions."""
    parsed = cleaning.parse_money(
        QueryInputs(spark, data_dir).expenses_raw.select("expense_id", "amount_raw")
    )
    return parsed.withColumn("failed", conversion_failed("amount_raw", "amount"))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw dates and add the detected format."""
    parsed = cleaning.parse_dates(_raw_dates(spark, data_dir))
    return parsed.withColumn(
        "date_format",
        F.when(F.isnotnull("expense_date"), detect_date_format(F.col("date_raw"))),
    )


def parse_short_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw dates with the two-digit-year rules used for profiling."""
    return cleaning.parse_short_dates(_raw_dates(spark, data_dir))


def translate_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate Spanish month abbreviations in raw dates to English."""
    return cleaning.translate_months(
        _raw_dates(spark, data_dir), "date_raw", "date_english"
    )


def fill_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing cost centers in the raw ledger."""
    return cleaning.fill_blank(QueryInputs(spark, data_dir).expenses_raw)


def fill_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing expense types in the raw ledger."""
    return cleaning.fill_null(QueryInputs(spark, data_dir).expenses_raw)


def standardize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map missing and pending approvers in the raw ledger to a single label."""
    return cleaning.standardize_values(QueryInputs(spark, data_dir).expenses_raw)


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate ids, ordered by original id and date, to replace the non-unique key."""
    return cleaning.add_dates_and_row_ids(_raw_dates(spark, data_dir)).drop("date_raw")


def require_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned expenses with a non-null date and amount, as required for reporting."""
    return periods.require_present(
        QueryInputs(spark, data_dir).expenses, ["expense_date", "amount"]
    )


def with_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the quarter and month from each expense date for use as budget join keys."""
    with_quarter = periods.with_period(
        cleaning.parse_dates(_raw_dates(spark, data_dir)), date_col="expense_date"
    )
    return periods.with_period(with_quarter, date_col="expense_date", grain="month")


def _raw_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return QueryInputs(spark, data_dir).expenses_raw.select("expense_id", "date_raw")
