"""The cleaning pass: type amounts and dates, fill missing labels and give every row a unique id.

Cleaning drops no row. Repeats, negative amounts and unreadable values all survive, next to their
raw text, so that the checks can report them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import dates, labels
from spendlens.functions.money import to_amount
from spendlens.plans.ordering import Order, number_rows_by_key, number_rows
from spendlens.plans.shapes import with_pushdown_barrier
from spendlens.schemas import CLEAN_COLUMNS, EXPENSES_RAW


def parse_money(
    df: DataFrame, src: str = "amount_raw", dst: str = "amount", strip: str = "$,"
) -> DataFrame:
    """Add the two-decimal amount that a text names; null if it names none."""
    return with_pushdown_barrier(df, dst, to_amount(F.col(src), strip))


def parse_dates(
    df: DataFrame,
    src: str = "date_raw",
    dst: str = "expense_date",
    formats: Sequence[str] = tuple(dates.LONG_FORMATS),
) -> DataFrame:
    """Add the date that a text names with a four-digit year; null if it names none."""
    return with_pushdown_barrier(df, dst, dates.to_date(F.col(src), formats))


def parse_short_dates(
    df: DataFrame,
    src: str = "date_raw",
    dst: str = "short_date",
    century_start: int = 1970,
) -> DataFrame:
    """Add the date that a text names with a two-digit year; null if it names none."""
    return with_pushdown_barrier(
        df, dst, dates.to_short_date(F.col(src), century_start)
    )


def translate_months(
    df: DataFrame, src: str, dst: str, mapping: Mapping[str, str] = dates.SPANISH_MONTHS
) -> DataFrame:
    """Add the text with its Spanish month abbreviations rewritten in English."""
    return df.withColumn(dst, dates.english_months(F.col(src), mapping))


def fill_blank(
    df: DataFrame, col: str = "cost_center", value: str = labels.UNKNOWN_COST_CENTER
) -> DataFrame:
    """Replace null, empty and all-space text. Other values stay untrimmed."""
    return df.withColumn(
        col, F.when(labels.is_blank(F.col(col)), value).otherwise(F.col(col))
    )


def fill_null(
    df: DataFrame, col: str = "expense_type", value: str = labels.UNCLASSIFIED
) -> DataFrame:
    """Replace nulls. Blank text stays."""
    return df.withColumn(col, F.coalesce(col, F.lit(value)))


def standardize_values(
    df: DataFrame,
    col: str = "approver",
    sentinels: Sequence[str] = labels.PENDING_MARKERS,
    value: str = labels.AWAITING_APPROVAL,
) -> DataFrame:
    """Replace nulls and the exact sentinel texts with one standard value."""
    return df.withColumn(
        col,
        F.when(labels.is_null_or_in(F.col(col), sentinels), value).otherwise(
            F.col(col)
        ),
    )


def fill_labels(expenses: DataFrame) -> DataFrame:
    """Fill missing cost centers, expense types and approvers. Doing it twice changes nothing."""
    return (
        expenses.transform(fill_blank)
        .transform(fill_null)
        .transform(standardize_values)
    )


def type_values(raw: DataFrame) -> DataFrame:
    """Add ``expense_date`` and ``amount``, leaving the labels as they came."""
    return raw.transform(parse_dates).transform(parse_money)


def clean_values(raw: DataFrame) -> DataFrame:
    """Everything but the numbering: a projection that also works on a stream. Extra columns come first."""
    extra = [name for name in raw.columns if name not in CLEAN_COLUMNS]
    return (
        raw.transform(type_values).transform(fill_labels).select(*extra, *CLEAN_COLUMNS)
    )


def assign_row_ids(
    expenses: DataFrame,
    order_by: Order | None = None,
    dst: str = "expense_uid",
    row_count: int | None = None,
) -> DataFrame:
    """Number the rows 1 to N, by default along original id and then date, undated rows last."""
    if order_by:
        return number_rows(expenses, order_by, dst)
    return number_rows_by_key(
        expenses, "expense_id", [F.asc_nulls_last("expense_date")], dst, row_count
    )


def add_dates_and_row_ids(raw: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add ``expense_date`` to raw rows and ``assign_row_ids``."""
    # Unlike ``parse_dates``, a plain column is pruned from the scans that need only the id.
    return assign_row_ids(
        raw.withColumn("expense_date", dates.to_date(F.col("date_raw"))),
        row_count=row_count,
    )


def clean_expenses(
    raw: DataFrame, keep: Sequence[str] = (), row_count: int | None = None
) -> DataFrame:
    """The cleaned ledger: ``expense_uid``, ``CLEAN_COLUMNS`` and any others to ``keep``.

    Giving the ``row_count`` saves a scan.
    """
    numbered = add_dates_and_row_ids(
        raw.select(*keep, *EXPENSES_RAW.columns), row_count
    )
    return (
        numbered.transform(parse_money)
        .transform(fill_labels)
        .select("expense_uid", *CLEAN_COLUMNS, *keep)
    )
