"""Table schemas: column types, lengths, required columns and primary keys.

Keys are declared for validation only. They are not enforced, and the source data violates them.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(15, 2)
TOTAL = DecimalType(25, 2)

# Budget rows have a month but no year; reports that need a year assume this one.
BUDGET_YEAR = 2024


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is the maximum length: code points for strings, digits for integers."""

    name: str
    data_type: DataType = StringType()
    width: int | None = None
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table definition. CSV fields map to its columns by position."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )


AREAS = TableSpec(
    "areas",
    (
        Field("area_id", width=10, required=True),
        Field("area_name", width=100),
        Field("manager", width=150),
        Field("main_cost_center", width=20),
        Field("division", width=200),
        Field("active", width=5),
    ),
    key=("area_id",),
)

# Load dates and amounts as strings so that an unparseable value never causes a row to be rejected.
EXPENSES_RAW = TableSpec(
    "expenses_raw",
    (
        Field("expense_id", LongType(), required=True),
        Field("date_raw", width=20),
        Field("area_id", width=10),
        Field("area_label", width=100),
        Field("cost_center", width=30),
        Field("expense_type", width=80),
        Field("vendor", width=150),
        Field("amount_raw", width=30),
        Field("approver", width=100),
    ),
    key=("expense_id",),
)

BUDGET = TableSpec(
    "budget",
    (
        Field("area_id", width=10),
        Field("area_name", width=100),
        Field("month_name", width=20),
        Field("month_num", IntegerType(), width=2),
        Field("budget_amount", MONEY),
        Field("currency", width=5),
    ),
    key=("area_id", "month_num"),
)

BUDGET_PATCHES = TableSpec(
    "budget_patches",
    (
        Field("patch_id", LongType(), required=True),
        Field("entered_at", TimestampType(), required=True),
        *BUDGET.fields,
    ),
    key=("patch_id",),
)

EXPENSE_FEED = TableSpec(
    "expense_feed",
    (
        Field("delivery_id", LongType(), required=True),
        Field("sent_at", TimestampType(), required=True),
        *EXPENSES_RAW.fields,
    ),
    key=("delivery_id",),
)

STAGED_LINES = TableSpec(
    "staged_lines",
    (
        Field("file_name", required=True),
        Field("line_no", LongType(), required=True),
        Field("line_text", required=True),
    ),
    key=("file_name", "line_no"),
)

LOADED_TABLES = (AREAS, EXPENSES_RAW, BUDGET)

# Cleaned expense columns: each raw string column is followed by its parsed counterpart.
CLEAN_COLUMNS = (
    "expense_id",
    "date_raw",
    "expense_date",
    "area_id",
    "area_label",
    "cost_center",
    "expense_type",
    "vendor",
    "amount_raw",
    "amount",
    "approver",
)

AREA_MONTH = ["area_id", "month_num"]
AREA_QUARTER = ["area_id", "quarter"]
