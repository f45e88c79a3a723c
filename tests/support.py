"""Helpers for building small test tables and comparing results regardless of row order. All rows are synthetic."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from spendlens import schemas
from spendlens.schemas import TableSpec
from spendlens.sources.namespace import Namespace
from spendlens.sources.staging import UPLOAD_NAMES

TABLE_SPECS = {
    spec.name: spec
    for spec in (
        *schemas.LOADED_TABLES,
        schemas.BUDGET_PATCHES,
        schemas.EXPENSE_FEED,
        *[replace(schemas.STAGED_LINES, name=name) for name in UPLOAD_NAMES.values()],
    )
}


def make_expense(
    expense_id=1, date_raw="2024-01-15", amount_raw="$100.00", **others
) -> dict:
    defaults = {
        "area_id": "A01",
        "cost_center": "CC-01",
        "expense_type": "Travel",
        "vendor": "V1",
        "approver": "U1",
    }
    return {
        "expense_id": expense_id,
        "date_raw": date_raw,
        "amount_raw": amount_raw,
        **defaults,
        **others,
    }


def make_delivery(delivery_id: int, sent_at: str, **fields) -> dict:
    return {
        "delivery_id": delivery_id,
        "sent_at": parse_utc_timestamp(sent_at),
        **make_expense(**fields),
    }


def make_budget_row(area_id, month_num, amount, **others) -> dict:
    budget_amount = None if amount is None else Decimal(amount)
    return {
        "area_id": area_id,
        "month_num": month_num,
        "budget_amount": budget_amount,
        "currency": "MXN",
        **others,
    }


def make_budget_patch(
    patch_id: int, entered_at: str, area_id, month_num, amount
) -> dict:
    return {
        "patch_id": patch_id,
        "entered_at": parse_utc_timestamp(entered_at),
        **make_budget_row(area_id, month_num, amount),
    }


def area(area_id: str, area_name=None, division=None, **others) -> dict:
    return {"area_id": area_id, "area_name": area_name, "division": division, **others}


def make_file_lines(file_name: str, *lines: str) -> list[dict]:
    """Build the rows of a staged file: a header followed by the given lines."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(("header", *lines), 1)
    ]


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema))


def frame(spark, spec_or_ddl: TableSpec | str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from a table spec and dict rows, or from a DDL string and tuple rows."""
    if isinstance(spec_or_ddl, TableSpec):
        return spark.createDataFrame(
            make_arrow_table(spec_or_ddl, rows), spec_or_ddl.schema
        )
    schema = StructType.fromDDL(spec_or_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_tables(data_dir: Path) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(data_dir / f"{name}.parquet").to_pylist()
        for name in TABLE_SPECS
    }


def write_tables(
    data_dir: Path, tables: Mapping[str, list[dict]], num_files: int = 1
) -> Path:
    """Write every input table as a directory of Parquet files. Tables missing from ``tables`` are written empty."""
    for name in TABLE_SPECS:
        for part in range(num_files):
            append_parquet_file(data_dir, name, tables.get(name, [])[part::num_files])
    return data_dir


def append_parquet_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(TABLE_SPECS[table], rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def run_sql(data_dir: Path, sql: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SPECS:
            path = data_dir / f"{name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        for name, table in extra_tables.items():
            conn.register(name, table)
        return conn.sql(sql).to_arrow_table()


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns], strict=True)
    return Counter(map(tuple, rows))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""

    def normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition(", tz=")[0])
            for field in table.schema
        ]

    assert normalize_schema(actual) == normalize_schema(expected)
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])


@contextmanager
def running_ahead(
    names: Iterable[str], compute: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Precompute results on four threads. On tiny tables, query planning dominates and leaves cores idle."""
    with ThreadPoolExecutor(4) as pool:
        try:
            yield {name: pool.submit(compute, name) for name in names}
        finally:
            pool.shutdown(cancel_futures=True)


def get_selected_names(request, test_func) -> list[str]:
    """Return the ``name`` parameter values selected for ``test_func`` in this pytest session."""
    return [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]


def reference_connected_components(edges: Iterable[tuple]) -> list[set]:
    """Compute connected components by merging the sets that share a node with each edge."""
    components: list[set] = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return components


class Stop(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping(
    owner: type, method: str, when: Callable[..., bool] = lambda *args: True
) -> Iterator[None]:
    """Patch ``method`` to raise ``Stop`` instead of running if its arguments satisfy the ``when`` predicate."""
    original = getattr(owner, method)

    def inject_failure(self, *args):
        if when(*args):
            raise Stop
        return original(self, *args)

    with mock.patch.object(owner, method, inject_failure):
        yield


@contextmanager
def appending_half(table: str) -> Iterator[None]:
    """Simulate a partial write: an append to ``table`` writes about half of its rows, then raises ``Stop``."""
    original = Namespace.append

    def partial_append(self, name, rows):
        if name != table:
            return original(self, name, rows)
        original(self, name, rows.filter(F.xxhash64(*rows.columns) % 2 == 0))
        raise Stop

    with mock.patch.object(Namespace, "append", partial_append):
        yield
