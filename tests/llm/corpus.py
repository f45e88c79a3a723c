"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns or need special quoting.
CLASHING_COLUMNS = """id_hash TEXT_HASH _given_0 _salt _right_lang lines dropped position spans data start first is_first count
rank cell level_0 identity full_epochs best found seed label a.b a`b""".split()

EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (None, "a text without an id"),
    (904, "twice"),
    (904, "twice"),
]


def generate_text(num_words: int, seed: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_documents(spark, rows, *extra_columns: str) -> DataFrame:
    """Create a three-partition DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", *extra_columns], pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            **dict.fromkeys(CLASHING_COLUMNS, F.lit("mine")),
            "tags": F.create_map(F.lit("k"), F.lit(1)),
        }
    )


def assert_columns_preserved(rows: list) -> None:
    """Assert that the columns added by ``with_clashing_columns`` are unchanged."""
    assert rows
    assert all(row[name] == "mine" for row in rows for name in CLASHING_COLUMNS)
    assert all(row["tags"] == {"k": 1} for row in rows)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
