from collections import Counter

import duckdb

from spendlens.llm import queries
from spendlens.llm.line_dedup import drop_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    get_executed_plan,
    with_clashing_columns,
)

FOOTER = "All rights reserved, année 2024"


def collect_dedup_results(docs_df, **options) -> Counter:
    return Counter(map(tuple, drop_repeated_lines(docs_df, **options).collect()))


def test_line_in_three_documents_is_kept_only_in_last(spark):
    rows = [
        (1, f"one\n{FOOTER}\n\n{FOOTER}"),
        (2, f" \t{FOOTER.replace('All', 'ALL')}\r"),
        (3, f"{FOOTER}\nx\n{FOOTER}"),
    ]
    assert collect_dedup_results(make_documents(spark, rows)) == Counter(
        [(1, "one\n", 4, 2), (2, "", 1, 1), (*rows[2], 3, 0)]
    )


def test_keeps_short_rare_and_differently_accented_lines(spark):
    short_line = "é" * 19
    long_line = "é" * 20
    rare_line = "only two documents have this line"
    rows = [
        (1, f"{short_line}\n{long_line}\n{rare_line}\n{rare_line}\n{FOOTER}"),
        (2, f"{short_line}\n{long_line}\n{rare_line}\n{FOOTER}"),
        (3, f"{short_line}\n{long_line}\n{FOOTER.upper()}\n {FOOTER}"),
    ]
    assert {
        row[0]: row[3] for row in collect_dedup_results(make_documents(spark, rows))
    } == {1: 1, 2: 1, 3: 0}


def test_handles_null_and_duplicate_ids(spark, large_plan):
    rows = [
        (None, FOOTER),
        (1, f"a\n{FOOTER}"),
        (1, f"a\n{FOOTER}"),
        (1, f"{FOOTER}\nb"),
        (2, FOOTER),
    ]
    expected = [
        (None, "", 1, 1),
        (1, "a", 2, 1),
        (1, "a", 2, 1),
        (1, "b", 2, 1),
        (2, FOOTER, 1, 0),
    ]
    assert collect_dedup_results(make_documents(spark, rows)) == Counter(expected)
    assert not any(
        row[3] for row in collect_dedup_results(make_documents(spark, rows[1:]))
    )


def test_handles_edge_cases_long_text_and_clashing_columns(spark):
    long_text = "\n".join(f"{number}\n{FOOTER}" for number in range(50_000))
    docs_df = with_clashing_columns(
        make_documents(
            spark, [*EDGE_CASE_ROWS, (1, long_text), (2, FOOTER), (3, FOOTER)]
        )
    )
    result_df = drop_repeated_lines(docs_df.withColumn("N_LINES", docs_df.text))
    rows = result_df.collect()
    results_by_id = {row.doc_id: (row.text, row.n_lines, row.n_dropped) for row in rows}
    assert_columns_preserved(rows)
    assert len(rows) == len(EDGE_CASE_ROWS) + 3
    assert results_by_id[901] == results_by_id[902] == ("", 1, 0)
    assert results_by_id[1] == ("\n".join(map(str, range(50_000))), 100_000, 50_000)
    assert "Python" not in get_executed_plan(result_df)


def test_handles_empty_input(spark):
    assert not collect_dedup_results(make_documents(spark, []))


def test_report_matches_reference_sql(spark, data_root):
    connection = duckdb.connect()
    connection.read_parquet(
        str(data_root / "sf0.01" / "documents.parquet")
    ).create_view("documents")
    report = queries.line_dedup(spark, str(data_root / "sf0.01")).collect()
    assert sorted(map(tuple, report)) == sorted(
        connection.sql(queries.LINE_DEDUP_SQL).fetchall()
    )
    assert any(row.n_dropped for row in report)
