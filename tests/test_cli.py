import uuid
from pathlib import Path

import pytest

from spendlens.cli import main
from spendlens.queries.catalog import all_queries
from spendlens.queries.crosscheck import load_sql
from tests.support import (
    assert_tables_equal,
    to_multiset,
    make_delivery,
    make_file_lines,
    make_budget_patch,
    run_sql,
    write_tables,
)


def test_list_shows_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()
    assert "None" not in descriptions.values()


def test_query_docs_are_up_to_date(capsys):
    main(["list", "--markdown"])
    assert capsys.readouterr().out == (
        Path(__file__).parents[1] / "docs" / "queries.md"
    ).read_text(encoding="utf-8")


def test_query_writes_parquet_and_fails_if_output_exists(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    output_path = str(tmp_path / "result")
    command = [
        "query",
        "company_variance",
        "--data",
        str(data_dir),
        "--output",
        output_path,
    ]
    main(command)
    assert_tables_equal(
        spark.read.parquet(output_path).toArrow(),
        run_sql(data_dir, load_sql("company_variance")),
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(command)


def test_query_writes_csv(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "company_variance",
            "--data",
            str(data_dir),
            "--output",
            output_path,
            "--format",
            "csv",
        ]
    )
    expected = to_multiset(run_sql(data_dir, load_sql("company_variance")))
    assert to_multiset(spark.read.csv(output_path, header=True)) == to_multiset(
        map(str, row) for row in expected
    )


def test_missing_input_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="neither expenses_raw.parquet"):
        main(["query", "null_counts", "--data", str(tmp_path)])
    with pytest.raises(SystemExit, match="run 'load' first"):
        main(
            [
                "clean",
                "--location",
                str(tmp_path),
                "--namespace",
                f"test_{uuid.uuid4().hex}",
            ]
        )


def test_jobs_use_output_of_upstream_jobs(spark, tmp_path, capsys):
    tables = {
        "csv_areas": make_file_lines("areas.csv", "A01,Assembly,,,Operations,"),
        "csv_budget": make_file_lines("budget.csv", "A01,,,1,1000,MXN"),
        "csv_expenses": make_file_lines(
            "expenses.csv", '1,5/1/2024,A01,,,,,"$1,200.00",'
        ),
        "budget_patches": [
            make_budget_patch(1, "2024-01-01", "A01", 2, 500),
            make_budget_patch(2, "2024-01-02", "A01", 2, 250),
        ],
        "expense_feed": [make_delivery(1, "2024-02-01")],
    }
    data_args = ["--data", str(write_tables(tmp_path / "data", tables))]
    namespace_args = [
        "--location",
        str(tmp_path / "books"),
        "--namespace",
        f"test_{uuid.uuid4().hex}",
    ]

    def run_cli(*command: str) -> str:
        main([*command, *namespace_args])
        return capsys.readouterr().out.replace(" ", "")

    assert "|Assembly|Operations|1|1200.00|1000.00|200.00|20.00|" in run_cli(
        "run", *data_args
    )
    with pytest.raises(SystemExit, match="budget_complete: 11 x a month"):
        run_cli("check")
    assert "|budget_complete|11|false|" in run_cli(
        "check", "--waive", "budget_complete"
    )
    assert "|quarterly_variance|1|1200.00|1500.00|" in run_cli("analyze", *data_args)
    assert "|updated|1|" in run_cli("revise", *data_args)
    assert "|2|1|1|2024-01-15|" in run_cli("append", *data_args)
    assert "|1|1300.00|1250.00|50.00|4.00|" in run_cli("dashboard")

    new_uploads = {
        "csv_budget": make_file_lines("more.csv", "A01,,,3,750,MXN"),
        "csv_expenses": make_file_lines("more.csv", "2,5/3/2024,A01,,,,,200,"),
    }
    write_tables(tmp_path / "data", new_uploads)
    assert "|1|1500.00|2000.00|-500.00|-25.00|" in run_cli("run", *data_args)
    assert "|1|1500.00|2000.00|-500.00|-25.00|" in run_cli(
        "stream", "live_variance", *data_args
    )
    assert "|A01|1|1400.00|100.00|1500.00|1|false|" in run_cli("totals", *data_args)

    archive_command = ["archive", "--to", str(tmp_path / "archive")]
    assert "|1|1|2|\n|1|3|1|" in run_cli(*archive_command)
    assert "|1|1|2|\n|1|3|1|" in run_cli(*archive_command, "--month", "1")

    main(["query", "company_variance", "--data", str(tmp_path / "books")])
    assert "|1|1400.00|2000.00|-600.00|No|" in capsys.readouterr().out.replace(" ", "")


def test_imported_data_is_released_only_when_quality_checks_pass(
    spark, tmp_path, capsys
):
    folder = tmp_path / "staging" / "csv_expenses"
    folder.mkdir(parents=True)
    namespace_args = [
        "--location",
        str(tmp_path / "books"),
        "--namespace",
        f"test_{uuid.uuid4().hex}",
    ]

    def run_cli(*command: str) -> str:
        main([*command, *namespace_args])
        return capsys.readouterr().out.replace(" ", "")

    (folder / "a.csv").write_text("1;5/1/2024;A01;;;;'a;b';$1,200.00;-\n")
    format_args = [
        "--delimiter",
        ";",
        "--quote",
        "'",
        "--header-lines",
        "0",
        "--null",
        "-",
    ]
    assert "|a.csv|loaded|1|0|" in run_cli(
        "import", "expenses_raw", "--data", str(folder), *format_args
    )
    run_cli("clean")
    assert "|expenses|null_amount|0|true|1|" in run_cli("release")

    (folder / "a.csv").write_text("header\n1,5/1/2024,A01,,,,,,\n")
    assert "|1|1|" in run_cli("sync", "--data", str(folder.parent))
    with pytest.raises(SystemExit, match="null_amount: 1 rows"):
        run_cli("release", "--ledger", "synced_expenses")
    assert "|synced_expenses_files|" in run_cli("superseded")
