"""Tests for incremental loads from a staging folder and pre-release quality checks. All files are synthetic."""

from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from spendlens.jobs import clean, deliveries, release, sync
from spendlens.jobs.end_to_end import files_to_variance
from spendlens.operators.cleaning import clean_expenses
from spendlens.schemas import EXPENSE_FEED, EXPENSES_RAW, STAGED_LINES
from spendlens.sources.namespace import Namespace
from tests.support import (
    Stop,
    append_parquet_file,
    appending_half,
    to_multiset,
    make_delivery,
    make_expense,
    make_file_lines,
    frame,
    stopping,
    write_tables,
)


def make_expense_file_lines(file_name: str, *expense_ids) -> list[dict]:
    return make_file_lines(
        file_name, *[f"{expense_id},5/1/2024,A01,,,,,10," for expense_id in expense_ids]
    )


def collect_ids_by_uid(ledger_df) -> dict:
    rows = ledger_df.select("expense_uid", "expense_id").collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


@pytest.fixture
def staging(namespace, tmp_path):
    """Return a staging folder with one expense file already processed by the variance pipeline."""
    tables = {
        "csv_areas": make_file_lines("areas.csv", "A01,Assembly,,,,"),
        "csv_budget": make_file_lines("budget.csv", "A01,,,1,1000,MXN"),
        "csv_expenses": make_expense_file_lines("m.csv", 50),
    }
    folder = write_tables(tmp_path / "staging", tables)
    files_to_variance(namespace, str(folder))
    return folder


@pytest.mark.parametrize("stop_in", [clean.LEDGER, clean.CLEANED_FILES])
def test_new_files_are_appended_after_existing_rows_despite_interruption(
    spark, namespace, staging, stop_in
):
    location = namespace.location(clean.LEDGER)
    deliveries.append_deliveries(
        namespace,
        frame(spark, EXPENSE_FEED, [make_delivery(1, "2024-02-01", expense_id=40)]),
    )
    append_parquet_file(
        staging,
        "csv_expenses",
        make_expense_file_lines("a.csv", 6, 4, 2)
        + make_expense_file_lines("z.csv", 5, 3, 1),
    )
    with appending_half(stop_in), pytest.raises(Stop):
        files_to_variance(namespace, str(staging))

    restarted = namespace.reopened()
    assert files_to_variance(restarted, str(staging)).first().total_actual == 170
    assert collect_ids_by_uid(restarted.table(clean.LEDGER)) == dict(
        enumerate([50, 40, 1, 2, 3, 4, 5, 6], 1)
    )
    assert restarted.location(clean.LEDGER) == location


def test_rerun_is_noop_until_raw_table_changes(namespace, staging):
    with stopping(Namespace, "stage"), stopping(Namespace, "append"):
        assert (
            files_to_variance(namespace.reopened(), str(staging)).first().total_actual
            == 10
        )
    old_folder = namespace.location(clean.LEDGER)
    namespace.replace(
        EXPENSES_RAW.name,
        namespace.table(EXPENSES_RAW.name).withColumn("amount_raw", F.lit("25")),
    )
    assert files_to_variance(namespace, str(staging)).first().total_actual == 25
    assert [
        folder
        for table, folder in namespace.superseded_folders()
        if table == clean.LEDGER
    ] == [old_folder]


def sync_files(namespace, *files: list[dict]):
    lines_df = frame(
        namespace.spark, STAGED_LINES, [line for file in files for line in file]
    )
    return sync.sync_lines(namespace.reopened(), lines_df)


@pytest.mark.parametrize("stop_in", [None, sync.SYNCED, sync.REJECTS])
def test_sync_replaces_only_changed_files_and_never_reuses_ids(namespace, stop_in):
    unchanged = make_expense_file_lines("kept.csv", 1, "bad")
    corrected = make_expense_file_lines("draft.csv", 7, 2)
    added = make_expense_file_lines("new.csv", 5, "worse")
    sync_files(
        namespace,
        unchanged,
        make_expense_file_lines("draft.csv", "typo", 2),
        make_expense_file_lines("withdrawn.csv", 3, "gone"),
    )
    with ExitStack() as stack:
        if stop_in:
            stack.enter_context(
                stopping(Namespace, "commit", lambda name, _: name == stop_in)
            )
            stack.enter_context(pytest.raises(Stop))
        sync_files(namespace, unchanged, corrected, added)

    ledger_df = sync_files(namespace, unchanged, corrected, added)
    assert to_multiset(
        ledger_df.select("expense_uid", "expense_id", "run_no")
    ) == to_multiset([(1, 1, 1), (4, 2, 2), (5, 5, 2), (6, 7, 2)])
    assert to_multiset(
        namespace.table(sync.REJECTS).select("file_name", "line_no")
    ) == to_multiset([("kept.csv", 3), ("new.csv", 3)])
    sync_files(namespace, unchanged)
    assert collect_ids_by_uid(sync_files(namespace, unchanged, added)) == {1: 1, 7: 5}


def test_sync_removes_partially_appended_rows_of_deleted_file(namespace):
    unchanged = make_expense_file_lines("kept.csv", 1)
    sync_files(namespace, unchanged)
    with appending_half(sync.SYNCED), pytest.raises(Stop):
        sync_files(
            namespace, unchanged, make_expense_file_lines("mistake.csv", *range(20))
        )
    assert collect_ids_by_uid(sync_files(namespace, unchanged)) == {1: 1}


def test_failed_quality_checks_preserve_last_valid_release(spark, namespace):
    valid_df = clean_expenses(
        frame(spark, EXPENSES_RAW, [make_expense(1, amount_raw="0", cost_center=None)])
    )
    rows = [
        make_expense(1),
        make_expense(2),
        make_expense(3, "undated", "-1"),
        make_expense(4, amount_raw=None),
        make_expense(5),
    ]
    invalid_df = clean_expenses(frame(spark, EXPENSES_RAW, rows)).replace(
        2, 1, "expense_uid"
    )

    expected_failures = {
        "null_amount": 1,
        "null_expense_date": 1,
        "negative_amount": 1,
        "repeated_uid": 1,
    }
    assert release.release_ledger(namespace, invalid_df, "first") == expected_failures
    assert not namespace.reopened().has_table(release.RELEASED)
    assert release.release_ledger(namespace, valid_df, "second") == {}
    assert release.release_ledger(namespace, invalid_df, "third") == expected_failures

    assert to_multiset(namespace.reopened().table(release.RELEASED)) == to_multiset(
        valid_df
    )
    history_df = release.get_check_history(namespace).select(
        "submission", "candidate", "released", "released_rows"
    )
    assert to_multiset(history_df) == to_multiset(
        [(1, "first", False, 0), (2, "second", True, 1), (3, "third", False, 1)] * 6
    )
    failures_df = namespace.table(f"{release.RELEASED}_failures").filter(
        "submission = 3"
    )
    assert dict(failures_df.select("expense_id", "failed_checks").collect()) == {
        1: ["repeated_uid"],
        2: ["repeated_uid"],
        3: ["null_expense_date", "negative_amount"],
        4: ["null_amount"],
    }
