"""Tests for batch job outputs and for recovery by rerunning after a failure at any step."""

from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spendlens.jobs import analysis, archive, audit, clean, deliveries, publish, star
from spendlens.jobs.budget import upsert_budget_revisions
from spendlens.jobs.end_to_end import files_to_variance
from spendlens.jobs.load import FileLoader
from spendlens.operators.cleaning import clean_expenses, clean_values
from spendlens.queries.crosscheck import load_sql
from spendlens.queries.data import QueryInputs
from spendlens.schemas import AREAS, BUDGET, EXPENSES_RAW
from spendlens.sources.folders import Folder
from spendlens.sources.namespace import Namespace
from spendlens.sources.staging import UPLOAD_NAMES, find_uploads
from tests.support import (
    Stop,
    appending_half,
    area,
    assert_tables_equal,
    to_multiset,
    make_expense,
    frame,
    read_tables,
    run_sql,
    stopping,
)


@pytest.fixture(scope="module")
def data_dir(data_root) -> Path:
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def data(spark, data_dir) -> QueryInputs:
    return QueryInputs(spark, str(data_dir))


@pytest.fixture(scope="module")
def matches(data_dir):
    return lambda df, name: assert_tables_equal(
        df.toArrow(), run_sql(data_dir, load_sql(name))
    )


@pytest.fixture
def csv_dir(data_dir, tmp_path) -> Path:
    """Write the sample uploads as CSV files and return their staging folder."""
    tables = read_tables(data_dir)
    for name in UPLOAD_NAMES.values():
        file_contents = defaultdict(str)
        for row in sorted(tables[name], key=lambda row: row["line_no"]):
            file_contents[row["file_name"]] += row["line_text"] + "\n"
        (tmp_path / "staging" / name).mkdir(parents=True)
        for file_name, text in file_contents.items():
            (tmp_path / "staging" / name / file_name).write_text(text, encoding="utf-8")
    return tmp_path / "staging"


@pytest.mark.parametrize(
    "table", ["expenses_raw", "expenses_raw_rejects", "expenses_raw_files"]
)
def test_load_recovers_from_partial_append_to_any_table(
    spark, namespace, data_dir, matches, table
):
    uploads = find_uploads(spark, str(data_dir), EXPENSES_RAW)
    with appending_half(table), pytest.raises(Stop):
        FileLoader(namespace, EXPENSES_RAW).load(uploads)
    loader = FileLoader(namespace.reopened(), EXPENSES_RAW)
    assert loader.load(uploads) > 0
    assert loader.load(uploads) == 0
    matches(namespace.table("expenses_raw"), "load_expense_files")
    matches(loader.file_report(), "resume_interrupted_load")


def test_variance_pipeline_recovers_from_failed_ledger_commit(
    namespace, csv_dir, matches
):
    with stopping(
        Namespace, "commit", lambda name, _: name == clean.LEDGER
    ), pytest.raises(Stop):
        files_to_variance(namespace, str(csv_dir))
    restarted = namespace.reopened()
    matches(files_to_variance(restarted, str(csv_dir)), "files_to_variance")
    matches(restarted.table("quarantine"), "quarantine_rejected_lines")
    reconciliation_before = restarted.table(analysis.RECONCILIATION).first()

    (csv_dir / "csv_expenses" / "late [1], {x}.csv").write_text(
        "header\n1,2024-01-02,nowhere,,,,,$7.00,\n"
    )
    matches(files_to_variance(restarted, str(csv_dir)), "files_to_variance")
    assert (
        restarted.table(analysis.RECONCILIATION).first().difference
        == reconciliation_before.difference + 7
    )


def test_audit_writes_auxiliary_profile_tables(namespace, data, matches):
    audit.profile_raw_tables(namespace, data.expenses_raw, data.budget, data.areas)
    for name in (
        "numeric_summary",
        "quarter_histogram",
        "date_coverage",
        "monthly_budget_coverage",
    ):
        matches(namespace.table(name), name)


def test_rebuild_compresses_ledger_and_backup_with_zstd(spark, namespace):
    namespace.replace(clean.LEDGER, frame(spark, EXPENSES_RAW, [make_expense()]))
    files = (
        clean.rebuild_ledger(namespace).inputFiles()
        + namespace.table(clean.BACKUP).inputFiles()
    )
    assert {name.split(".")[-2] for name in files} == {"zstd"}


def test_rebuild_ignores_rows_staged_from_another_source(spark, namespace):
    namespace.replace(clean.LEDGER, frame(spark, EXPENSES_RAW, [make_expense(1)]))
    clean.stage_ledger(namespace, frame(spark, EXPENSES_RAW, [make_expense(2)]))
    assert to_multiset(
        clean.rebuild_ledger(namespace, diagnose=False).select("expense_id")
    ) == to_multiset([(1,)])


def test_ledger_with_missing_rows_is_not_published(namespace, data):
    staged = clean.stage_ledger(namespace, data.expenses_raw.filter("expense_id > 0"))
    with pytest.raises(clean.LedgerError):
        clean.publish_ledger(namespace, staged, data.expenses_raw.count())
    assert not namespace.reopened().has_table(clean.LEDGER)


def test_recovery_from_partial_append_leaves_no_id_gaps(namespace, data, matches):
    namespace.replace(clean.LEDGER, clean_expenses(data.expenses_raw))
    sent_before_april = F.col("sent_at") < "2024-04-01"
    with appending_half(clean.LEDGER), pytest.raises(Stop):
        deliveries.append_deliveries(
            namespace, data.expense_feed.filter(sent_before_april)
        )
    restarted = namespace.reopened()
    with pytest.raises(clean.LedgerError):
        deliveries.verify_ledger_ids(restarted)

    deliveries.append_deliveries(
        restarted, data.expense_feed.filter(~sent_before_april)
    )
    ledger_df = restarted.table(clean.LEDGER)
    matches(ledger_df.filter("delivery_id IS NOT NULL"), "append_expense_deliveries")
    matches(
        ledger_df.filter("delivery_id IS NULL").select(
            "expense_uid", "expense_id", "expense_date"
        ),
        "assign_row_ids",
    )


def test_period_totals_recover_deliveries_from_interrupted_merge(
    namespace, data, matches
):
    deliveries.init_period_totals(namespace, data.expenses)
    first_batch_df, second_batch_df, third_batch_df = (
        data.expense_feed.filter(F.col("delivery_id") % 3 == i) for i in range(3)
    )
    with appending_half(deliveries.DELIVERY_JOURNAL), pytest.raises(Stop):
        deliveries.merge_period_totals(namespace, first_batch_df)
    deliveries.merge_period_totals(namespace, first_batch_df)
    with stopping(Namespace, "commit"), pytest.raises(Stop):
        deliveries.merge_period_totals(namespace, second_batch_df)
    deliveries.merge_period_totals(namespace.reopened(), third_batch_df)
    matches(deliveries.period_totals(namespace), "refresh_period_totals")


def test_budget_revision_upsert_is_idempotent(namespace, data):
    namespace.replace(BUDGET.name, data.budget)
    first_result = to_multiset(
        upsert_budget_revisions(namespace, data.budget_patches).select(BUDGET.columns)
    )
    assert (
        to_multiset(
            upsert_budget_revisions(namespace, data.budget_patches).select(
                BUDGET.columns
            )
        )
        == first_result
    )


def test_analysis_rerun_overwrites_previous_results(namespace, data, matches):
    namespace.replace(BUDGET.name, data.budget)
    for _ in range(2):
        analysis.run_variance_analysis(
            namespace, data.expenses, data.areas, data.budget_patches
        )
    matches(analysis.report_summary(namespace), "run_variance_analysis")
    matches(namespace.table("quarterly_variance"), "publish_variance_view")
    matches(namespace.table("spend_by_type"), "spend_by_type")
    matches(namespace.table("areas_without_spend"), "areas_without_spend")


def test_monthly_view_reflects_base_table_changes(namespace, data, matches):
    namespace.replace_all({clean.LEDGER: data.expenses, AREAS.name: data.areas})
    namespace.create(BUDGET.name, BUDGET.schema)
    publish.publish_report(namespace, publish.MONTHLY_VIEW)
    assert namespace.table(publish.MONTHLY_VIEW).isEmpty()
    namespace.append(BUDGET.name, data.budget)
    matches(namespace.table(publish.MONTHLY_VIEW), "monthly_variance")


def test_views_are_isolated_by_namespace_and_visible_across_sessions(
    spark, namespace, data, matches
):
    other_namespace = Namespace.fresh(spark, "other")
    for target_namespace, budget_df in (
        (namespace, data.budget),
        (other_namespace, data.budget.filter("month_num = 12")),
    ):
        target_namespace.replace_all(
            {
                clean.LEDGER: data.expenses,
                BUDGET.name: budget_df,
                AREAS.name: data.areas,
            }
        )
        publish.publish_report(target_namespace, publish.QUARTERLY_VIEW)
    reader_session = spark.newSession()
    matches(
        reader_session.table(namespace.qualified(publish.QUARTERLY_VIEW)),
        "quarterly_variance",
    )
    assert publish.Dashboard(
        reader_session, other_namespace.qualified(publish.QUARTERLY_VIEW)
    ).quarters() == [4]


def test_dashboard_rows_across_quarters_match_full_report(
    namespace, data, data_dir, matches
):
    namespace.replace_all(
        {clean.LEDGER: data.expenses, BUDGET.name: data.budget, AREAS.name: data.areas}
    )
    publish.publish_report(namespace, publish.QUARTERLY_VIEW)
    dashboard = publish.Dashboard(
        namespace.spark, namespace.qualified(publish.QUARTERLY_VIEW)
    )
    assert dashboard.quarters() == [1, 2, 3, 4]
    dashboard_rows = [
        row
        for quarter in dashboard.quarters()
        for row in dashboard.rows(quarter).collect()
    ]
    assert to_multiset(dashboard_rows) == to_multiset(
        run_sql(data_dir, load_sql("quarterly_variance"))
    )
    matches(dashboard.series(1), "variance_series")

    namespace.replace(BUDGET.name, data.budget.filter("month_num > 6"))
    assert dashboard.default_quarter() == 1
    dashboard.refresh()
    assert dashboard.quarters() == [3, 4]


def test_dimension_keys_are_unique_and_budget_fact_has_monthly_grain(
    spark, namespace, data
):
    areas_df = frame(
        spark, AREAS, [area("A01", "Bare"), area("A01", "Whole", "North"), area("A02")]
    )
    star.build_star_schema(namespace, data.expenses, data.budget, areas_df)
    area_dim_df = namespace.table(star.AREA_DIMENSION).select(
        "area_id", "area_name", "catalog_rows"
    )
    assert to_multiset(area_dim_df) == to_multiset(
        [("A01", "Whole", 2), ("A02", None, 1)]
    )
    fact_dates_df = (
        namespace.table(star.SPENDING_FACT).select("expense_date").distinct()
    )
    assert to_multiset(
        namespace.table(star.DATE_DIMENSION).select("expense_date")
    ) == to_multiset(fact_dates_df)
    monthly_budget_df = data.budget.groupBy(*BUDGET.key).sum("budget_amount")
    assert to_multiset(
        namespace.table(star.BUDGET_FACT).drop("quarter")
    ) == to_multiset(monthly_budget_df)


def test_rewrite_month_overwrites_only_target_partition(spark, tmp_path):
    def make_ledger(*rows):
        return clean_values(frame(spark, EXPENSES_RAW, rows))

    reportable_dir = tmp_path / "reportable"
    excluded_dir = tmp_path / "set_aside"
    ledger_df = make_ledger(
        make_expense(1),
        make_expense(2, "2024-05-01"),
        make_expense(3, "undated"),
        make_expense(4, amount_raw=None),
    )
    archive.write_by_period(ledger_df, str(reportable_dir), str(excluded_dir))
    may_files = set((reportable_dir / "quarter=2" / "month_num=5").iterdir())

    archived_df = archive.rewrite_month(
        make_ledger(make_expense(5), make_expense(6, "2024-05-01")),
        str(reportable_dir),
        month=1,
    )
    assert to_multiset(archived_df.select("expense_id", "month_num")) == to_multiset(
        [(5, 1), (2, 5)]
    )
    assert set((reportable_dir / "quarter=2" / "month_num=5").iterdir()) == may_files
    assert to_multiset(
        spark.read.parquet(str(excluded_dir)).select("expense_id")
    ) == to_multiset([(3,), (4,)])
    (replaced_dir,) = reportable_dir.glob(f"{archive.REWRITES_DIR}/*/replaced")
    assert to_multiset(
        spark.read.parquet(str(replaced_dir)).select("expense_id")
    ) == to_multiset([(1,)])

    archive.rewrite_month(
        make_ledger(make_expense(7, "2024-12-24")), str(reportable_dir), month=12
    )
    periods_df = spark.read.parquet(str(reportable_dir)).select(
        "expense_id", *archive.PERIOD
    )
    assert to_multiset(periods_df) == to_multiset([(5, 1, 1), (2, 2, 5), (7, 4, 12)])


def test_read_archive_recovers_partition_swap_interrupted_between_renames(
    spark, tmp_path
):
    old_df, new_df = (
        clean_values(
            frame(spark, EXPENSES_RAW, [make_expense(n), make_expense(9, "2024-05-01")])
        )
        for n in (1, 2)
    )
    reportable_dir = str(tmp_path / "reportable")
    archive.write_by_period(old_df, reportable_dir, str(tmp_path / "set_aside"))
    with stopping(
        Folder, "move_to", lambda target: target.uri.endswith("month_num=1")
    ), pytest.raises(Stop):
        archive.rewrite_month(new_df, reportable_dir, month=1)
    assert to_multiset(
        archive.read_archive(spark, reportable_dir).select("expense_id", "month_num")
    ) == to_multiset([(2, 1), (9, 5)])


def test_skewed_month_partition_is_written_by_multiple_tasks(
    spark, tmp_path, many_partitions
):
    march_df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "date '2024-03-05' AS expense_date", "1.00 AS amount"
    )
    archived_df = archive.write_by_period(
        march_df, str(tmp_path / "reportable"), str(tmp_path / "set_aside")
    )
    rows_per_file = to_multiset(archived_df.select(F.input_file_name())).values()
    assert sum(rows_per_file) == 8000
    assert max(rows_per_file) <= 4000
