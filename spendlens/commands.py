"""Handlers for the CLI job commands. Each docstring is used as help text, and the returned DataFrame is displayed."""

from argparse import Namespace as Arguments

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendlens.functions.csv_fields import STANDARD_CSV, CsvFormat
from spendlens.jobs import (
    analysis,
    archive,
    audit,
    budget,
    clean,
    deliveries,
    end_to_end,
    load,
    publish,
    release,
    star,
    sync,
)
from spendlens.operators import reports
from spendlens.operators.cleaning import clean_values
from spendlens.schemas import (
    AREAS,
    BUDGET,
    BUDGET_PATCHES,
    EXPENSE_FEED,
    EXPENSES_RAW,
    TableSpec,
)
from spendlens.sources.csv_files import LINE_KEY
from spendlens.sources.inputs import Inputs
from spendlens.sources.namespace import Namespace
from spendlens.sources.staging import find_uploads
from spendlens.streaming import alerts, ingest, monitors, positions
from spendlens.streaming.runtime import AVAILABLE_NOW, Trigger

IMPORTABLE_SPECS = {spec.name: spec for spec in (EXPENSES_RAW, BUDGET, AREAS)}

STREAMING_TABLES = (
    ingest.UPLOADED_EXPENSES,
    ingest.DELIVERED_EXPENSES,
    positions.LIVE_VARIANCE,
    positions.BUDGET_POSITION,
    alerts.BUDGET_ALERTS,
    monitors.QUALITY_WINDOWS,
    monitors.LATE_POSTINGS,
    monitors.REUSED_IDS,
)


def run_all(namespace: Namespace, args: Arguments) -> DataFrame:
    """Load, profile, clean, publish and reconcile, starting from the staged files."""
    return reports.sort_report(
        end_to_end.files_to_variance(namespace, args.data), reports.QUARTERLY_ORDER
    )


def load_files(namespace: Namespace, args: Arguments) -> DataFrame:
    """Load the staged files that have not been loaded yet."""
    load.load_staged_files(namespace, args.data)
    return load.load_summary(namespace)


def import_folder(namespace: Namespace, args: Arguments) -> DataFrame:
    """Load a directory of CSV files in the given format and report the result for each file."""
    null_tokens = (*STANDARD_CSV.null_tokens, *args.null)
    csv_format = CsvFormat(args.delimiter, args.quote, args.header_lines, null_tokens)
    return load.load_folder(
        namespace, args.data, IMPORTABLE_SPECS[args.table], csv_format
    ).orderBy("file_name")


def sync_files(namespace: Namespace, args: Arguments) -> DataFrame:
    """Sync a cleaned ledger with staged expense files that were added, modified or removed."""
    sync.sync_staged_files(namespace, args.data)
    return reports.sort_report(namespace.table(sync.RUNS), ["-run_no"])


def release_ledger(namespace: Namespace, args: Arguments) -> DataFrame:
    """Release the cleaned ledger to readers if it is complete, or exit with an error and keep the last release."""
    if failed_checks := release.release_ledger(
        namespace, namespace.table(args.ledger), args.ledger
    ):
        raise clean.LedgerError(
            "\n".join(
                f"{check}: {row_count} rows"
                for check, row_count in failed_checks.items()
            )
        )
    return reports.sort_report(
        release.get_check_history(namespace), ["-submission", "check_name"]
    )


def list_superseded(namespace: Namespace, args: Arguments) -> DataFrame:
    """List the directories of superseded table versions, which can be deleted once no query is reading them."""
    return namespace.spark.createDataFrame(
        namespace.superseded_folders(), "table_name string, folder string"
    )


def profile_tables(namespace: Namespace, args: Arguments) -> DataFrame:
    """Profile the raw tables."""
    return audit.profile_raw_tables(namespace, *_read_raw_tables(namespace))


def check_tables(namespace: Namespace, args: Arguments) -> DataFrame:
    """Run the audit checklist on the raw tables, and exit with an error if a check fails."""
    return audit.enforce_checklist(
        namespace, *_read_raw_tables(namespace), waived=args.waive
    )


def clean_ledger(namespace: Namespace, args: Arguments) -> DataFrame:
    """Rebuild the cleaned ledger from the raw expenses."""
    clean.write_clean_ledger(
        namespace, _read_raw_table(namespace, EXPENSES_RAW, *LINE_KEY)
    )
    return namespace.table(clean.CLEAN_PROFILE)


def analyze(namespace: Namespace, args: Arguments) -> DataFrame:
    """Backfill missing budget rows from the patches and write the spending reports."""
    patches = Inputs(namespace.spark, args.data).budget_patches
    analysis.run_variance_analysis(
        namespace,
        namespace.table(clean.LEDGER),
        _read_raw_table(namespace, AREAS),
        patches,
    )
    return analysis.report_summary(namespace)


def revise_budget(namespace: Namespace, args: Arguments) -> DataFrame:
    """Upsert the latest patch for each area and month into the budget."""
    merged = budget.upsert_budget_revisions(
        namespace, Inputs(namespace.spark, args.data).budget_patches
    )
    return merged.groupBy("outcome").count()


def append_deliveries(namespace: Namespace, args: Arguments) -> DataFrame:
    """Append the feed's new deliveries to the cleaned ledger."""
    deliveries.append_deliveries(
        namespace, Inputs(namespace.spark, args.data).expense_feed
    )
    deliveries.verify_ledger_ids(namespace)
    return reports.sort_report(
        clean.get_appended_deliveries(namespace), ["-expense_uid"]
    )


def refresh_totals(namespace: Namespace, args: Arguments) -> DataFrame:
    """Incrementally update the quarterly spending totals from the feed, without rescanning the ledger."""
    if not namespace.has_table(deliveries.PERIOD_TOTALS):
        deliveries.init_period_totals(namespace, _read_cleaned_expenses(namespace))
    deliveries.merge_period_totals(
        namespace, Inputs(namespace.spark, args.data).expense_feed
    )
    return deliveries.period_totals(namespace)


def build_star(namespace: Namespace, args: Arguments) -> DataFrame:
    """Build and write the star schema."""
    ledger = namespace.table(clean.LEDGER)
    star.build_star_schema(
        namespace,
        ledger,
        _read_raw_table(namespace, BUDGET),
        _read_raw_table(namespace, AREAS),
    )
    return star.spending_by_date(namespace)


def archive_ledger(namespace: Namespace, args: Arguments) -> DataFrame:
    """Archive the cleaned ledger partitioned by quarter and month, or rewrite one month's partition."""
    ledger = namespace.table(clean.LEDGER)
    reportable_dir = f"{args.to}/reportable"
    if args.month:
        archived = archive.rewrite_month(ledger, reportable_dir, args.month)
    else:
        archived = archive.write_by_period(
            ledger, reportable_dir, f"{args.to}/set_aside"
        )
    return archived.groupBy(*archive.PERIOD).count().orderBy(*archive.PERIOD)


def show_dashboard(namespace: Namespace, args: Arguments) -> DataFrame:
    """Show one quarter of the published report, with the most overspent area first."""
    # Without a persistent metastore, a new process recovers the tables but not the views.
    publish.publish_report(namespace, publish.QUARTERLY_VIEW)
    dashboard = publish.Dashboard(
        namespace.spark, namespace.qualified(publish.QUARTERLY_VIEW)
    )
    return reports.sort_report(
        dashboard.rows(args.quarter or dashboard.default_quarter()),
        reports.OVERSPEND_ORDER,
    )


def run_stream(namespace: Namespace, args: Arguments) -> DataFrame:
    """Run a streaming query that updates a table from new files in the data directory."""
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW
    _start_stream(
        namespace, args.table, Inputs(namespace.spark, args.data), trigger
    ).awaitTermination()
    return namespace.table(args.table)


def _start_stream(
    namespace: Namespace, table: str, inputs: Inputs, trigger: Trigger
) -> StreamingQuery:
    if table == ingest.UPLOADED_EXPENSES:
        return ingest.load_expense_files(
            namespace, find_uploads(inputs.spark, inputs.folder, EXPENSES_RAW), trigger
        )
    feed = inputs.stream(EXPENSE_FEED)
    match table:
        case ingest.DELIVERED_EXPENSES:
            return ingest.clean_deliveries(namespace, feed, trigger)
        case monitors.QUALITY_WINDOWS:
            return monitors.quality_windows(namespace, feed, trigger)
        case monitors.LATE_POSTINGS:
            return monitors.late_postings(namespace, feed, trigger)
        case monitors.REUSED_IDS:
            return monitors.reused_ids(
                namespace, feed, _read_raw_table(namespace, EXPENSES_RAW), trigger
            )

    expenses = _read_cleaned_expenses(namespace)
    approved_budget = _read_raw_table(namespace, BUDGET)
    match table:
        case positions.LIVE_VARIANCE:
            return positions.quarterly_variance(
                namespace,
                feed,
                expenses,
                approved_budget,
                _read_raw_table(namespace, AREAS),
                trigger,
            )
        case positions.BUDGET_POSITION:
            patches = inputs.stream(BUDGET_PATCHES)
            return positions.budget_position(
                namespace, feed, patches, expenses, approved_budget, trigger
            )
        case alerts.BUDGET_ALERTS:
            return alerts.budget_alerts(
                namespace, feed, expenses, approved_budget, trigger
            )
    raise ValueError(f"no stream keeps a table named {table}")


def _read_raw_table(
    namespace: Namespace, spec: TableSpec, *extra_cols: str
) -> DataFrame:
    if not namespace.has_table(spec.name):
        raise FileNotFoundError(
            f"{namespace.root.uri} holds no table {spec.name}; run 'load' first"
        )
    return namespace.table(spec.name).select(*extra_cols, *spec.columns)


def _read_raw_tables(namespace: Namespace) -> list[DataFrame]:
    return [_read_raw_table(namespace, spec) for spec in (EXPENSES_RAW, BUDGET, AREAS)]


def _read_cleaned_expenses(namespace: Namespace) -> DataFrame:
    # Read the raw table: the cleaned table may contain appended deliveries, which the feed would double-count.
    return clean_values(_read_raw_table(namespace, EXPENSES_RAW))
