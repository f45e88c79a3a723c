"""Turn a stored raw ledger into the cleaned one, and refuse to publish it if its ids do not add up."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spendlens.jobs.load import filter_unloaded_rows
from spendlens.operators.cleaning import clean_expenses, clean_values
from spendlens.operators.duplicates import duplicate_keys, duplicate_rows
from spendlens.operators.profiling import clean_profile
from spendlens.operators.quality import cleaning_checks, observe_cleaning_checks
from spendlens.plans.concurrency import run_concurrently
from spendlens.plans.lookups import join_lookup
from spendlens.plans.ordering import Order, number_rows
from spendlens.plans.shapes import create_single_row, union_by_name
from spendlens.sources.csv_files import LINE_KEY
from spendlens.sources.namespace import Namespace, TableVersion
from spendlens.sources.scratch import materialize_with_stats, scratch_scope

LEDGER = "expenses"
BACKUP = "expenses_backup"
LAST_BATCH = "expenses_last_batch"
CLEANED_FILES = "expenses_cleaned_files"
CLEAN_PROFILE = "clean_profile"

log = logging.getLogger(__name__)


class LedgerError(RuntimeError):
    """The cleaned ledger has lost rows, or its unique ids repeat or have gaps."""


def write_clean_ledger(namespace: Namespace, raw: DataFrame) -> DataFrame:
    """Clean all of ``raw`` into the ledger table. Readers see the new rows only once they are verified.

    Rows keep their file name and line number, if they have them. Deliveries that were appended to the
    earlier ledger stay, renumbered to follow the raw rows.
    """
    rows = raw.count()
    with scratch_scope():
        ledger = with_delivery_ids(
            clean_expenses(
                raw, [name for name in raw.columns if name in LINE_KEY], rows
            )
        )
        if delivered := get_appended_deliveries(namespace):
            earlier = delivered.withColumnRenamed("expense_uid", "earlier_uid")
            renumbered = number_rows(
                earlier, ["earlier_uid"], "expense_uid", first=rows + 1
            )
            ledger = union_by_name(ledger, renumbered).select(ledger.columns)
            rows += delivered.count()
        staged = namespace.stage(LEDGER, ledger)
    publish_ledger(namespace, staged, rows)
    return namespace.table(LEDGER)


def with_delivery_ids(cleaned: DataFrame) -> DataFrame:
    """A cleaned ledger with an empty ``delivery_id`` column, so that deliveries can be appended to it."""
    others = [name for name in cleaned.columns if name != "expense_uid"]
    return cleaned.select(
        "expense_uid", F.lit(None).cast("long").alias("delivery_id"), *others
    )


def clean_new_files(
    namespace: Namespace, raw_table: str, loaded_files: DataFrame
) -> None:
    """Bring the ledger up to date with a raw table, cleaning only the files that it lacks.

    Their rows continue the ids, so stored rows never change. The ledger is built afresh only the
    first time, and after the raw table was replaced.
    """
    raw = namespace.table(raw_table)
    raw_version = namespace.location(raw_table)
    files = loaded_files.select("file_name", F.lit(raw_version).alias("raw_version"))
    namespace.create(CLEANED_FILES, files.schema)
    cleaned = namespace.table(CLEANED_FILES).filter(F.col("raw_version") == raw_version)
    if cleaned.isEmpty():
        write_clean_ledger(namespace, raw)
        namespace.replace(CLEANED_FILES, files)
        return

    with scratch_scope():
        pending = materialize_with_stats(files.join(cleaned, "file_name", "left_anti"))
        if not pending.row_count:
            log.info("%s is up to date", LEDGER)
            return
        stored_rows = recover_last_batch(namespace)
        # The range of the names lets Parquet skip most of what is stored.
        nearby = F.col("file_name").between(
            *pending.frame.agg(F.min("file_name"), F.max("file_name")).first()
        )
        new_rows = join_lookup(raw.filter(nearby), pending, ["file_name"], "left_semi")
        rows = clean_values(
            filter_unloaded_rows(
                new_rows, namespace.table(LEDGER).filter(nearby), pending
            )
        )
        append_batch(
            namespace,
            number_rows(rows, file_order(), "expense_uid", first=stored_rows + 1),
        )
        namespace.append(CLEANED_FILES, pending.frame)


def file_order() -> Order:
    """The order in which the cleaned rows of staged files are numbered."""
    return ["expense_id", F.asc_nulls_last("expense_date"), *LINE_KEY]


def append_batch(namespace: Namespace, numbered: DataFrame) -> None:
    """Append rows that continue the ids from ``complete_last_batch``.

    They are stored on their own first. If the append stops halfway, the next job completes it from
    there, so the ids never keep a gap.
    """
    namespace.append(LEDGER, namespace.replace(LAST_BATCH, numbered))


def recover_last_batch(namespace: Namespace) -> int:
    """Append whatever part of the last numbered batch is missing. Returns the ledger's row count."""
    ledger = namespace.table(LEDGER)
    stored_rows = ledger.count()
    if not namespace.has_table(LAST_BATCH):
        return stored_rows
    last_batch = namespace.table(LAST_BATCH)
    first_uid, last_uid = last_batch.agg(
        F.min("expense_uid"), F.max("expense_uid")
    ).first()
    if last_uid is None or stored_rows >= last_uid:
        return stored_rows
    landed = ledger.filter(F.col("expense_uid") >= first_uid)
    namespace.append(LEDGER, last_batch.join(landed, "expense_uid", "left_anti"))
    return last_uid


def get_appended_deliveries(namespace: Namespace) -> DataFrame | None:
    """The ledger rows that came from the feed; ``None`` if the ledger has never taken deliveries."""
    if namespace.has_table(LEDGER) and "delivery_id" in namespace.table(LEDGER).columns:
        return namespace.table(LEDGER).filter(F.isnotnull("delivery_id"))
    return None


def rebuild_ledger(namespace: Namespace, diagnose: bool = True) -> DataFrame:
    """Clean the ledger table under its own name, keeping a backup of the raw rows.

    With ``diagnose``, the counts of defects and the lists of repeats are stored too. After a stop the
    job is simply started again: it takes over rows that were already cleaned, and leaves a clean
    ledger alone.
    """
    raw = namespace.table(LEDGER)
    if "expense_uid" in raw.columns:
        log.info("%s is already clean", LEDGER)
        return raw
    raw_rows = raw.count()

    def cleaned_rows() -> TableVersion:
        left_over = namespace.left_staged(LEDGER)
        if left_over and left_over.folder.has(_source_version_marker(namespace)):
            return left_over
        return stage_rebuilt_ledger(namespace, raw_rows)

    def store_repeats() -> None:
        checks = (duplicate_rows, duplicate_keys) if diagnose else ()
        with scratch_scope():
            namespace.replace_all({check.__name__: check(raw) for check in checks})

    staged, *_ = run_concurrently(
        namespace.spark,
        cleaned_rows,
        lambda: (
            _back_up_and_count_defects(namespace, raw)
            if diagnose
            else namespace.snapshot(LEDGER, BACKUP)
        ),
        store_repeats,
    )
    publish_ledger(namespace, staged, raw_rows)
    return namespace.table(LEDGER)


def stage_ledger(
    namespace: Namespace, raw: DataFrame, row_count: int | None = None
) -> TableVersion:
    """Write the cleaned rows as the ledger's next content, without showing them to readers."""
    with scratch_scope():
        return namespace.stage(LEDGER, clean_expenses(raw, row_count=row_count))


def stage_rebuilt_ledger(
    namespace: Namespace, row_count: int | None = None
) -> TableVersion:
    """``stage_ledger`` from the table's own rows, with a note of their state so that a restart can trust it."""
    note = _source_version_marker(namespace)
    staged = stage_ledger(namespace, namespace.table(LEDGER), row_count)
    staged.folder.write_note(note, "")
    return staged


def publish_ledger(
    namespace: Namespace, staged: TableVersion, expected_rows: int
) -> None:
    """Profile the staged rows and make them the ledger if all are there, each under an id of its own."""
    profile = namespace.replace(CLEAN_PROFILE, clean_profile(staged.rows)).first()
    if not profile.total_rows == profile.distinct_keys == expected_rows:
        raise LedgerError(
            f"{expected_rows} raw rows gave {profile.total_rows} rows with {profile.distinct_keys} ids"
        )
    namespace.clear(LAST_BATCH)
    namespace.commit(LEDGER, staged)
    log.info("cleaned %d rows: %s", expected_rows, profile.asDict())


def _back_up_and_count_defects(namespace: Namespace, raw: DataFrame) -> None:
    if namespace.has_table(BACKUP):
        counts = cleaning_checks(raw)
    else:
        defects = Observation()
        namespace.replace(BACKUP, observe_cleaning_checks(raw, defects))
        counts = create_single_row(
            namespace.spark,
            **{name: F.lit(rows).cast("long") for name, rows in defects.get.items()},
        )
    namespace.replace(cleaning_checks.__name__, counts)


def _source_version_marker(namespace: Namespace) -> str:
    return f"_cleaned_from_{namespace.stamp(LEDGER)}"
