"""Tests for streaming queries against reference SQL, with out-of-order, duplicated, batched and interrupted input."""

import random
import uuid
from pathlib import Path

import pytest
from spendlens.schemas import BUDGET_PATCHES, EXPENSE_FEED, EXPENSES_RAW
from spendlens.sources.namespace import Namespace
from spendlens.sources.staging import find_uploads
from spendlens.streaming import ingest, runtime
from tests.support import (
    appending_half,
    to_multiset,
    frame,
)

STREAMED_TABLES = ("expense_feed", "budget_patches", "csv_expenses")


def delete_last_checkpoint_commit(location: Path) -> None:
    """Delete the latest commit to simulate a crash after a batch is written but before Spark commits it."""
    (commits_dir,) = location.glob("_checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def corrupt_parquet_files(folder: Path) -> None:
    """Overwrite every Parquet file under ``folder`` with invalid bytes so that reads fail."""
    files = [path for path in folder.rglob("*.parquet") if path.is_file()]
    assert files
    for path in files:
        path.write_bytes(b"garbage")


def test_csv_files_are_ingested_exactly_once_after_mid_batch_failure(
    spark, namespace, tmp_path
):
    folder = tmp_path / "staging" / "csv_expenses"
    folder.mkdir(parents=True)
    for name in ("a.csv", "b.csv"):
        (folder / name).write_text(
            "header\nbad line\n"
            + "".join(f"{n},5/3/2024,,,,,,$1,\n" for n in range(20))
        )
    uploads = find_uploads(spark, str(folder.parent), EXPENSES_RAW)
    with appending_half(ingest.UPLOADED_EXPENSES), pytest.raises(
        Exception, match="Stop"
    ):
        ingest.load_expense_files(
            namespace, uploads, files_per_batch=1
        ).awaitTermination()

    ingest.load_expense_files(
        namespace.reopened(), uploads, files_per_batch=1
    ).awaitTermination()
    ledger = namespace.table(ingest.UPLOADED_EXPENSES).select(
        "file_name", "line_no", "amount"
    )
    assert to_multiset(ledger) == to_multiset(
        (name, line_no, 1) for name in ("a.csv", "b.csv") for line_no in range(3, 23)
    )
    rejects = namespace.table(f"{ingest.UPLOADED_EXPENSES}_rejects").select(
        "file_name", "line_no", "reject_reason"
    )
    assert to_multiset(rejects) == to_multiset(
        [("a.csv", 2, "malformed"), ("b.csv", 2, "malformed")]
    )


def test_upserts_are_idempotent_and_preserved_by_compaction(spark, namespace):
    def make_df(*pairs):
        return frame(spark, "key string, value int", pairs)

    table = runtime.UpsertTable(
        namespace, "t", make_df().schema, ["key"], visible="value IS NOT NULL"
    )
    table.upsert(make_df(("a", 1), ("b", 1), (None, 1)), 0)
    for _ in range(2):
        table.upsert(
            make_df((None, 2), ("b", None)), runtime.BATCHES_PER_COMPACTION - 1
        )
    assert to_multiset(namespace.table("t")) == to_multiset([("a", 1), (None, 2)])
    assert to_multiset(table.before(1)) == to_multiset(
        [("a", 1, 0), ("b", 1, 0), (None, 1, 0)]
    )

    table.upsert(make_df(), runtime.BATCHES_PER_COMPACTION)
    assert to_multiset(namespace.table("t")) == to_multiset([("a", 1), (None, 2)])
    assert namespace.table("t_changes").count() == 3
