"""Archive the ledger partitioned by quarter and month, so that each period can be read or rewritten independently.

The archive is plain partitioned Parquet (``quarter=1/month_num=2``), which any engine can read.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.periods import require_present, with_period
from spendlens.plans.concurrency import run_concurrently
from spendlens.sources.folders import Folder

PERIOD = ("quarter", "month_num")

# Readers skip directories whose names start with an underscore.
REWRITES_DIR = "_rewrites"

_SALTS_PER_MONTH = 8


def write_by_period(
    expenses: DataFrame, reportable_dir: str, quarantine_dir: str
) -> DataFrame:
    """Write expenses partitioned by period, quarantining rows with a null date or amount.

    Neither directory may already exist. Returns a DataFrame that reads ``reportable_dir``.
    """
    reportable = _rebalance_by_month(_select_reportable(expenses))
    quarantined = expenses.filter(F.isnull("expense_date") | F.isnull("amount"))
    run_concurrently(
        expenses.sparkSession,
        lambda: reportable.write.partitionBy(*PERIOD).parquet(reportable_dir),
        lambda: quarantined.write.parquet(quarantine_dir),
    )
    return _read_with_schema(reportable, reportable_dir)


def rewrite_month(expenses: DataFrame, reportable_dir: str, month: int) -> DataFrame:
    """Replace one month's partition with that month's rows from ``expenses``, leaving other months unchanged.

    The new partition is fully staged before it is swapped in. Unlike a partition overwrite, this backs
    up the old rows under ``REWRITES_DIR``, so they survive an interruption or incorrect input.
    Returns a DataFrame that reads all of ``reportable_dir``.
    """
    if month not in range(1, 13):
        raise ValueError(f"month must be from 1 to 12, not {month!r}")
    root = Folder(expenses.sparkSession, reportable_dir)
    _recover_pending_swaps(root)
    rewrite_dir = root / REWRITES_DIR / f"month_{month}_{uuid.uuid4().hex}"
    month_df = _select_reportable(expenses).filter(F.col("month_num") == month)
    month_df.drop(*PERIOD).hint("rebalance").write.parquet((rewrite_dir / "new").uri)

    if _month_partition_dir(root, month).exists():
        _month_partition_dir(root, month).move_to(rewrite_dir / "replaced")
    (rewrite_dir / "new").move_to(_month_partition_dir(root, month))
    return _read_with_schema(month_df, reportable_dir)


def read_archive(spark: SparkSession, reportable_dir: str) -> DataFrame:
    """Read all reportable rows, first completing any partition swap interrupted between its two renames."""
    _recover_pending_swaps(Folder(spark, reportable_dir))
    return spark.read.parquet(reportable_dir)


def _recover_pending_swaps(root: Folder) -> None:
    for name in (root / REWRITES_DIR).names():
        rewrite_dir = root / REWRITES_DIR / name
        # The old partition is moved to "replaced" only after the new one is fully written.
        if rewrite_dir.has("replaced") and rewrite_dir.has("new"):
            target = _month_partition_dir(root, int(name.split("_")[1]))
            if not target.exists():
                (rewrite_dir / "new").move_to(target)


def _month_partition_dir(root: Folder, month: int) -> Folder:
    return root / f"quarter={(month + 2) // 3}" / f"month_num={month}"


def _select_reportable(expenses: DataFrame) -> DataFrame:
    df = with_period(
        require_present(expenses, ["expense_date", "amount"]), date_col="expense_date"
    )
    return with_period(df, date_col="expense_date", grain="month")


def _rebalance_by_month(df: DataFrame) -> DataFrame:
    """Repartition into a few large files per month.

    Salting spreads out skewed months, and the rebalance hint splits partitions that are still too large.
    """
    salted = df.withColumn("_salt", F.spark_partition_id() % _SALTS_PER_MONTH)
    return salted.hint("rebalance", *PERIOD, "_salt").drop("_salt")


def _read_with_schema(source_df: DataFrame, path: str) -> DataFrame:
    return source_df.sparkSession.read.schema(source_df.schema).parquet(path)
