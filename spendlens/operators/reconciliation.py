"""Control totals for the ledger rows that the quarterly report's joins drop or duplicate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import sum_counts, null_to_zero, total, sum_or_zero
from spendlens.operators.integrity import catalog_ids
from spendlens.operators.periods import budget_by_period, require_present, with_period
from spendlens.plans.shapes import combine_summaries
from spendlens.schemas import AREA_QUARTER, TOTAL


def reconcile_totals(expenses: DataFrame, report: DataFrame) -> DataFrame:
    """Return one row with the total of dated expenses, the report total and their difference (ledger minus report)."""
    totals = combine_summaries(
        require_present(expenses, ["expense_date"]).agg(
            total("amount").alias("direct_total")
        ),
        report.agg(total("total_actual").alias("reported_total")),
    )
    return totals.withColumn(
        "difference",
        (null_to_zero("direct_total") - null_to_zero("reported_total")).cast(TOTAL),
    )


def reconciliation_bridge(
    expenses: DataFrame, budget: DataFrame, areas: DataFrame
) -> DataFrame:
    """Reconcile the ledger to the quarterly report in six buckets, one row each.

    The first five classify ledger rows by their first exclusion reason, or as ``reported`` if none applies.
    The sixth is the amount added on top of ``reported`` by join fan-out from duplicate catalog rows.
    """
    exclusion_cols = {
        "undated": "quarter",
        "no_area": "area_id",
        "unknown_area": "catalog_rows",
        "no_budget": "budget_rows",
    }
    status = F.coalesce(
        *[F.when(F.isnull(col), bucket) for bucket, col in exclusion_cols.items()],
        F.lit("reported")
    )
    status_totals = (
        with_period(expenses, date_col="expense_date")
        .groupBy(AREA_QUARTER)
        .agg(F.count("*").alias("rows"), total("amount").alias("amount"))
        .join(budget_by_period(budget, budget_rows=F.count("*")), AREA_QUARTER, "left")
        .join(catalog_ids(areas), "area_id", "left")
        .groupBy(status.alias("fate"), "catalog_rows")
        .agg(F.sum("rows").alias("rows"), total("amount").alias("amount"))
    )
    buckets = [
        _aggregate_bucket(name, name, F.lit(1))
        for name in (*exclusion_cols, "reported")
    ]
    fanout_bucket = _aggregate_bucket(
        "catalog_repeats", "reported", F.col("catalog_rows") - 1
    )
    return status_totals.agg(F.array(*buckets, fanout_bucket).alias("buckets")).select(
        F.inline("buckets")
    )


def _aggregate_bucket(name: str, status: str, multiplier: Column) -> Column:
    weight = F.when(F.col("fate") == status, multiplier)
    return F.struct(
        F.lit(name).alias("bucket"),
        sum_counts(F.col("rows") * weight).alias("row_count"),
        sum_or_zero(F.col("amount") * weight).alias("total_amount"),
    )
