"""Check budget completeness, apply manual patches and build the revision history."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import null_to_zero, total
from spendlens.operators.cleaning import parse_dates
from spendlens.operators.periods import (
    actuals_by_period,
    budget_by_period,
    require_present,
    explode_months,
    with_period,
)
from spendlens.plans.lookups import join_lookup
from spendlens.plans.ordering import running_max, running_sum
from spendlens.plans.shapes import combine_summaries, union_by_name
from spendlens.schemas import AREA_MONTH, AREA_QUARTER, BUDGET, TOTAL
from spendlens.sources.scratch import materialize_with_stats

PATCH_ORDER = ("entered_at", "patch_id")


def filter_by_values(df: DataFrame, **filters: Any) -> DataFrame:
    """Return the rows that match all the given ``column=value`` filters."""
    return reduce(
        lambda acc, name: acc.filter(F.col(name) == F.lit(filters[name])), filters, df
    )


def find_missing_rows(
    df: DataFrame, new_rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``new_rows`` whose key is not in ``df``."""
    return new_rows.join(df.select(*key).distinct(), list(key), "left_anti").select(
        new_rows.columns
    )


def append_rows(
    df: DataFrame, new_rows: DataFrame, key: Sequence[str] | None = None
) -> DataFrame:
    """Append rows by column name. If ``key`` is given, existing keys are skipped, making the append idempotent."""
    return df.unionByName(find_missing_rows(df, new_rows, key) if key else new_rows)


def budget_completeness(budget: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row with the budget row count, the expected count (twelve per catalog area) and the annual total."""
    return combine_summaries(
        budget.agg(
            F.count("*").alias("total_rows"),
            total("budget_amount").alias("total_budget"),
        ),
        areas.agg((F.count_distinct("area_id") * 12).alias("expected_rows")),
    ).select("total_rows", "expected_rows", "total_budget")


def budget_grid_faults(
    expenses: DataFrame, budget: DataFrame, areas: DataFrame
) -> DataFrame:
    """Return the catalog area-months whose budget is missing, duplicated or null, with their actuals."""
    failure_reason = (
        F.when(F.isnull("budget_rows"), "missing")
        .when(F.col("budget_rows") > 1, "repeated")
        .when(F.isnull("total_budget"), "no_amount")
    )
    return (
        explode_months(areas.select("area_id").distinct())
        .join(
            budget_by_period(budget, grain="month", budget_rows=F.count("*")),
            AREA_MONTH,
            "left",
        )
        .select(
            *AREA_MONTH,
            failure_reason.alias("fault"),
            F.coalesce("budget_rows", F.lit(0)).alias("budget_rows"),
        )
        .filter(F.isnotnull("fault"))
        .join(actuals_by_period(expenses, grain="month"), AREA_MONTH, "left")
        .withColumn("total_actual", null_to_zero("total_actual"))
    )


def mixed_currency_budgets(budget: DataFrame) -> DataFrame:
    """Return the area-quarters budgeted in multiple currencies, with the row count and total per currency.

    Reports do not convert currencies, so their totals for these area-quarters are invalid. The
    comparison is case-insensitive and ignores rows without a currency.
    """
    by_currency = budget_by_period(
        require_present(budget, [*AREA_MONTH, "currency"]),
        keys=["area_id", F.upper("currency").alias("currency")],
        budget_rows=F.count("*"),
    )
    mixed_quarters = (
        by_currency.groupBy(AREA_QUARTER).count().filter(F.col("count") > 1)
    )
    output_cols = [*AREA_QUARTER, "currency", "budget_rows", "total_budget"]
    return by_currency.join(mixed_quarters, AREA_QUARTER, "left_semi").select(
        output_cols
    )


def get_earliest_patches(patches: DataFrame) -> DataFrame:
    """Return the earliest patch for each area-month, projected to the budget schema."""
    return _deduplicate_patches(patches, F.min_by).select(BUDGET.columns)


def merge_revisions(budget: DataFrame, patches: DataFrame) -> DataFrame:
    """Upsert the latest patch for each area-month into the budget and record each row's ``outcome``."""
    latest_patches = materialize_with_stats(
        _deduplicate_patches(patches, F.max_by).select(*BUDGET.columns, "patch_id")
    )
    existing_keys = budget.select(
        *AREA_MONTH, F.lit("updated").alias("outcome")
    ).distinct()
    upserts = latest_patches.frame.join(existing_keys, AREA_MONTH, "left").fillna(
        {"outcome": "inserted"}
    )
    target = budget.drop("patch_id", "outcome")
    unchanged = join_lookup(target, latest_patches, AREA_MONTH, "left_anti").withColumn(
        "outcome", F.lit("kept")
    )
    return union_by_name(unchanged, upserts).select(
        *target.columns, "patch_id", "outcome"
    )


def approved_amounts(budget: DataFrame) -> DataFrame:
    """Return the unpatched ``budget_amount`` per non-null area-month key, summing duplicate rows."""
    monthly = budget_by_period(require_present(budget, AREA_MONTH), grain="month")
    return monthly.withColumnRenamed("total_budget", "budget_amount")


def patch_amounts(patches: DataFrame) -> DataFrame:
    """Select the key, timestamp, id and amount of patches with a non-null key, without deduplicating."""
    amount = F.col("budget_amount").cast(TOTAL).alias("budget_amount")
    return require_present(patches, AREA_MONTH).select(
        *AREA_MONTH, *PATCH_ORDER, amount
    )


def budget_version() -> Column:
    """Return a version struct that sorts the approved amount first, then patches in entry order."""
    return F.struct(*PATCH_ORDER, "budget_amount")


def revision_history(budget: DataFrame, patches: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each monthly budget. The approved amount is version 0."""
    revisions = running_sum(
        patch_amounts(patches).distinct(),
        AREA_MONTH,
        PATCH_ORDER,
        F.lit(1),
        "version_no",
    )
    versions = union_by_name(
        approved_amounts(budget).withColumn("version_no", F.lit(0)), revisions
    )
    # Join on the version number instead of using a window to avoid skew on heavily revised months.
    next_versions = revisions.select(
        *AREA_MONTH,
        (F.col("version_no") - 1).alias("version_no"),
        F.col("entered_at").alias("valid_to"),
    )
    return versions.join(next_versions, [*AREA_MONTH, "version_no"], "left").select(
        *AREA_MONTH,
        F.col("version_no").cast("int").alias("version_no"),
        "patch_id",
        "budget_amount",
        F.col("entered_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def budget_as_of_delivery(
    feed: DataFrame, budget: DataFrame, patches: DataFrame
) -> DataFrame:
    """As-of join each delivery to the budget in effect for its area and month at ``sent_at``.

    Deliveries and budget versions are unioned into one timeline per area-month and the latest version
    is forward-filled, which avoids joining each delivery to every patch for its month.
    """
    deliveries = feed.select("delivery_id", "area_id", "sent_at", "date_raw").distinct()
    deliveries = with_period(
        parse_dates(deliveries), date_col="expense_date", grain="month"
    )
    versions = union_by_name(
        approved_amounts(budget), patch_amounts(patches).distinct()
    )
    timeline = union_by_name(
        versions.select(
            *AREA_MONTH,
            F.col("entered_at").alias("at"),
            budget_version().alias("version"),
        ),
        deliveries.select(*AREA_MONTH, F.col("sent_at").alias("at"), "delivery_id"),
    )
    # Nulls sort first, so the approved amount comes first and patches precede deliveries with the same timestamp.
    order_by = ["at", "delivery_id", "version.patch_id"]
    return (
        running_max(timeline, AREA_MONTH, order_by, F.col("version"), "in_force")
        .filter(F.isnotnull("delivery_id"))
        .select(
            "delivery_id",
            "area_id",
            F.col("at").alias("sent_at"),
            "month_num",
            "in_force.patch_id",
            F.col("in_force.budget_amount").alias("budget_in_force"),
        )
    )


def _deduplicate_patches(
    patches: DataFrame, agg_func: Callable[[Column, Column], Column]
) -> DataFrame:
    selected_patch = agg_func(F.struct(*patches.columns), F.struct(*PATCH_ORDER))
    return (
        require_present(patches, AREA_MONTH)
        .groupBy(AREA_MONTH)
        .agg(selected_patch.alias("patch"))
        .select("patch.*")
    )
