"""Detect outlier amounts per expense type using the interquartile range (IQR)."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.periods import require_present
from spendlens.plans.lookups import join_lookup
from spendlens.plans.quantiles import exact_quantiles

_QUARTILES = {"first_quartile": Decimal("0.25"), "third_quartile": Decimal("0.75")}
_FENCE_TYPE = "decimal(20,4)"


def amount_outliers(expenses: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return rows more than ``iqr_multiplier`` IQRs below the exact Q1 or above the exact Q3 of their expense type."""
    group_cols = ["expense_type"]
    amounts = require_present(expenses, ["amount"]).select(
        "expense_id", *group_cols, "amount"
    )
    q1, q3 = map(F.col, _QUARTILES)
    margin = (q3 - q1) * iqr_multiplier
    fences = exact_quantiles(amounts, group_cols, "amount", _QUARTILES).select(
        *group_cols,
        (q1 - margin).cast(_FENCE_TYPE).alias("lower_fence"),
        (q3 + margin).cast(_FENCE_TYPE).alias("upper_fence")
    )
    with_fences = join_lookup(amounts, fences, group_cols, "inner")
    return with_fences.filter(
        ~F.col("amount").between(F.col("lower_fence"), F.col("upper_fence"))
    )
