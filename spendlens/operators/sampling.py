"""Deterministic audit sampling with probability proportional to expense amount."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_COLUMNS = ("expense_id", "area_id", "vendor", "amount")

_COPIES_PER_TASK = 100_000


def audit_sample(expenses: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Sample positive expenses independently, weighted so that the mean amount has probability ``1 / one_in``.

    Selection uses a hash of the seed, the row's values and its index among identical rows. A seed therefore
    yields the same sample regardless of row order or partitioning, and duplicates are sampled independently.
    """
    population = expenses.filter(F.col("amount") > 0).select(*SAMPLE_COLUMNS)
    amount_sum, population_size = population.agg(F.sum("amount"), F.count("*")).first()
    certainty_threshold = (
        float(one_in * amount_sum / population_size) if population_size else None
    )
    probability = F.least(
        F.col("amount").cast("double") / F.lit(certainty_threshold), F.lit(1.0)
    )

    def is_sampled(duplicate_index: Column) -> Column:
        row_hash = F.xxhash64(
            F.lit(seed), *SAMPLE_COLUMNS, duplicate_index.cast("long")
        )
        return F.shiftrightunsigned(row_hash, 11) / 2**53 < F.col(
            "inclusion_probability"
        )

    batch_start = F.col("first_copy")
    row_count = F.col("count")
    return (
        population.groupBy(*SAMPLE_COLUMNS)
        .count()
        .withColumn("inclusion_probability", probability)
        # Sample unique rows before repartitioning; distribute duplicates across tasks in batches.
        .filter((row_count > 1) | is_sampled(F.lit(1)))
        .withColumn(
            "first_copy",
            F.explode(F.sequence(F.lit(1), row_count, F.lit(_COPIES_PER_TASK))),
        )
        .repartition(*SAMPLE_COLUMNS, batch_start)
        .withColumn(
            "copy",
            F.explode(
                F.sequence(
                    batch_start, F.least(batch_start + _COPIES_PER_TASK - 1, row_count)
                )
            ),
        )
        .filter(is_sampled(F.col("copy")))
        .select(*SAMPLE_COLUMNS, "inclusion_probability")
    )
