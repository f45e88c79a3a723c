"""Key uniqueness and referential integrity checks, since neither the source nor Parquet enforces constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import sum_counts, sum_or_zero
from spendlens.operators.periods import require_present
from spendlens.plans.lookups import join_lookup
from spendlens.plans.shapes import union_with_labels


def catalog_ids(areas: DataFrame) -> DataFrame:
    """Return one row per non-null ``area_id`` with its ``catalog_rows`` count, so joins to it cannot fan out."""
    return (
        require_present(areas, ["area_id"])
        .groupBy("area_id")
        .agg(F.count("*").alias("catalog_rows"))
    )


def key_uniqueness(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Summarize key uniqueness in one row: total rows, null-key rows, distinct keys and duplicate keys."""
    row_count = F.col("rows")
    has_null_key = F.array_contains(F.array(*[F.isnull(name) for name in key]), True)
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("rows"))
        .agg(
            sum_counts(row_count).alias("total_rows"),
            sum_counts(F.when(has_null_key, row_count)).alias("null_key_rows"),
            F.count_if(~has_null_key).alias("distinct_keys"),
            F.count_if(~has_null_key & (row_count > 1)).alias("repeated_keys"),
        )
        .withColumn("is_unique", F.col("distinct_keys") == F.col("total_rows"))
    )


def orphan_keys(
    child: DataFrame, parent: DataFrame, key: Sequence[str] = ("area_id",)
) -> DataFrame:
    """Return non-null keys in ``child`` that are missing from ``parent``, with their row counts."""
    child_keys = (
        require_present(child, key).groupBy(*key).agg(F.count("*").alias("row_count"))
    )
    return child_keys.join(parent.select(*key).distinct(), list(key), "left_anti")


def areas_without_spend(areas: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return catalog rows not referenced by any expense, including expenses that failed to parse."""
    referenced_ids = require_present(expenses, ["area_id"]).select("area_id").distinct()
    return join_lookup(
        areas.select("area_id", "area_name"), referenced_ids, ["area_id"], "left_anti"
    )


def catalog_name_mismatches(
    expenses: DataFrame, budget: DataFrame, areas: DataFrame
) -> DataFrame:
    """Find denormalized area names that disagree with the catalog, flagging those that belong to another area."""
    name_key = ["area_id", "stated_name"]
    catalog = areas.select("area_id", "area_name").toDF(*name_key).distinct()
    names_by_table = {
        "expenses_raw": expenses.select("area_id", "area_label").toDF(*name_key),
        "budget": budget.select("area_id", "area_name").toDF(*name_key),
    }
    mismatches = (
        require_present(union_with_labels(names_by_table, "table_name"), name_key)
        .groupBy("table_name", *name_key)
        .agg(F.count("*").alias("row_count"))
        .join(catalog, name_key, "left_anti")
        .join(catalog_ids(areas), "area_id", "left_semi")
    )
    # Names matching their own area are already excluded, so any catalog match must be a different area.
    catalog_names = catalog.select(
        "stated_name", F.lit(True).alias("in_use")
    ).distinct()
    return mismatches.join(catalog_names, "stated_name", "left").select(
        "table_name",
        *name_key,
        "row_count",
        F.isnotnull("in_use").alias("names_other_area"),
    )


def suggest_area_ids(expenses: DataFrame, areas: DataFrame) -> DataFrame:
    """Aggregate spending with a null or unknown area id by id and label, and suggest a matching catalog area.

    ``basis`` is ``id`` if the id matches after trimming and uppercasing, ``name`` if only the
    label does, and ``none`` otherwise. Ids or names that match multiple areas are ignored.
    """
    unmatched = (
        expenses.groupBy("area_id", "area_label")
        .agg(
            F.count("*").alias("row_count"), sum_or_zero("amount").alias("total_amount")
        )
        .join(catalog_ids(areas), "area_id", "left_anti")
    )
    return (
        unmatched.join(
            _build_unambiguous_lookup(areas, "area_id", "by_id"),
            _normalize_text("area_id") == F.col("by_id_key"),
            "left",
        )
        .join(
            _build_unambiguous_lookup(areas, "area_name", "by_name"),
            _normalize_text("area_label") == F.col("by_name_key"),
            "left",
        )
        .select(
            *unmatched.columns,
            F.coalesce("by_id", "by_name").alias("suggested_area_id"),
            F.when(F.isnotnull("by_id"), "id")
            .when(F.isnotnull("by_name"), "name")
            .otherwise("none")
            .alias("basis"),
        )
    )


def _normalize_text(col: str) -> Column:
    return F.upper(F.trim(col))


def _build_unambiguous_lookup(areas: DataFrame, col: str, dst: str) -> DataFrame:
    """Map normalized ``col`` values (``<dst>_key``) to area ids (``dst``), excluding values shared by multiple areas."""
    return (
        areas.groupBy(_normalize_text(col).alias(f"{dst}_key"))
        .agg(F.min("area_id").alias(dst), F.max("area_id").alias("last_area"))
        .filter(F.col(dst) == F.col("last_area"))
        .drop("last_area")
    )
