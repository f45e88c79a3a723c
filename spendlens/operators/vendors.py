"""Cluster vendor names by fuzzy matching so that typos do not split a vendor's totals."""

from string import ascii_lowercase, digits

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.labels import normalize_ascii_name
from spendlens.operators.periods import require_present
from spendlens.plans.components import connected_components
from spendlens.plans.lookups import join_lookup
from spendlens.plans.shapes import shuffle_partitions
from spendlens.sources.scratch import materialize

# Shorter names that differ by one character are too often different vendors.
MIN_FUZZY_LENGTH = 8

# The wildcard never appears in a normalized name. It matches any one of the replacements below.
_WILDCARD = "?"
_CHARACTERS = ascii_lowercase + digits
_WILDCARD_REPLACEMENTS = ["", *_CHARACTERS]


def vendor_name_clusters(expenses: DataFrame) -> DataFrame:
    """Return each vendor spelling with its cluster's size and canonical (most frequent) spelling.

    Spellings match if their normalized names are equal, or are both long enough and one edit apart.
    """
    spellings = materialize(
        require_present(expenses, ["vendor"])
        .groupBy("vendor")
        .agg(F.count("*").alias("row_count"))
        .withColumn("plain", normalize_ascii_name(F.col("vendor")))
    )
    fuzzy_candidates = spellings.select("plain").filter(
        F.length("plain") >= MIN_FUZZY_LENGTH
    )
    components = connected_components(
        one_edit_links(fuzzy_candidates)
    ).withColumnRenamed("node", "plain")

    singleton_id = F.concat(F.lit(_WILDCARD), "vendor")
    cluster_id = F.coalesce("component", F.nullif("plain", F.lit("")), singleton_id)
    members = join_lookup(spellings, components, ["plain"]).select(
        "vendor", "row_count", cluster_id.alias("cluster")
    )
    clusters = members.groupBy("cluster").agg(
        F.min_by("vendor", F.struct(-F.col("row_count"), "vendor")).alias(
            "canonical_vendor"
        ),
        F.count("*").alias("spellings"),
    )
    return join_lookup(members, clusters, ["cluster"]).drop("cluster")


def one_edit_links(normalized_names: DataFrame) -> DataFrame:
    """Build ``(node, other)`` edges connecting all ``plain`` names at edit distance 1, without pairwise comparison.

    Each name generates patterns by replacing one character with a wildcard or by inserting a
    wildcard. Two distinct names share a pattern if and only if they are one edit apart.
    A pattern matches at most 37 names, one per replacement, so a single bitmask records which occur.
    """
    name = F.col("plain")
    position = F.col("position")
    width = F.col("width")
    # The input is small but each name explodes into many patterns, so Spark must not coalesce its partitions.
    num_partitions = shuffle_partitions(normalized_names)
    replacement_index = F.when(width == 0, 0).otherwise(
        F.instr(F.lit(_CHARACTERS), name.substr(position, width))
    )
    shared_patterns = (
        normalized_names.repartition(num_partitions, name)
        .distinct()
        .withColumn("width", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn(
            "position", F.explode(F.sequence(F.lit(1), F.length(name) + 1 - width))
        )
        .withColumn("filler_number", replacement_index)
        .groupBy(F.overlay(name, F.lit(_WILDCARD), position, width).alias("pattern"))
        .agg(F.bit_or(F.expr("shiftleft(1L, filler_number)")).alias("mask"))
        .filter(F.bit_count("mask") > 1)
    )
    replacements = F.filter(
        F.lit(_WILDCARD_REPLACEMENTS), lambda _, index: F.bit_get("mask", index) == 1
    )
    matching_names = F.transform(
        replacements,
        lambda replacement: F.replace("pattern", F.lit(_WILDCARD), replacement),
    )
    return (
        shared_patterns.select(matching_names.alias("forms"))
        .select(F.explode("forms").alias("node"), F.col("forms")[0].alias("other"))
        .filter(F.col("node") != F.col("other"))
    )
