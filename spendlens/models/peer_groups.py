"""Group areas that spend on similar things, by k-means over each area's mix of expense types.

MLlib finds the groups on sparse vectors with an axis for every type, and the tightest of several
starts is kept. Every area is then measured against every group's exact mean, by joins, and areas
move to a nearer group until next to none would.
"""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from spendlens.operators.integrity import catalog_ids
from spendlens.plans.concurrency import run_concurrently
from spendlens.plans.lookups import join_lookup
from spendlens.plans.ordering import number_rows
from spendlens.sources.scratch import Measured, materialize, materialize_with_stats

NUM_PEER_GROUPS = 6
NUM_STARTS = 8

# The groups are settled once no more than this share of the areas is nearer to another group's mean.
_CONVERGENCE_TOLERANCE = 0.005
_ROUNDING_TOLERANCE = 1e-7

_MAX_ITERATIONS = 300
_MEMBER_COLUMNS = ["area_id", "row_count", "mix_hash", "peer_group"]


def area_peer_groups(
    expenses: DataFrame, areas: DataFrame, k: int = NUM_PEER_GROUPS
) -> tuple[DataFrame, DataFrame]:
    """Each spending catalog area with its group and its distance to the group's mean mix, and those mixes.

    All ``k`` groups are used if there are that many different mixes.
    """
    counts = materialize(
        expenses.groupBy("area_id", "expense_type")
        .count()
        .join(catalog_ids(areas), "area_id", "left_semi")
    )
    mixes = materialize(_build_feature_vectors(counts))
    k = min(k, mixes.select("mix_hash").distinct().count())
    members = materialize_with_stats(_first_groups(mixes, k).select(_MEMBER_COLUMNS))
    while True:
        shares = join_lookup(counts, members, ["area_id"]).withColumn(
            "share", F.col("count") / F.col("row_count")
        )
        mean_mixes = materialize(_compute_centroids(shares, members))
        placed = materialize_with_stats(_with_distances(shares, mean_mixes))
        group = F.col("peer_group")
        nearest = F.col("nearest_group")
        movers, used, worst_fit = placed.frame.agg(
            F.count_if(nearest != group),
            F.collect_set(group),
            F.max_by("mix_hash", "distance"),
        ).first()
        if unused := set(range(k)) - set(used):
            next_group = F.when(F.col("mix_hash") == worst_fit, min(unused)).otherwise(
                group
            )
        elif movers > _CONVERGENCE_TOLERANCE * placed.row_count:
            next_group = nearest
        else:
            return placed.frame.drop("mix_hash", "nearest_group"), mean_mixes
        members = placed.narrowed(
            lambda rows: rows.withColumn("peer_group", next_group).select(
                _MEMBER_COLUMNS
            )
        )


def _build_feature_vectors(counts: DataFrame) -> DataFrame:
    """Per area: its ``row_count``, the share of each type in those rows as ``features``, and their ``mix_hash``."""
    axes = materialize_with_stats(
        number_rows(
            counts.select("expense_type").distinct(), ["expense_type"], "axis", first=0
        )
    )
    shares = F.transform("used.count", lambda rows: rows / F.col("row_count"))
    # SQL has no constructor for a sparse vector, but can read one from the JSON of its fields.
    fields = {
        "type": F.lit(0),
        "size": F.lit(axes.row_count),
        "indices": F.col("used.axis"),
        "values": shares,
    }
    as_json = F.to_json(
        F.array(F.struct(*[value.alias(name) for name, value in fields.items()]))
    )
    vector = F.from_json(as_json, ArrayType(VectorUDT()))[0]
    return (
        join_lookup(counts, axes, ["expense_type"])
        .groupBy("area_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.sort_array(F.collect_list(F.struct("axis", "count"))).alias("used"),
        )
        .select(
            "area_id",
            "row_count",
            vector.alias("features"),
            F.xxhash64(as_json).alias("mix_hash"),
        )
    )


def _first_groups(mixes: DataFrame, k: int) -> DataFrame:
    """Run k-means to convergence from several starts side by side, and keep the least squared distances."""
    if k < 2:
        return mixes.withColumn("peer_group", F.lit(0))
    # MLlib fails unless it finds k different starting centers. Each of its starting steps adds at least one.
    starts = [
        KMeans(
            k=k,
            initSteps=k,
            maxIter=_MAX_ITERATIONS,
            seed=n,
            predictionCol="peer_group",
        )
        for n in range(NUM_STARTS)
    ]
    models = run_concurrently(
        mixes.sparkSession, *[partial(start.fit, mixes) for start in starts]
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(mixes)


def _compute_centroids(shares: DataFrame, members: Measured) -> DataFrame:
    """Per group and type: the group's ``area_count`` and the type's ``mean_share``, each area counting alike."""
    one_row_per_group = members.frame.groupBy("peer_group").agg(
        F.count("*").alias("area_count")
    )
    return (
        shares.groupBy("peer_group", "expense_type")
        .agg(F.sum("share").alias("share"))
        .join(F.broadcast(one_row_per_group), "peer_group")
        .select(
            "peer_group",
            "area_count",
            "expense_type",
            (F.col("share") / F.col("area_count")).alias("mean_share"),
        )
    )


def _with_distances(shares: DataFrame, mean_mixes: DataFrame) -> DataFrame:
    """Per area: the ``distance`` to its own group's mean mix, and the ``nearest_group``."""
    extents = mean_mixes.groupBy("peer_group").agg(
        F.count("*").alias("types"), F.sum(F.col("mean_share") ** 2).alias("squares")
    )
    by_group = F.map_from_entries(F.collect_list(F.struct("peer_group", "mean_share")))
    type_means = mean_mixes.groupBy("expense_type").agg(by_group.alias("mean_shares"))

    to_each_group = [
        part
        for group in extents.collect()
        for part in (F.lit(group.peer_group), _distance_to(group))
    ]
    distances = F.col("distances")
    own = distances[F.col("peer_group")]
    least = F.array_min(F.map_values(distances))
    nearest = F.array_min(
        F.map_keys(F.map_filter(distances, lambda _, distance: distance == least))
    )
    return (
        join_lookup(shares, type_means, ["expense_type"])
        .groupBy(_MEMBER_COLUMNS)
        .agg(F.create_map(*to_each_group).cast("map<int,double>").alias("distances"))
        .select(
            *_MEMBER_COLUMNS,
            own.alias("distance"),
            F.when(own - least > _ROUNDING_TOLERANCE, nearest)
            .otherwise(F.col("peer_group"))
            .alias("nearest_group"),
        )
    )


def _distance_to(group: Row) -> Column:
    """Euclidean distance over all types. One that the group uses but the area does not adds its squared mean share."""
    mean_share = F.col("mean_shares")[group.peer_group]
    used = F.sum((F.col("share") - F.coalesce(mean_share, F.lit(0.0))) ** 2)
    unused = group.squares - F.coalesce(F.sum(mean_share**2), F.lit(0.0))
    return F.sqrt(
        used
        + F.when(
            F.count(mean_share) < group.types, F.greatest(unused, F.lit(0.0))
        ).otherwise(0.0)
    )
