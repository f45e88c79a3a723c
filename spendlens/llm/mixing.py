"""Sample a corpus to target weights over a tree such as domain, language, source. Uses only Spark built-ins.

Token counts are aggregated bottom-up and the token budget is allocated top-down. A node whose share
exceeds its capacity is capped, and the shortfall is redistributed among its siblings by weight. Only
what they cannot absorb goes to the siblings of its ancestors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.rows import AliasedFrame, columns_by_name, text_or_empty
from spendlens.plans.lookups import join_lookup, join_null_safe
from spendlens.plans.shapes import nested_literal
from spendlens.sources.scratch import Measured, materialize, materialize_with_stats

# A partial epoch's last document is found by radix search on its 64-bit sampling hash, high bits first. Each
# window then holds 256 subtotals per leaf (one document in 2**24 in the final pass) instead of the whole leaf.
_NARROWING_SHIFTS = (56, 48, 40, 0)


@dataclass(frozen=True)
class Level:
    """One level of the tree: the column or expression that names its nodes, and their weights among siblings.

    ``weights`` is keyed by node name or by path, such as ``"web/en"``; paths take precedence. Unlisted
    and null-named nodes use ``default``. Each weight is multiplied by the node's token count raised
    to ``size_exponent``: 1 samples in proportion to size, and lower values upweight small nodes.
    """

    key: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0
    size_exponent: float = 0.0

    def __post_init__(self):
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError("weights cannot be negative")


@dataclass(frozen=True)
class Mixture:
    """Mixture configuration: named ``levels`` in top-down order and a token budget.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` of all tokens. No leaf is read
    more than ``max_epochs`` times, so any budget beyond that is left unused.
    """

    levels: Mapping[str, Level]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if (
            not self.levels
            or min(self.total_tokens or 0, self.corpus_share, self.max_epochs) < 0
        ):
            raise ValueError(
                "a mixture needs a level, and neither its budget nor its epochs can be negative"
            )

    @property
    def path(self) -> list[str]:
        """Names of the internal columns that identify a leaf."""
        return [f"level_{depth}" for depth in range(len(self.levels))]


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace. This is the default token count."""
    return F.regexp_count(text, F.lit(r"\S+"))


def sample_mixture(
    docs: DataFrame,
    mixture: Mixture,
    tokens: Column | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row once per ``epoch`` it is sampled in, with ``n_tokens`` and that epoch's sampling hash ``draw``.

    Each leaf is read one epoch at a time, in seeded hash order, until its budget is reached.
    ``tokens_used`` is less than ``n_tokens`` only when the cutoff falls inside a document, so it sums
    to the budget; texts are never truncated. ``tokens`` defaults to ``word_count``. Increasing a
    leaf's budget only adds rows, and the result does not depend on partitioning.

    Rows without tokens (null or empty texts) are never sampled. Null keys form regular nodes. Rows
    with the same id and text all count and are sampled together; at the cutoff, they split the
    remaining budget, rounded down. Other columns pass through unless their names collide with an
    output column.
    """
    rows = _prepare_mixture_rows(docs, mixture, tokens, id_col, text_col)
    return rows.restore(
        _select_documents(rows.frame, mixture),
        columns_by_name("epoch", "draw", "n_tokens", "tokens_used"),
    )


def sample_mixture_rows(
    docs: DataFrame,
    mixture: Mixture,
    tokens: Column | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the same rows as ``sample_mixture``, including repeats, without adding columns."""
    rows = _prepare_mixture_rows(docs, mixture, tokens, id_col, text_col)
    return rows.restore(_select_documents(rows.frame, mixture))


def compute_leaf_budgets(
    docs: DataFrame,
    mixture: Mixture,
    tokens: Column | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each leaf's level keys, available tokens (``supply``) and the ``budget`` ``sample_mixture`` would use."""
    doc_sizes = _prepare_mixture_rows(docs, mixture, tokens, id_col, text_col).frame
    leaves = _allocate_leaf_budgets(doc_sizes, mixture)
    return leaves.select(*mixture.path, "supply", "budget").toDF(
        *mixture.levels, "supply", "budget"
    )


def _prepare_mixture_rows(
    docs: DataFrame, mixture: Mixture, tokens: Column | None, id_col: str, text_col: str
) -> AliasedFrame:
    text = text_or_empty(text_col)
    keys = [
        F.col(level.key) if isinstance(level.key, str) else level.key
        for level in mixture.levels.values()
    ]
    return AliasedFrame(
        docs,
        identity=F.xxhash64(id_col, text),
        n_tokens=F.greatest(
            (word_count(text) if tokens is None else tokens).cast("long"), F.lit(0)
        ),
        **{name: key.cast("string") for name, key in zip(mixture.path, keys)},
    )


def _select_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Select documents using cutoffs computed from their sizes, so texts are only filtered and never sorted."""
    doc_sizes = materialize(docs.select(*mixture.path, "identity", "n_tokens")).filter(
        F.col("n_tokens") > 0
    )
    cutoffs = _compute_epoch_cutoffs(
        doc_sizes, _allocate_leaf_budgets(doc_sizes, mixture), mixture
    )

    in_partial_epoch = F.coalesce(
        _sampling_hash(F.col("full_epochs"), mixture) <= F.col("last_draw"),
        F.lit(False),
    )
    num_epochs = F.col("full_epochs") + in_partial_epoch.cast("int")
    is_at_cutoff = (F.col("epoch") == F.col("full_epochs")) & (
        F.col("draw") == F.col("last_draw")
    )
    return (
        join_lookup(docs, cutoffs, mixture.path, "inner")
        .filter(num_epochs > 0)
        .withColumn(
            "epoch",
            F.explode(
                F.when(F.col("n_tokens") > 0, F.sequence(F.lit(0), num_epochs - 1))
            ),
        )
        .withColumn("draw", _sampling_hash(F.col("epoch"), mixture))
        .withColumn(
            "tokens_used",
            F.when(is_at_cutoff, F.col("last_tokens")).otherwise(F.col("n_tokens")),
        )
    )


def _sampling_hash(epoch: Column, mixture: Mixture) -> Column:
    return F.xxhash64(F.lit(mixture.seed), epoch.cast("int"), "identity")


def _allocate_leaf_budgets(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per leaf with ``supply`` and ``budget``. Allocation runs on nodes, not documents."""
    path = ["root", *mixture.path]
    leaves = materialize(
        doc_sizes.groupBy(F.lit(0).alias("root"), *mixture.path).agg(
            F.sum("n_tokens").alias("supply")
        )
    )
    nodes = leaves.filter(F.col("supply") > 0).withColumn(
        "capacity", F.floor(F.col("supply") * mixture.max_epochs)
    )

    nodes_by_level = []
    for depth, level in reversed(list(enumerate(mixture.levels.values(), start=1))):
        nodes = nodes.withColumn("weight", _node_weight(level, path[1 : depth + 1]))
        nodes = nodes.withColumn(
            "capacity", F.when(F.col("weight") > 0, F.col("capacity")).otherwise(0)
        )
        nodes_by_level.insert(0, nodes)
        nodes = nodes.groupBy(path[:depth]).agg(
            *[F.sum(name).alias(name) for name in ("supply", "capacity")]
        )

    default_budget = F.floor(F.col("supply") * mixture.corpus_share)
    nodes = nodes.withColumn(
        "budget", F.coalesce(F.lit(mixture.total_tokens).cast("long"), default_budget)
    )
    for depth, children in enumerate(nodes_by_level, start=1):
        parents = nodes.select(*path[:depth], F.col("budget").alias("parent_budget"))
        nodes = _split_parent_budget(
            join_null_safe(children, parents, path[:depth]), path[:depth], path[depth]
        )
    return nodes.drop("root")


def _node_weight(level: Level, path: Sequence[str]) -> Column:
    weight_map = nested_literal(dict(level.weights), "map<string, double>")
    node_path = F.array_join(F.array(*path), "/", null_replacement="")
    by_path, by_name = (
        F.try_element_at(weight_map, key) for key in (node_path, F.col(path[-1]))
    )
    return F.coalesce(by_path, by_name, F.lit(float(level.default))) * F.pow(
        "supply", F.lit(level.size_exponent)
    )


def _split_parent_budget(
    children: DataFrame, parent_cols: Sequence[str], child_col: str
) -> DataFrame:
    """Split ``parent_budget`` among siblings by weight, in whole tokens, capping each at its capacity."""
    capacity = F.col("capacity")
    weight = F.col("weight")
    sibling_window = Window.partitionBy(*parent_cols)
    ordered_window = sibling_window.orderBy(F.try_divide(capacity, weight), child_col)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))

    # In ascending order of capacity per weight, a node is exhausted if its share of what remains reaches its capacity.
    remaining_weight = F.greatest(
        F.sum(weight).over(sibling_window) - sum_preceding(weight), weight
    )
    is_exhausted = (
        capacity * remaining_weight
        <= (F.col("parent_budget") - sum_preceding(capacity)) * weight
    )
    exhausted = F.col("exhausted")
    remaining_budget = F.col("parent_budget") - F.sum(
        F.when(exhausted, capacity).otherwise(0)
    ).over(sibling_window)
    active_weight = F.when(exhausted, 0.0).otherwise(weight)
    # Round the running total rather than each share, so no tokens are lost to rounding.
    cumulative_weight = sum_preceding(active_weight) + active_weight
    allocated = F.round(
        F.col("rest") * F.try_divide("so_far", F.max("so_far").over(sibling_window))
    ).cast("long")
    share = F.col("handed_out") - F.lag("handed_out", 1, 0).over(ordered_window)
    return (
        children.withColumn("exhausted", is_exhausted)
        .withColumns({"rest": remaining_budget, "so_far": cumulative_weight})
        .withColumn("handed_out", allocated)
        .withColumn(
            "budget", F.when(exhausted, capacity).otherwise(F.least(share, capacity))
        )
        .select(*parent_cols, child_col, "supply", "budget")
    )


def _compute_epoch_cutoffs(
    doc_sizes: DataFrame, leaves: DataFrame, mixture: Mixture
) -> Measured:
    """Compute each leaf's ``full_epochs``, plus ``last_draw`` and ``last_tokens`` for its partial epoch, if any."""
    path = mixture.path
    full_epochs = F.expr("budget div supply").cast("int").alias("full_epochs")
    plan = materialize_with_stats(
        leaves.select(
            *path, full_epochs, (F.col("budget") % F.col("supply")).alias("wanted")
        )
    )

    search = plan.narrowed(lambda df: df.filter(F.col("wanted") > 0))
    sampling_hash = _sampling_hash(F.col("full_epochs"), mixture)
    in_range = F.lit(True)
    cumulative_window = Window.partitionBy(*path).orderBy("range")
    for shift in _NARROWING_SHIFTS:
        search = materialize_with_stats(
            join_lookup(doc_sizes, search, path, "inner")
            .filter(in_range)
            .groupBy(
                *path,
                "full_epochs",
                "wanted",
                F.shiftright(sampling_hash, shift).alias("range"),
            )
            .agg(F.sum("n_tokens").alias("held"), F.count("*").alias("holders"))
            .withColumn(
                "wanted",
                F.col("wanted") - F.sum("held").over(cumulative_window) + F.col("held"),
            )
            .filter(F.col("wanted").between(1, F.col("held")))
        )
        in_range = F.shiftright(sampling_hash, shift) == F.col("range")
    cutoffs = search.frame.select(
        *path,
        F.col("range").alias("last_draw"),
        F.expr("wanted div holders AS last_tokens"),
    )
    return materialize_with_stats(
        join_null_safe(plan.frame.drop("wanted"), cutoffs, path, "left")
    )
