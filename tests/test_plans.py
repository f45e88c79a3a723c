"""Tests for the skew-safe primitives: results against brute-force references, and physical plan structure."""

import random
import re
import statistics
from collections import defaultdict
from decimal import Decimal
from itertools import accumulate, pairwise
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.models import unusual
from spendlens.models.expense_types import classify_expenses
from spendlens.operators.duplicates import content_counts, duplicate_rows
from spendlens.operators.integrity import areas_without_spend
from spendlens.operators.profiling import id_summary, numeric_summary
from spendlens.operators.variance import (
    monthly_variance,
    quarterly_variance,
    spend_by_type,
)
from spendlens.plans import components, lookups, shapes
from spendlens.plans.components import connected_components
from spendlens.plans.concurrency import run_concurrently
from spendlens.plans.lookups import BROADCAST_LIMIT_SETTING, join_lookup, join_lookups
from spendlens.plans.ordering import (
    number_rows_by_key,
    number_rows,
    running_max,
    running_sum,
)
from spendlens.plans.quantiles import exact_quantiles
from spendlens.queries import budgets, variance
from spendlens.queries.data import QueryInputs
from spendlens.schemas import EXPENSES_RAW
from spendlens.sources.csv_files import validate_lines
from spendlens.sources.scratch import materialize_with_stats
from spendlens.sources.staging import find_uploads
from tests.support import to_multiset, reference_connected_components, frame

pytestmark = pytest.mark.usefixtures("many_partitions")

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_LIMIT = 8000


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_max_partition_share(df, partition_expr) -> float:
    sizes = [row["count"] for row in df.groupBy(partition_expr).count().collect()]
    return max(sizes) / sum(sizes)


def count_shuffled_rows(df, column: str) -> int:
    """Execute ``df`` and count the records written by shuffles whose schema includes ``column``."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        child_total = sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice([0, 0, None, rng.randrange(50)]), rng.randrange(20))
        for _ in range(3000)
    ]
    df = frame(spark, "key int, payload int", rows)
    order = [F.desc_nulls_last("key")]
    numbered = sorted(to_multiset(number_rows(df, order, "n", first=10)).elements())
    assert [n for n, _, _ in numbered] == list(range(10, 3010))
    expected_keys = sorted(
        (key for key, _ in rows), key=lambda key: 1 if key is None else -key
    )
    assert [key for _, key, _ in numbered] == expected_keys
    assert to_multiset(row[1:] for row in numbered) == to_multiset(rows)
    assert to_multiset(
        number_rows(df.repartition(5), order, "n", first=10)
    ) == to_multiset(numbered)


@pytest.mark.parametrize(
    "frequent", [[], [500], [None, -7, 400, 2**63 - 1]], ids=["none", "one", "several"]
)
def test_number_rows_by_key_matches_number_rows_regardless_of_skew(spark, frequent):
    rng = random.Random(14)
    rows = [
        (rng.choice([*frequent, rng.randrange(1000)]), rng.randrange(3), n % 40)
        for n in range(3000)
    ]
    df = frame(
        spark,
        "key long, second int, payload int",
        [*rows, (None, 0, 0), (2**63 - 2, 0, 0)],
    )
    expected = number_rows(df, ["key", F.desc("second")], "n")
    assert to_multiset(
        number_rows_by_key(df, "key", [F.desc("second")], "n")
    ) == to_multiset(expected)


def test_numbering_by_uniform_key_shuffles_once_without_materializing(spark, capsys):
    numbered = number_rows_by_key(spark.range(16_000), "id", [], "n")
    assert len(re.findall(r"\(\d+\) Exchange", get_query_plan(numbered, capsys))) == 1
    assert numbered.inputFiles() == []
    assert get_max_partition_share(numbered, F.spark_partition_id()) < 0.2


def test_numbering_small_input_limits_partition_count(spark, configure):
    configure({"spark.sql.shuffle.partitions": "500"})
    numbered = number_rows_by_key(spark.range(5000), "id", [], "n")
    assert to_multiset(numbered) == to_multiset((key + 1, key) for key in range(5000))
    assert (
        len(to_multiset(numbered.select(F.spark_partition_id())))
        <= spark.sparkContext.defaultParallelism
    )


def test_numbering_large_input_scales_partitions_and_avoids_window(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(shapes, "ROWS_PER_SORT", 100_000, raising=False)
    numbered = number_rows_by_key(spark.range(2_000_000), "id", [], "n")
    assert get_max_partition_share(numbered, F.spark_partition_id()) < 0.075
    assert numbered.filter("n = id + 1").count() == 2_000_000
    assert "Window" not in get_query_plan(numbered, capsys)


def test_numbering_distributes_identical_rows_across_tasks(spark):
    duplicates = spark.range(0, 16_000, numPartitions=16).select(
        (F.col("id") * 0).alias("key")
    )
    assert (
        get_max_partition_share(
            number_rows(duplicates, ["key"], "n"), F.input_file_name()
        )
        < 0.25
    )


def test_running_aggregates_carry_across_partition_boundaries(spark):
    rng = random.Random(4)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "b"]
    rows = [
        (
            rng.choice(keys),
            position,
            rng.randint(-9, 9),
            position if position % 500 == 99 else None,
        )
        for position in range(2000)
    ]
    df = frame(spark, "key string, at int, value int, mark int", rows)
    expected_sums, expected_maxima = {}, {}
    for key in set(keys):
        _, positions, values, marks = zip(*[row for row in rows if row[0] == key])
        expected_sums.update(zip(positions, accumulate(values)))
        expected_maxima.update(
            zip(positions, accumulate(marks, lambda acc, mark: mark or acc))
        )
    assert (
        dict(
            running_sum(df, ["key"], ["at"], F.col("value"), "out")
            .select("at", "out")
            .collect()
        )
        == expected_sums
    )
    assert (
        dict(
            running_max(df, ["key"], ["at"], F.col("mark"), "out")
            .select("at", "out")
            .collect()
        )
        == expected_maxima
    )


def test_quantiles_are_exact(spark):
    rng = random.Random(5)
    groups = {
        "spread": [rng.randint(-(10**6), 10**6) for _ in range(2002)],
        None: [7] * 500 + [rng.randint(0, 99) for _ in range(501)],
        "one band": [10**12 + rng.randint(0, 9999) for _ in range(1002)],
        "around zero": [rng.randint(-2, 2) for _ in range(6)],
        "single": [3],
        "pair": [1, 2],
    }
    rows = [(key, Decimal(value)) for key, values in groups.items() for value in values]
    df = frame(
        spark,
        "key string, amount decimal(15,2)",
        [*rows, ("pair", None), ("no values", None)],
    )
    probabilities = {f"q{n}": Decimal(n) / 4 for n in range(5)}
    actual = exact_quantiles(df, ["key"], "amount", probabilities)
    assert to_multiset(actual) == to_multiset(
        (key, *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]))
        for key, values in groups.items()
    )


@pytest.mark.parametrize(
    "cents",
    [
        [5],
        [777] * 9,
        [-1, 0, 1, 2],
        [10**14 + step * 731 for step in range(50)],
        [-(10**12), 3, 10**12],
    ],
    ids=["single", "equal", "around zero", "huge and close", "far apart"],
)
def test_bucketed_numeric_summary_matches_exact_statistics(spark, cents):
    amounts = [Decimal(value) / 100 for value in cents]
    df = frame(
        spark, "amount decimal(15,2)", [(amount,) for amount in [*amounts, None]]
    )
    summary = numeric_summary(df).first()
    assert summary.stddev_amount == (
        float(round(statistics.stdev(amounts), 2)) if amounts[1:] else None
    )
    assert summary.median_amount == statistics.median(amounts)
    assert (summary.total_rows, summary.negative_count) == (
        len(cents) + 1,
        sum(value < 0 for value in cents),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_does_not_drop_or_duplicate_rows(spark, no_broadcasts, how):
    keys = [1] * 300 + [None] * 300 + [2] * 300 + list(range(10, 60))
    names = {1: "hot", None: "null", 10: "rare", 99: "unused"}
    df = frame(spark, "key int", [(key,) for key in keys]).repartition(8)
    expected = {
        "left": [(key, names.get(key)) for key in keys],
        "inner": [(key, names[key]) for key in keys if key in names],
        "left_semi": [(key,) for key in keys if key in names],
        "left_anti": [(key,) for key in keys if key not in names],
    }
    lookup = frame(spark, "key long, name string", names.items())
    assert to_multiset(join_lookup(df, lookup, ["key"], how)) == to_multiset(
        expected[how]
    )


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(spark, no_broadcasts):
    df = spark.range(0, 32_000, numPartitions=32).selectExpr(
        "if(id % 4 = 0, id, 0) AS key"
    )
    joined = join_lookup(
        df, spark.range(32_000).selectExpr("id AS key", "id AS value"), ["key"], "inner"
    )
    assert get_max_partition_share(joined, F.spark_partition_id()) < 0.35


def make_skewed_catalog(spark):
    """Build an area catalog where half the rows have area ID 0, each with a distinct name."""
    columns = (
        "string(id % 2 * id) AS area_id",
        "md5(string(id)) AS area_name",
        "'D' AS division",
    )
    return spark.range(8000, numPartitions=8).selectExpr(*columns)


def test_areas_without_spend_balances_partitions_for_skewed_catalog(
    spark, no_broadcasts
):
    no_spend_areas = areas_without_spend(
        make_skewed_catalog(spark), frame(spark, "area_id string", [("1",), (None,)])
    )
    assert no_spend_areas.count() == 7999
    assert get_max_partition_share(no_spend_areas, F.spark_partition_id()) < 0.4


@pytest.mark.parametrize(
    "report",
    [
        quarterly_variance,
        monthly_variance,
        lambda expenses, _, areas: spend_by_type(expenses, areas),
    ],
    ids=["quarterly", "monthly", "by type"],
)
def test_report_uses_aqe_skew_join_for_skewed_catalog(
    spark, no_broadcasts, configure, capsys, report
):
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure({f"spark.sql.adaptive.{setting}": "20k" for setting in size_settings})
    base_df = spark.range(100).selectExpr(
        "string(id) AS area_id",
        "int(id % 12) + 1 AS month_num",
        "decimal(id) AS amount",
    )
    expenses = base_df.selectExpr(
        "area_id",
        "amount",
        "make_date(2024, month_num, 1) expense_date",
        "'T' expense_type",
    )
    budget = base_df.selectExpr(
        "area_id",
        "month_num",
        "string(month_num) AS month_name",
        "amount AS budget_amount",
    )
    report_df = report(expenses, budget, make_skewed_catalog(spark))
    assert len(report_df.collect()) == 4050
    assert "skew=true" in get_query_plan(report_df, capsys)


def test_small_lookup_is_broadcast_without_shuffle(spark, capsys):
    plan = get_query_plan(
        join_lookup(
            spark.range(100), spark.range(5).selectExpr("id", "id AS value"), ["id"]
        ),
        capsys,
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_chained_lookups_join_once_each_and_broadcast_small_table(
    spark, configure, capsys
):
    configure(
        {BROADCAST_LIMIT_SETTING: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    df = spark.range(3000).selectExpr(
        "id % 3 AS tiny", "if(id % 3 = 0, 0, id) AS hot", "id AS even"
    )
    sizes = {"tiny": 3, "hot": 3000, "even": 3000}
    lookup_tables = [
        (
            materialize_with_stats(
                spark.range(n).selectExpr(f"id AS {key}", f"-id AS of_{key}")
            ),
            [key],
        )
        for key, n in sizes.items()
    ]
    with mock.patch.object(
        lookups, "materialize", wraps=lookups.materialize
    ) as materialize_spy:
        joined = join_lookups(df, lookup_tables)
    (key_counts,) = [call.args[0] for call in materialize_spy.call_args_list]
    assert "Join" not in get_query_plan(key_counts, capsys)
    assert (
        len(re.findall(r"\(\d+\) SortMergeJoin", get_query_plan(joined, capsys))) == 2
    )
    assert to_multiset(
        joined.selectExpr(*[f"-of_{key}" for key in sizes])
    ) == to_multiset(df)


def test_sparse_lookup_joins_match_regular_lookup_joins_at_any_size(spark, configure):
    configure(
        {BROADCAST_LIMIT_SETTING: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    key_exprs = (
        "id % 7 AS tiny",
        "int(if(id % 3 = 0, 0, id)) AS hot",
        "nullif(id % 2000, 5) AS even",
    )
    df = spark.range(3000).selectExpr(*key_exprs)
    ranges = {"even": (0, 2000, 5), "tiny": (0, 3, 1), "hot": (0, 3000, 11)}
    lookup_tables = [
        (
            materialize_with_stats(
                spark.range(*range_args).selectExpr(f"id AS {key}", f"-id AS of_{key}")
            ),
            [key],
        )
        for key, range_args in ranges.items()
    ]
    expected = join_lookups(df.union(df), lookup_tables)
    assert to_multiset(
        lookups.join_sparse_lookups(df.union(df), lookup_tables).select(
            expected.columns
        )
    ) == to_multiset(expected)


def test_normal_expenses_skip_shuffle_when_anomaly_scores_cannot_be_broadcast(
    spark, configure
):
    configure(
        {BROADCAST_LIMIT_SETTING: "5000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    rare_value_exprs = [
        f"string(if(id % 50 = {n}, id, -1)) AS {name}"
        for n, name in enumerate(["vendor", "approver"])
    ]
    constant_exprs = (
        "'A' AS area_id",
        "'T' AS expense_type",
        "date'2024-01-15' AS expense_date",
        "1.5 AS amount",
    )
    with mock.patch.object(
        unusual, "number_rows", wraps=number_rows
    ) as number_rows_spy:
        ranking = unusual.score_unusual_expenses(
            spark.range(20_000).selectExpr(
                "id AS expense_id", *rare_value_exprs, *constant_exprs
            )
        )
    assert (
        800 <= count_shuffled_rows(number_rows_spy.call_args.args[0], "vendor") < 4000
    )
    assert to_multiset(ranking.filter("score > 0").select("expense_id")) == to_multiset(
        (n,) for n in range(20_000) if n % 50 < 2
    )


def test_text_columns_are_shuffled_only_for_candidate_duplicates(spark):
    raw = spark.range(20_000).selectExpr(
        "'C' AS cost_center", "string(id % 19900) AS vendor"
    )
    duplicates = duplicate_rows(raw, raw.columns)
    assert 200 <= count_shuffled_rows(duplicates, "vendor") < 1000
    assert to_multiset(duplicates) == to_multiset(
        ("C", str(number), 2) for number in range(100)
    )


@pytest.mark.parametrize("limit", [0, 2**20], ids=["overfull filter", "roomy filter"])
def test_content_counts_handles_hash_collisions(spark, configure, limit):
    configure({BROADCAST_LIMIT_SETTING: str(limit)})
    # Spark's hash functions skip nulls, so rows that differ only in null position collide.
    rows = [("C", "x", None), ("C", None, "x"), *[("C", None, None)] * 3]
    rows += [("C", str(number % 900), "y") for number in range(1000)]
    raw = frame(spark, "cost_center string, vendor string, approver string", rows)
    assert to_multiset(content_counts(raw, raw.columns)) == to_multiset(
        (*row, count) for row, count in to_multiset(rows).items()
    )


def test_connected_components_handles_chains_hubs_and_cycles_across_batches(spark):
    rng = random.Random(6)
    edges = [
        *pairwise(range(300)),
        *[(1000, 1001 + leaf) for leaf in range(400)],
        *[(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)],
        (5000, 5000),
    ]
    members = defaultdict(list)
    for node, component in connected_components(
        frame(spark, "node long, other long", edges), 150
    ).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, reference_connected_components(edges))
    )


def test_hub_edge_contraction_is_distributed_across_tasks(spark):
    star_edges = spark.range(1, 8001).selectExpr("id AS node", "0L AS other")
    with mock.patch.object(
        components, "materialize", wraps=components.materialize
    ) as materialize_spy:
        assert (
            connected_components(star_edges)
            .groupBy("component")
            .count()
            .first()["count"]
            == 8001
        )
    (first_forest,) = materialize_spy.call_args_list[0].args
    assert get_max_partition_share(first_forest, F.spark_partition_id()) < 0.2


def test_bitmap_distinct_id_count_is_exact(spark):
    ids = [
        -(2**63),
        -65,
        -64,
        -1,
        0,
        63,
        63,
        64,
        2**63 - 1,
        None,
        *range(100, 300),
        150,
    ]
    summary = id_summary(frame(spark, "expense_uid long", [(uid,) for uid in ids]))
    assert summary.first() == (len(ids), len(set(ids)) - 1, -(2**63), 2**63 - 1)


def test_run_concurrently_raises_after_remaining_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_quarterly_report_prunes_columns_and_parses_dates_once(
    spark, data_root, capsys
):
    plan = get_query_plan(
        variance.quarterly_variance(spark, str(data_root / "sf0.001")), capsys
    )
    assert (
        "ReadSchema: struct<date_raw:string,area_id:string,amount_raw:string>" in plan
    )
    assert plan.count("find_in_set") == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_quarter_filter_is_applied_before_aggregation(spark, data_root, capsys):
    plan = get_query_plan(
        variance.quarter_slice(spark, str(data_root / "sf0.001"), quarter=3), capsys
    )
    assert re.search(r"Condition : .*quarter\(expense_date#\d+\) = 3", plan)


def test_budget_lookup_pushes_filters_down_to_scan(spark, data_root, capsys):
    plan = get_query_plan(
        budgets.lookup_budget_month(spark, str(data_root / "sf0.001"), "A02", 3), capsys
    )
    assert "EqualTo(area_id,A02), EqualTo(month_num,3)" in plan


@pytest.mark.parametrize(
    "per_row_work",
    [
        lambda data: data.expenses,
        lambda data: validate_lines(
            find_uploads(data.spark, data.folder, EXPENSES_RAW).lines(), EXPENSES_RAW
        ),
        lambda data: classify_expenses(data.expenses_raw),
    ],
    ids=["cleaning", "loading", "classifying"],
)
def test_generated_methods_stay_below_jit_limit(
    spark, data_root, configure, capsys, per_row_work
):
    configure({"spark.sql.adaptive.enabled": "false"})
    per_row_work(QueryInputs(spark, str(data_root / "sf0.001"))).explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    ]
    assert max(method_sizes) < JIT_METHOD_LIMIT
