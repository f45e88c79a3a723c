"""Test clustering, sigma clipping, sketches and sampling against brute force. Names and misspellings are synthetic."""

import math
import random
import re
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from spendlens.operators import baselines, sampling, sketches
from spendlens.operators.duplicates import duplicate_clusters
from spendlens.operators.vendors import vendor_name_clusters
from spendlens.queries.data import QueryInputs
from spendlens.schemas import EXPENSES_RAW
from tests.support import (
    to_multiset,
    reference_connected_components,
    make_expense,
    frame,
)


@pytest.fixture(scope="module")
def data(spark, data_root) -> QueryInputs:
    return QueryInputs(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def amounts_by_type(data) -> dict[str, list[Decimal]]:
    amounts = defaultdict(list)
    for expense_type, amount in to_multiset(
        data.amounts.select("expense_type", "amount").dropna()
    ).elements():
        amounts[expense_type].append(amount)
    return dict(amounts)


def test_transitive_duplicates_form_one_cluster(spark, many_partitions):
    chained_rows = [
        make_expense(n + offset, vendor=f"V{n}")
        for n in range(-5, 60)
        for offset in (0, 1)
    ]
    extra_rows = [
        make_expense(100),
        make_expense(100),
        make_expense(101, vendor="alone"),
        make_expense(7, vendor="unshared"),
    ]
    actual = duplicate_clusters(
        frame(
            spark,
            EXPENSES_RAW,
            chained_rows + [{**row, "area_id": None} for row in extra_rows],
        )
    )
    assert to_multiset(actual) == to_multiset(
        (expense_id, -5, 66, 131) for expense_id in range(-5, 61)
    )


def test_vendor_clusters_match_brute_force(spark):
    def normalize_name(name):
        unaccented = name.translate(str.maketrans("áéíóúüñÁÉÍÓÚÜÑ", "aeiouun" * 2))
        return re.sub("[^A-Za-z0-9]", "", unaccented).lower()

    def is_fuzzy_match(left, right):
        shorter, longer = sorted((normalize_name(left), normalize_name(right)), key=len)
        if shorter == longer or len(shorter) < 8:
            return shorter == longer != ""
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = random.Random(9)
    names = ["".join(rng.choices("aÁbbB .", k=rng.randint(7, 13))) for _ in range(500)]
    names += [
        "",
        " ",
        "東京",
        "大阪",
        "wxyz1234",
        "wxyz1243",
        "wxyz123",
        "Ñandú S.A.",
        "NANDU SA",
        "NANDU SA",
    ]
    name_counts = Counter(names)
    edges = [pair for pair in combinations(name_counts, 2) if is_fuzzy_match(*pair)] + [
        (name, name) for name in name_counts
    ]
    expected = [
        (
            name,
            name_counts[name],
            min(cluster, key=lambda member: (-name_counts[member], member)),
            len(cluster),
        )
        for cluster in reference_connected_components(edges)
        for name in cluster
    ]
    assert max(size for *_, size in expected) > 10
    vendors_df = frame(spark, "vendor string", [(name,) for name in [*names, None]])
    assert to_multiset(vendor_name_clusters(vendors_df)) == to_multiset(expected)


def reference_clip(amounts: list[Decimal]) -> list[Decimal]:
    inliers = [int(amount * 100) for amount in amounts]
    while len(inliers) > 1:
        mean = Fraction(sum(inliers), len(inliers))
        squared_deviations = {cents: (cents - mean) ** 2 for cents in inliers}
        threshold = (
            9 * sum(squared_deviations[cents] for cents in inliers) / (len(inliers) - 1)
        )
        if max(squared_deviations.values()) <= threshold:
            break
        inliers = [cents for cents in inliers if squared_deviations[cents] <= threshold]
    return [Decimal(cents) / 100 for cents in inliers]


def test_sigma_clipping_matches_reference_implementation(spark, amounts_by_type):
    rng = random.Random(10)
    synthetic_groups = {
        "single": [500],
        "equal": [700] * 50,
        "exactly three deviations": [-100, *[0] * 17, 100],
        "one per step": [*[0] * 30, *[4**power for power in range(24)]],
        "both tails": [
            round(rng.gauss(0, 1) / rng.random() * 10**4) for _ in range(3000)
        ],
        "dense and huge": [
            10**15 - 1 - round(rng.lognormvariate(8, 1)) for _ in range(3000)
        ],
    }
    groups = amounts_by_type | {
        name: [Decimal(cents) / 100 for cents in group]
        for name, group in synthetic_groups.items()
    }
    rows = [
        (name, amount) for name, amounts in groups.items() for amount in amounts
    ] + [("no amounts", None)]
    actual = baselines.clipped_amount_baseline(
        frame(spark, "expense_type string, amount decimal(15,2)", rows)
    ).collect()

    assert sorted(row.expense_type for row in actual) == sorted(groups)
    for row in actual:
        amounts = groups[row.expense_type]
        inliers = reference_clip(amounts)
        assert (row.amount_count, row.kept_count) == (len(amounts), len(inliers))
        assert (row.min_kept, row.max_kept) == (min(inliers), max(inliers))
        assert row.avg_amount == pytest.approx(
            float(statistics.mean(inliers)), rel=1e-12
        )
        assert row.stddev_amount == (
            pytest.approx(float(statistics.stdev(inliers)), rel=1e-12)
            if inliers[1:]
            else None
        )


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    input_df = spark.range(200_000).selectExpr(
        "id", "if(id % 2 = 0, '', ' ') AS blank", "CAST(NULL AS STRING) AS nothing"
    )

    def collect_estimates(df):
        return {
            row.column_name: row[1:]
            for row in sketches.approx_distinct_counts(df, input_df.columns).collect()
        }

    estimates = collect_estimates(input_df.coalesce(1))
    assert estimates == {
        "id": (200_000, pytest.approx(200_000, rel=0.05)),
        "blank": (200_000, 2),
        "nothing": (0, 0),
    }
    assert collect_estimates(input_df.union(input_df).repartition(5))["id"] == (
        400_000,
        estimates["id"][1],
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(data, amounts_by_type):
    groups = amounts_by_type | {
        None: [amount for amounts in amounts_by_type.values() for amount in amounts]
    }
    actual = sketches.approx_amount_quantiles(data.amounts).collect()
    assert {row.expense_type: row.amount_count for row in actual} == {
        name: len(group) for name, group in groups.items()
    }
    for row in actual:
        amounts = sorted(groups[row.expense_type])
        tolerance = 1 + len(amounts) / 1000
        for name, p in sketches.AMOUNT_QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= p * len(amounts) <= max_rank + tolerance
            )


def test_approx_quantiles_handle_small_negative_and_null_amounts(spark):
    rows = [
        ("one", Decimal("-0.01")),
        ("none", None),
        *[("", Decimal(7))] * 9,
        ("", Decimal("9999999999999.99")),
    ]
    actual = sketches.approx_amount_quantiles(
        frame(spark, "expense_type string, amount decimal(15,2)", rows)
    )
    expected_quantiles = (7, 7, Decimal("9999999999999.99"))
    assert to_multiset(actual) == to_multiset(
        [
            ("one", 1, *[Decimal("-0.01")] * 3),
            ("", 10, *expected_quantiles),
            (None, 11, *expected_quantiles),
        ]
    )


def test_partition_sketches_merge_in_two_levels(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_MERGE_GROUPS", 3)
    input_df = spark.range(0, 1_000_000, numPartitions=12).selectExpr(
        "'T' AS expense_type",
        "CAST(id AS DECIMAL(15, 2)) AS amount",
        "string(least(id % 100000, 50000)) AS vendor",
    )
    for row in sketches.approx_amount_quantiles(input_df).collect():
        assert [float(value) for value in row[1:]] == pytest.approx(
            [1e6, 5e5, 9e5, 9.9e5], abs=500
        )
    assert sketches.approx_frequent_vendors(input_df).collect() == [
        ("50000", pytest.approx(5e5, abs=1000), 10**6)
    ]


def test_finds_frequent_vendors_when_cardinality_exceeds_sketch_capacity(spark):
    vendor_expr = """CASE WHEN id % 3 = 0 THEN 'a third' WHEN id % 300 IN (1, 2) AND id < 225000 THEN ''
        WHEN id % 300 = 4 THEN 'too rare' ELSE string(id) END AS vendor"""
    input_df = (
        spark.range(300_000)
        .selectExpr(vendor_expr)
        .union(spark.range(50_000).selectExpr("NULL"))
    )
    actual = {
        row.vendor: row[1:]
        for row in sketches.approx_frequent_vendors(input_df).collect()
    }
    expected_counts = {"a third": 100_000, "": 1500}
    assert actual == {
        name: (pytest.approx(count, abs=300), 300_000)
        for name, count in expected_counts.items()
    }


def test_monthly_sketches_count_distinct_vendors_per_period(spark):
    input_df = spark.range(240_000).selectExpr(
        "if(id < 24, 'small', 'large') AS area_id",
        "make_date(2024, 1 + id % 6, 1) AS expense_date",
        "string(id div 12) AS vendor",
    )

    def collect_estimates(df):
        return {
            row[:2]: row[2:]
            for row in sketches.vendor_counts(
                sketches.monthly_vendor_sketches(df)
            ).collect()
        }

    estimates = collect_estimates(input_df)
    expected_vendor_count = pytest.approx(19_998, rel=0.05)
    assert estimates == {
        **{
            ("small", quarter): (count, 2)
            for quarter, count in [(1, 12), (2, 12), (None, 24)]
        },
        **{
            ("large", quarter): (count, expected_vendor_count)
            for quarter, count in [(1, 119_988), (2, 119_988), (None, 239_976)]
        },
    }
    estimates_with_duplicates = collect_estimates(
        input_df.union(input_df).repartition(3)
    )
    assert estimates_with_duplicates == {
        key: (2 * count, vendor_count)
        for key, (count, vendor_count) in estimates.items()
    }


def test_audit_sample_is_weighted_by_amount_and_deterministic_per_seed(data):
    amounts = [
        float(amount)
        for (amount,) in data.amounts.filter("amount > 0").select("amount").collect()
    ]
    mean = statistics.fmean(amounts)
    sample = sampling.audit_sample(data.amounts).collect()

    def get_inclusion_probability(amount):
        return min(float(amount) / (100 * mean), 1)

    assert [row.inclusion_probability for row in sample] == pytest.approx(
        [get_inclusion_probability(row.amount) for row in sample]
    )
    assert sum(row.inclusion_probability == 1 for row in sample) == sum(
        get_inclusion_probability(amount) == 1 for amount in amounts
    )
    for threshold in (0, mean):
        expected = sum(
            get_inclusion_probability(amount)
            for amount in amounts
            if amount > threshold
        )
        assert abs(
            sum(row.amount > threshold for row in sample) - expected
        ) <= 3 + 5 * math.sqrt(expected)
    assert to_multiset(
        sampling.audit_sample(data.amounts.repartition(5))
    ) == to_multiset(sample)
    assert to_multiset(sampling.audit_sample(data.amounts, seed=1)) != to_multiset(
        sample
    )


def test_duplicate_expenses_are_sampled_independently(spark):
    values = {
        "expense_id": 1,
        "area_id": "A01",
        "vendor": None,
        "amount": Decimal("5.00"),
    }
    duplicates_df = spark.range(250_000).select(
        *[F.lit(value).alias(name) for name, value in values.items()]
    )
    assert sampling.audit_sample(duplicates_df).count() == pytest.approx(2500, abs=250)
    assert sampling.audit_sample(duplicates_df, one_in=1).count() == 250_000
