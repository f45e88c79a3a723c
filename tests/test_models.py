"""Tests for model quality on holdout and synthetic data, and for temporal and target leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.models import expense_types, misreads, peer_groups, unusual, year_end
from spendlens.operators.cleaning import clean_values, fill_labels
from spendlens.operators.duplicates import duplicate_clusters
from spendlens.queries.data import QueryInputs
from spendlens.schemas import AREAS, BUDGET, EXPENSES_RAW
from tests.support import area, to_multiset, make_budget_row, make_expense, frame


@pytest.fixture(scope="module")
def data(spark, data_root) -> QueryInputs:
    return QueryInputs(spark, str(data_root / "sf0.01"))


def triple_expenses_from(expenses, start_date: str):
    """Triple the amount of every expense dated on or after ``start_date``."""
    return expenses.withColumn(
        "amount",
        F.expr(f"amount * if(expense_date >= '{start_date}', 3, 1)").cast(
            "decimal(15,2)"
        ),
    )


def test_classifier_beats_vendor_baseline_without_holdout_leakage(data):
    predictions = expense_types.classify_expenses(data.expenses_raw)
    rows = predictions.collect()
    metrics = expense_types.holdout_accuracy(predictions).first()
    assert (
        len(rows)
        == data.expenses_raw.filter(
            "expense_type IS NULL OR expense_id % 5 = 0"
        ).count()
    )
    assert all(
        row.predicted_type is not None and 0 <= row.confidence <= 1 for row in rows
    )

    label_counts = defaultdict(Counter)
    for row in data.expenses_raw.filter(
        "expense_type IS NOT NULL AND expense_id % 5 != 0"
    ).collect():
        for key in {row.vendor, None}:
            label_counts[key][row.expense_type] += 1
    majority_labels = {
        key: min(labels, key=lambda label: (-labels[label], label))
        for key, labels in label_counts.items()
    }
    holdout = [row for row in rows if row.row_role == "holdout"]
    baseline = np.mean(
        [
            majority_labels.get(row.vendor, majority_labels[None]) == row.expense_type
            for row in holdout
        ]
    )
    assert metrics.accuracy > baseline == pytest.approx(metrics.baseline_accuracy)

    masked_label = F.expr(
        "if(expense_id % 5 = 0 AND expense_type IS NOT NULL, 'hidden', expense_type)"
    )
    masked_predictions = expense_types.classify_expenses(
        data.expenses_raw.withColumn("expense_type", masked_label)
    )
    assert to_multiset(masked_predictions.drop("expense_type")) == to_multiset(
        predictions.drop("expense_type")
    )


def test_classifier_predicts_rare_types_from_vendor(spark):
    rows = [
        make_expense(n, vendor=f"V{type_id}", expense_type=f"T{type_id}")
        for type_id in range(100)
        for n in range(5)
    ]
    predictions = expense_types.classify_expenses(
        frame(spark, EXPENSES_RAW, [*rows, {"expense_id": 1}])
    )
    assert expense_types.holdout_accuracy(predictions).first() == (100, 1.0, 1.0)
    assert (
        predictions.filter("row_role = 'unlabelled'")
        .first()
        .predicted_type.startswith("T")
    )


def make_synthetic_ledger(spark, num_rows: int, **column_exprs: str):
    """Build a ledger of constant columns, overridden by the given SQL expressions over ``id``."""
    defaults = {name: F.lit(value) for name, value in make_expense().items()} | {
        "expense_id": F.col("id")
    }
    return (
        spark.range(num_rows)
        .withColumns(
            defaults | {name: F.expr(sql) for name, sql in column_exprs.items()}
        )
        .drop("id")
    )


def test_classifier_predicts_many_types_from_cost_center_alone(spark):
    ledger = make_synthetic_ledger(
        spark,
        8000,
        vendor="string(NULL)",
        cost_center="'C' || id div 10 % 40",
        expense_type="'T' || id div 10 % 40",
    )
    assert (
        expense_types.holdout_accuracy(expense_types.classify_expenses(ledger))
        .first()
        .accuracy
        == 1
    )


def test_classifier_handles_low_volume_vendors_with_uninformative_prefix(spark):
    type_sql = "'T' || if(id div 10 % 10 < 6, 0, id div 10 % 10)"
    ledger = make_synthetic_ledger(
        spark, 30_000, vendor="'Grupo ' || id div 10", expense_type=type_sql
    )
    assert expense_types.holdout_accuracy(
        expense_types.classify_expenses(ledger)
    ).first() == (6000, 1.0, 1.0)


@pytest.mark.parametrize("smoothing", [100.0, 0.01])
def test_blockwise_scoring_uses_one_udf_pass_and_matches_reference(
    spark, monkeypatch, capsys, smoothing
):
    monkeypatch.setattr(expense_types, "VENDOR_SMOOTHINGS", (smoothing,))
    monkeypatch.setattr(expense_types, "_WEIGHTS_PER_BLOCK", 20, raising=False)
    rng = random.Random(15)
    vendors = ["Taxi A", "Taxi B", "Hotel C"]
    cost_centers = ["C1", "C2", "C3"]
    train_rows = [
        (rng.choice(vendors), rng.choice(cost_centers), f"T{rng.randrange(6)}")
        for _ in range(40)
    ]
    test_rows = [
        (vendor, cost_center)
        for vendor in [None, *vendors, "Taxi New", "New"]
        for cost_center in [*cost_centers, "C9"]
    ]
    labelled = [
        make_expense(n, vendor=v, cost_center=c, expense_type=t)
        for n, (v, c, t) in enumerate(train_rows)
    ]
    model = expense_types.train(frame(spark, EXPENSES_RAW, labelled))
    test_df = frame(
        spark,
        EXPENSES_RAW,
        [make_expense(amount_raw=None, vendor=v, cost_center=c) for v, c in test_rows],
    )
    predictions = expense_types.predict(model, test_df.coalesce(1))

    predictions.explain()
    plan = capsys.readouterr().out
    assert "lambdafunction" not in plan and plan.count("ArrowEvalPython") == 1

    priors = {
        label: count / len(train_rows)
        for label, count in Counter(t for _, _, t in train_rows).items()
    }
    predicted_rows = predictions.collect()
    assert len(predicted_rows) == len(test_rows)
    for row in predicted_rows:
        vendor_counts = Counter(t for v, _, t in train_rows if v == row.vendor)
        prefix_counts = Counter(
            t
            for v, _, t in train_rows
            if row.vendor and v.split()[0] == row.vendor.split()[0]
        )
        cost_center_counts = Counter(
            t for _, c, t in train_rows if c == row.cost_center
        )
        weights = {
            t: (
                vendor_counts[t]
                + smoothing
                * (prefix_counts[t] + 5 * prior)
                / (prefix_counts.total() + 5)
            )
            * (1 + cost_center_counts[t] / (20 * prior))
            for t, prior in priors.items()
        }
        assert weights[row.predicted_type] == pytest.approx(max(weights.values()))
        assert row.confidence == pytest.approx(
            max(weights.values()) / sum(weights.values())
        )


@pytest.mark.parametrize(
    "result_of",
    [
        lambda data: expense_types.classify_expenses(data.expenses_raw),
        lambda data: unusual.score_unusual_expenses(data.expenses),
        lambda data: duplicate_clusters(data.expenses_raw),
    ],
    ids=["types", "audit scores", "clusters"],
)
def test_results_are_unchanged_with_broadcasts_disabled(
    request, spark, data_root, result_of
):
    inputs = QueryInputs(spark, str(data_root / "sf0.001"))
    broadcast_result = to_multiset(result_of(inputs))
    request.getfixturevalue("no_broadcasts")
    assert to_multiset(result_of(inputs)) == broadcast_result


def test_q4_forecast_beats_q3_baseline_without_q4_leakage(data):
    forecasts = year_end.forecast_fourth_quarter(data.expenses, data.budget)
    metrics = year_end.compute_forecast_mae(forecasts).first()
    assert metrics.mean_absolute_error < metrics.baseline_error

    quarterly_spend = defaultdict(Counter)
    for area_id, expense_date, amount in (
        data.expenses.select("area_id", "expense_date", "amount").dropna().collect()
    ):
        if expense_date.year == 2024:
            quarterly_spend[area_id][(expense_date.month + 2) // 3] += amount
    expected = [
        (area_id, quarters[3], quarters[4])
        for area_id, quarters in quarterly_spend.items()
        if min(quarters) < 4
    ]
    assert to_multiset(
        forecasts.filter("abs(forecast) < 1e30").drop("forecast")
    ) == to_multiset(expected)

    perturbed_forecasts = year_end.forecast_fourth_quarter(
        triple_expenses_from(data.expenses, "2024-10-01"), data.budget
    )
    assert to_multiset(
        perturbed_forecasts.select("area_id", "forecast")
    ) == to_multiset(forecasts.select("area_id", "forecast"))


def test_forecast_is_robust_to_single_quarter_spike(spark):
    monthly_expenses = [
        make_expense(month, f"2024-{month}-15") for month in range(1, 13)
    ]
    expenses = clean_values(
        frame(spark, EXPENSES_RAW, monthly_expenses + [make_expense()] * 500)
    )
    (result,) = year_end.forecast_fourth_quarter(
        expenses, frame(spark, BUDGET, [])
    ).collect()
    assert result.forecast == pytest.approx(300, rel=0.3)


def test_overspend_risk_auc_is_comparable_to_baseline_without_december_leakage(data):
    risks = year_end.predict_overspend_risk(data.expenses, data.budget)
    rows = risks.collect()

    def compute_reference_auc(score_fn):
        positive_scores, negative_scores = (
            [score_fn(row) for row in rows if row.went_over == outcome]
            for outcome in (True, False)
        )
        return (
            np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
        ) / 2

    auc = dict(year_end.compute_roc_auc(risks).collect())
    assert auc["model"] == pytest.approx(compute_reference_auc(lambda row: row.risk))
    baseline_auc = compute_reference_auc(
        lambda row: float(row.spent_so_far / row.quarter_budget)
    )
    assert auc["share_spent"] == pytest.approx(baseline_auc)
    assert auc["model"] >= auc["share_spent"] - 0.03
    assert all(0 <= row.risk <= 1 for row in rows)

    perturbed_risks = year_end.predict_overspend_risk(
        triple_expenses_from(data.expenses, "2024-12-01"), data.budget
    )
    assert to_multiset(perturbed_risks.select("area_id", "risk")) == to_multiset(
        risks.select("area_id", "risk")
    )


def test_year_end_models_handle_single_expense(spark):
    expenses = clean_values(frame(spark, EXPENSES_RAW, [make_expense()]))
    budget = frame(
        spark, BUDGET, [make_budget_row("A01", 4, 50), make_budget_row("A01", 12, 50)]
    )
    assert np.isfinite(
        year_end.forecast_fourth_quarter(expenses, budget).first().forecast
    )
    assert year_end.predict_overspend_risk(expenses, budget).collect() == [
        ("A01", 50, 0, False, 0.0)
    ]


def test_areas_are_assigned_to_nearest_peer_group_centroid(data):
    expenses = fill_labels(data.expenses_raw)
    members, centroids_df = peer_groups.area_peer_groups(expenses, data.areas)
    members = members.toArrow().to_pandas().set_index("area_id")
    counts = (
        expenses.join(data.areas, "area_id", "left_semi")
        .groupBy("area_id", "expense_type")
        .count()
    )
    counts = (
        counts.toArrow()
        .to_pandas()
        .pivot(index="area_id", columns="expense_type", values="count")
        .fillna(0)
    )
    assert members.row_count.to_dict() == counts.sum(axis=1).to_dict()

    type_shares = counts.div(counts.sum(axis=1), axis=0).loc[members.index]
    expected_centroids = type_shares.groupby(members.peer_group).mean()
    distances = np.linalg.norm(
        type_shares.to_numpy()[:, None] - expected_centroids.to_numpy(), axis=2
    )
    assert list(expected_centroids.index) == list(range(6))
    assert members.distance.to_numpy() == pytest.approx(
        distances[range(len(members)), members.peer_group], abs=1e-12
    )
    assert np.mean(distances.argmin(axis=1) == members.peer_group) >= 0.98
    for group, size, expense_type, share in centroids_df.collect():
        assert (size, share) == (
            (members.peer_group == group).sum(),
            pytest.approx(expected_centroids.at[group, expense_type]),
        )


@pytest.mark.parametrize(
    "poor_start", [False, True], ids=["k-means", "all in one group"]
)
def test_recovers_six_synthetic_clusters_over_600_types(spark, monkeypatch, poor_start):
    if poor_start:
        monkeypatch.setattr(
            peer_groups,
            "_first_groups",
            lambda mixes, k: mixes.withColumn("peer_group", F.lit(0)),
        )
    ledger = make_synthetic_ledger(
        spark,
        30_000,
        area_id="string(id % 300)",
        expense_type="id % 6 || '-' || pmod(hash(id), 100)",
    )
    members, _ = peer_groups.area_peer_groups(
        ledger, ledger.select("area_id").distinct()
    )
    groups = to_multiset(members.select("peer_group", F.col("area_id").cast("int") % 6))
    assert {group for group, _ in groups} == set(range(6))
    assert poor_start or list(groups.values()) == [50] * 6


def test_identical_distributions_share_a_cluster_with_fewer_than_k_points(spark):
    types_by_area = {"A": "xy", "B": "xxyy", "C": "z"}
    rows = [
        make_expense(area_id=area_id, expense_type=label)
        for area_id, labels in types_by_area.items()
        for label in labels
    ]
    members, _ = peer_groups.area_peer_groups(
        frame(spark, EXPENSES_RAW, rows), frame(spark, AREAS, map(area, "AABCD"))
    )
    groups = dict(
        members.filter("distance = 0").select("area_id", "peer_group").collect()
    )
    assert groups["A"] == groups["B"] != groups["C"]


def test_injected_anomalies_rank_highest_for_audit(spark):
    rng = random.Random(11)

    def make_typical_expense(n: int, **overrides) -> dict:
        group = n % 4
        fields = {
            "area_id": f"A{group}",
            "vendor": f"Véndor {group}",
            "expense_type": f"T{group}",
            "approver": f"U{group}",
        }
        return (
            make_expense(
                n,
                f"2024-03-{rng.randint(10, 19)}",
                str(rng.randint(130, 500)),
                **fields,
            )
            | overrides
        )

    # Synthetic data: one anomaly per reason, plus two rows that are dirty but not anomalous.
    anomalies = {
        "vendor_for_area": make_typical_expense(
            -4, vendor="Véndor 1", expense_type="T1"
        ),
        "approver_for_area": make_typical_expense(-8, approver="U2"),
        "type_for_vendor": make_typical_expense(-12, expense_type="T3"),
        "amount_for_type": make_typical_expense(-16, amount_raw="900000"),
        "date": make_typical_expense(-20, date_raw="2019-01-01"),
    }
    dirty_rows = [
        make_typical_expense(-24, vendor="VENDOR  0.", approver="PENDING "),
        {"expense_id": -28},
    ]
    rows = [*map(make_typical_expense, range(2000)), *anomalies.values(), *dirty_rows]
    ranking = sorted(
        unusual.score_unusual_expenses(
            clean_values(frame(spark, EXPENSES_RAW, rows))
        ).collect()
    )
    assert [row.audit_rank for row in ranking] == list(range(1, len(rows) + 1))
    assert {row.main_reason: row.expense_id for row in ranking[:5]} == {
        reason: row["expense_id"] for reason, row in anomalies.items()
    }
    assert ranking[4].score > 2 * ranking[5].score


def test_injected_misreads_are_detected_and_corrected(spark):
    # Synthetic data: a year of expenses, with a few posted late and some in another locale's date or number format.
    rng, rows, expected = random.Random(12), [], {}
    for n in range(20_000):
        delay_days = rng.randint(10, 120) if rng.random() < 0.07 else 0
        expense_date = date(2024, 1, 1) + timedelta(
            n // 55 - rng.randint(0, 3) - delay_days
        )
        amount = round(rng.lognormvariate(8, 0.7), 2)
        date_raw = f"{expense_date.day}/{expense_date.month}/{expense_date.year}"
        amount_raw = f"${amount:,.2f}"
        if rng.random() < 0.03:
            date_raw = f"{expense_date.month}/{expense_date.day}/{expense_date.year}"
            if expense_date.month != expense_date.day <= 12:
                expected[n, "date_raw"] = expense_date.isoformat()
        if n % 200 == 0:
            amount_raw = f"{amount:,.2f}".translate(str.maketrans(",.", ".,"))
            expected[n, "amount_raw"] = f"{amount:.2f}"
        rows.append(make_expense(n, date_raw, amount_raw))
    rows += [
        make_expense(-1, amount_raw="2.950"),
        make_expense(-2, amount_raw="950.125"),
        {"expense_id": -3},
    ]
    expected[-1, "amount_raw"] = "2950.00"

    findings = misreads.detect_misread_values(
        frame(spark, EXPENSES_RAW, rows)
    ).collect()
    actual = {(row.expense_id, row.column_name): row.proposed_value for row in findings}
    true_positives = actual.items() & expected.items()
    assert len(true_positives) >= 0.95 * len(actual) and len(
        true_positives
    ) >= 0.9 * len(expected)
    assert all(
        column == "date_raw" for (_, column), _ in actual.items() ^ expected.items()
    )


def test_misread_detection_is_invariant_to_id_spacing(data):
    def scale_ids(df):
        return df.withColumn("expense_id", F.col("expense_id") * 100)

    findings = misreads.detect_misread_values(data.expenses_raw)
    assert findings.filter("reason = 'month_first'").count() > 20
    assert to_multiset(
        misreads.detect_misread_values(scale_ids(data.expenses_raw))
    ) == to_multiset(scale_ids(findings))


def test_rows_with_placeholder_id_are_compared_to_whole_ledger(spark):
    march_rows = [
        make_expense(1 + n, f"2024-03-{1 + n // 50:02d}") for n in range(1500)
    ]
    placeholder_rows = [
        make_expense(0, date_raw)
        for date_raw in ["3/11/2024", "11/3/2024", "3/25/2024", *["25/3/2024"] * 200]
    ]
    findings = misreads.detect_misread_values(
        frame(spark, EXPENSES_RAW, march_rows + placeholder_rows)
    )
    assert to_multiset(findings.select("raw_value", "proposed_value")) == to_multiset(
        [("3/11/2024", "2024-03-11")]
    )
