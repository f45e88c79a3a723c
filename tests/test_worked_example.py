"""Worked example using a 13-row expense ledger whose expected results can be verified by hand."""

from datetime import date
from decimal import Decimal as D

import pytest

from spendlens import schemas
from spendlens.operators import budget as budgets
from spendlens.operators import (
    cleaning,
    duplicates,
    integrity,
    periods,
    profiling,
    quality,
    reports,
    variance,
)
from spendlens.operators.checklist import CHECKS, audit_checklist
from spendlens.operators.overspend import variance_movement
from spendlens.operators.reconciliation import reconcile_totals, reconciliation_bridge
from spendlens.sources.scratch import cached
from tests.support import area, to_multiset, make_budget_row, make_expense, frame

COLUMNS = (
    "expense_id",
    "date_raw",
    "area_id",
    "cost_center",
    "expense_type",
    "vendor",
    "amount_raw",
    "approver",
)

# Rows are listed in the order in which clean_expenses assigns expense_uid.
LEDGER = [
    (1, "2024-01-15", "A01", "CC-01", "Travel", "V1", "$1,000.00", "U1"),
    (2, "5/2/2024", "A01", None, "Travel", "V1", "$1,500.50", "Pending"),
    (2, "20/Feb/2024", "A01", "  ", None, "V2", "$700.00", None),
    (3, "03/Abr/2024", "A01", "CC-01", "Parts", "V2", "-$50.00", "U1"),
    (4, "10/Ene/2024", "A02", "CC-02", "Parts", "V3", "$80.00", "pending"),
    (5, "15/Ago/2024", "A02", "CC-02", "Parts", "V3", "$400.00", "U2"),
    (6, "15/Ago/2024", "A02", "CC-02", "Parts", "V3", "$400.00", "U2"),
    (7, "31/Dic/2024", "A02", "CC-02", "Travel", "V1", "$25.00", "U2"),
    (8, "01-Jun-24", "A01", "CC-01", "Travel", "V1", "$10.00", "U1"),
    (9, "7/3/24", "A01", "CC-01", "Travel", "V1", "$20.00", "U1"),
    (10, "31/02/2024", "A01", "CC-01", "Parts", "V2", None, "U1"),
    (11, "2024-03-01", "A01", "CC-01", "Parts", "V2", "N/A", "U1"),
    (12, "2024-01-20", "A99", "CC-99", "Parts", "V3", "$5.00", "U2"),
]
BUDGET = {
    "A01": {1: 1000, 2: 1000, 3: 1000, 4: 500},
    "A02": {1: 0, 7: 300, 9: 300},
    "A03": {1: 200},
}


@pytest.fixture(scope="module")
def raw(spark):
    return frame(
        spark,
        schemas.EXPENSES_RAW,
        [dict(zip(COLUMNS, row)) for row in reversed(LEDGER)],
    )


@pytest.fixture(scope="module")
def expenses(raw):
    return cleaning.clean_expenses(raw)


@pytest.fixture(scope="module")
def budget(spark):
    rows = [
        make_budget_row(area_id, *month)
        for area_id, months in BUDGET.items()
        for month in months.items()
    ]
    return frame(spark, schemas.BUDGET, rows)


@pytest.fixture(scope="module")
def areas(spark):
    rows = [
        area("A01", "Assembly", "Operations"),
        area("A02", "Logística", "Operations"),
        area("A03", "Legal"),
    ]
    return frame(spark, schemas.AREAS, rows)


@pytest.fixture(scope="module")
def quarterly(expenses, budget, areas):
    return variance.quarterly_variance(expenses, budget, areas)


def test_clean_expenses_assigns_uids_by_id_and_date(expenses):
    assert expenses.columns == ["expense_uid", *schemas.CLEAN_COLUMNS]
    expected = [(uid, *row[:2]) for uid, row in enumerate(LEDGER, 1)]
    assert to_multiset(
        expenses.select("expense_uid", "expense_id", "date_raw")
    ) == to_multiset(expected)


def test_quarterly_variance_in_presentation_order(quarterly):
    assert reports.sort_report(quarterly, reports.QUARTERLY_ORDER).collect() == [
        ("Assembly", "Operations", 1, D("3200.50"), 3000, D("200.50"), D("6.68")),
        ("Assembly", "Operations", 2, -50, 500, -550, -110),
        ("Logística", "Operations", 1, 80, 0, 80, None),
        ("Logística", "Operations", 3, 800, 600, 200, D("33.33")),
    ]


@pytest.mark.parametrize(
    "report", [variance.quarterly_variance, variance.monthly_variance]
)
def test_report_does_not_unpersist_cached_inputs(report, expenses, budget, areas):
    with cached(expenses), cached(budget), cached(areas):
        report(expenses, budget, areas)
        assert all(df.storageLevel.useMemory for df in (expenses, budget, areas))


def test_top_overspend_includes_under_budget_rows(quarterly):
    assert [row.variance for row in reports.top_overspend(quarterly).collect()] == [
        D("200.50"),
        200,
        80,
        -550,
    ]


@pytest.mark.parametrize("order", ["pct_variance", "-pct_variance"])
def test_nulls_sort_last_in_both_directions(quarterly, order):
    assert reports.sort_report(quarterly, [order]).collect()[-1].pct_variance is None


def test_company_variance_includes_unmatched_areas(expenses, budget):
    assert variance.company_variance(expenses, budget).orderBy("quarter").collect() == [
        (1, D("3285.50"), 3200, D("85.50"), "Sí"),
        (2, -50, 500, -550, "No"),
        (3, 800, 600, 200, "Sí"),
    ]


def test_monthly_variance_compares_each_expense_type_to_full_monthly_budget(
    expenses, budget, areas
):
    report = reports.preview_rows(
        variance.monthly_variance(expenses, budget, areas), 10, reports.MONTHLY_ORDER
    )
    assert [
        (row.area_name, row.month_num, row.expense_type, row.variance, row.status)
        for row in report.collect()
    ] == [
        ("Assembly", 1, "Travel", 0, "EN META"),
        ("Logística", 1, "Parts", 80, "SOBRE"),
        ("Assembly", 2, "Sin Clasificar", -300, "BAJO"),
        ("Assembly", 2, "Travel", D("500.50"), "SOBRE"),
        ("Assembly", 4, "Parts", -550, "BAJO"),
    ]


def test_reconciliation_bridge_explains_control_total_difference(
    expenses, budget, areas, quarterly
):
    assert reconcile_totals(expenses, quarterly).first() == (
        D("4060.50"),
        D("4030.50"),
        30,
    )
    assert reconciliation_bridge(expenses, budget, areas).collect() == [
        ("undated", 3, 30),
        ("no_area", 0, 0),
        ("unknown_area", 1, 5),
        ("no_budget", 1, 25),
        ("reported", 8, D("4030.50")),
        ("catalog_repeats", 0, 0),
    ]


def test_profiling_summarizes_amounts_and_dates(raw, expenses):
    assert profiling.numeric_summary(expenses).first() == (
        13,
        -50,
        D("1500.50"),
        D("371.86"),
        505.02,
        80,
        1,
    )
    short_dates = cleaning.parse_short_dates(raw)
    assert dict(profiling.quarter_histogram(short_dates).collect()) == {
        1: 1,
        2: 1,
        None: 11,
    }
    assert profiling.date_coverage(short_dates).first() == (
        date(2024, 3, 7),
        date(2024, 6, 1),
        86,
    )


def test_data_quality_checks_detect_expected_issues(raw, budget, areas):
    assert quality.cleaning_checks(raw).first() == (2, 1, 2, 1, 3, 1, 0)
    assert [row.date_raw for row in duplicates.duplicate_rows(raw).collect()] == [
        "15/Ago/2024"
    ]
    assert duplicates.duplicate_keys(raw).collect() == [(2, 2)]
    assert integrity.areas_without_spend(areas, raw).collect() == [("A03", "Legal")]
    assert integrity.orphan_keys(raw, areas).collect() == [("A99", 1)]
    assert budgets.budget_completeness(budget, areas).first() == (8, 36, 4300)


def test_audit_checklist_counts_failures_per_check(raw, budget, areas):
    checklist = audit_checklist(raw, budget, areas).collect()
    assert [check.check_name for check in checklist] == list(CHECKS)
    assert {
        check.check_name: check.failures for check in checklist if not check.passed
    } == {
        "amounts_present": 1,
        "amounts_convert": 1,
        "dates_convert": 3,
        "no_negative_amounts": 1,
        "no_repeated_expenses": 1,
        "expense_ids_unique": 1,
        "budget_complete": 28,
        "report_loses_nothing": 2,
    }


def test_audit_checklist_flags_nulls_but_accepts_lowercase_currency(spark):
    null_amount_rows = [make_budget_row("A01", month, None) for month in range(1, 13)]
    bad_keys = [
        make_budget_row("A01", 13, 5, currency="mxn"),
        make_budget_row(None, 1, 5),
        make_budget_row("A01", None, 5),
    ]
    checklist = audit_checklist(
        frame(spark, schemas.EXPENSES_RAW, [make_expense(amount_raw=None)]),
        frame(spark, schemas.BUDGET, null_amount_rows + bad_keys),
        frame(spark, schemas.AREAS, [area("A01")]),
    )
    assert {
        check.check_name: check.failures
        for check in checklist.collect()
        if not check.passed
    } == {
        "amounts_present": 1,
        "budget_amounts_present": 12,
        "budget_months_valid": 1,
        "budget_keys_present": 2,
    }


def test_cleaning_fills_missing_labels_and_sets_unparseable_values_to_null(raw):
    assert {
        row.column_name: row[1:] for row in profiling.cleaning_effect(raw).collect()
    } == {
        "date_raw": (0, 3, 12, 9),
        "amount_raw": (1, 2, 11, 10),
        "cost_center": (1, 0, 4, 4),
        "expense_type": (1, 0, 2, 3),
        "approver": (1, 0, 4, 4),
    }


def test_variance_movement_reconciles_quarter_over_quarter_change(expenses, budget):
    second_quarter = (
        variance_movement(expenses, budget)
        .filter("area_id = 'A01' AND quarter = 2")
        .collect()
    )
    changes = {(row.cause, row.expense_type): row.change for row in second_quarter}
    assert changes == {
        ("spending", "Travel"): D("-2500.50"),
        ("spending", "Sin Clasificar"): -700,
        ("spending", "Parts"): -50,
        ("budget", None): 2500,
    }
    assert D("200.50") + sum(changes.values()) == -550


def test_suggest_area_ids_matches_by_normalized_id_then_unique_name(spark, areas):
    cases = [
        ("a01 ", "Legal"),
        (None, "LOGÍSTICA"),
        ("A77", "Legal"),
        ("A78", None),
        ("A01", "Legal"),
    ]
    ledger = frame(
        spark,
        schemas.EXPENSES_RAW,
        [make_expense(area_id=key, area_label=name) for key, name in cases],
    )
    catalog = areas.union(
        frame(spark, schemas.AREAS, [area("A04", "Legal"), area("A02", "Logística")])
    )
    suggestions = integrity.suggest_area_ids(cleaning.parse_money(ledger), catalog)
    assert to_multiset(
        suggestions.select("area_id", "suggested_area_id", "basis")
    ) == to_multiset(
        [
            ("a01 ", "A01", "id"),
            (None, "A02", "name"),
            ("A77", None, "none"),
            ("A78", None, "none"),
        ]
    )


def test_mixed_currency_budgets_ignores_case_and_null_currency(spark, budget):
    rows = [
        make_budget_row("A01", 5, 9, currency="mxn"),
        make_budget_row("A01", 6, 9, currency=None),
    ]
    extra_budget = frame(
        spark, schemas.BUDGET, [*rows, make_budget_row("A02", 8, 20, currency="USD")]
    )
    result = budgets.mixed_currency_budgets(budget.union(extra_budget))
    assert to_multiset(result) == to_multiset(
        [("A02", 3, "MXN", 2, 600), ("A02", 3, "USD", 1, 20)]
    )


def test_append_rows_is_idempotent_only_with_key(spark, budget):
    august = frame(spark, schemas.BUDGET, [make_budget_row("A02", 8, 250)])

    def append_twice_and_count(key):
        patched = budgets.append_rows(
            budgets.append_rows(budget, august, key), august, key
        )
        return budgets.filter_by_values(patched, area_id="A02", month_num=8).count()

    assert (
        append_twice_and_count(schemas.BUDGET.key),
        append_twice_and_count(None),
    ) == (1, 2)


@pytest.mark.parametrize(
    "options",
    [{}, {"date_col": "d", "month_col": "m"}, {"date_col": "d", "grain": "week"}],
)
def test_with_period_requires_exactly_one_source_column_and_valid_grain(
    budget, options
):
    with pytest.raises(ValueError):
        periods.with_period(budget, **options)
