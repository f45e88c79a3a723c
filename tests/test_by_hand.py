"""Edge-case tests for the report queries, using synthetic rows and manually calculated expected results."""

from datetime import date
from decimal import Decimal as D

import pytest

from spendlens.queries.catalog import all_queries
from tests.support import (
    area,
    to_multiset,
    make_budget_row,
    make_delivery,
    make_expense,
    make_file_lines,
    parse_utc_timestamp,
    make_budget_patch,
    running_ahead,
    get_selected_names,
    write_tables,
)

CASES = {}


def register_case(name: str, expected: list[tuple], **tables: list[dict]) -> None:
    CASES[name] = tables, expected


def make_monthly_expense(area_id, month, amount, **overrides) -> dict:
    amount_raw = None if amount is None else str(amount)
    return (
        make_expense(
            date_raw=f"2024-{month}-10", amount_raw=amount_raw, area_id=area_id
        )
        | overrides
    )


register_case(
    "year_to_date_variance",
    [
        ("A", 1, 30, 20, 30, 20, 10),
        ("A", 2, 0, 0, 30, 20, 10),
        ("A", 3, -5, 0, 25, 20, 5),
    ]
    + [("A", month, 0, 0, 25, 20, 5) for month in range(4, 13)],
    expenses_raw=[
        make_monthly_expense("A", 1, 30),
        make_monthly_expense("A", 3, -5),
        make_monthly_expense("A", 1, 99, date_raw="2023-01-10"),
        make_monthly_expense("B", 1, 1),
    ],
    budget=[
        *[make_budget_row("A", 1, 10)] * 2,
        make_budget_row("A", 2, None),
        make_budget_row("A", 13, 7),
        make_budget_row(None, 1, 7),
    ],
)

# March is exactly on budget, April is an isolated overspend, and streaks do not wrap from December to January.
register_case(
    "overspend_streaks",
    [("A", 1, 2, 2, D("5.01")), ("A", 10, 12, 3, 3)],
    expenses_raw=[
        make_monthly_expense("A", 1, 10.01),
        make_monthly_expense("A", 2, 5),
        make_monthly_expense("A", 3, 10),
        *[make_monthly_expense("A", month, 1) for month in (4, 10, 11, 12)],
    ],
    budget=[make_budget_row("A", 1, 10), make_budget_row("A", 3, 10)],
)

register_case(
    "overspend_drivers",
    [("A", 1, 1, "Z", 5, 1), ("A", 1, 2, "a", 5, 1), ("A", 1, 3, None, 5, 1)],
    expenses_raw=[
        *[
            make_monthly_expense("A", 1, amount, vendor=vendor)
            for vendor, amount in [
                (None, 2),
                (None, 3),
                ("a", 5),
                ("Z", 5),
                ("b", 4),
                ("c", None),
            ]
        ],
        make_monthly_expense("A", 4, 18),
    ],
    budget=[make_budget_row("A", 2, 18), make_budget_row("A", 5, 18)],
)

# Area A reaches but does not exceed its budget in January, and February's overspend is offset by a same-day credit.
register_case(
    "budget_exhaustion_date",
    [("A", 10, 1, date(2024, 3, 10), 11), ("B", 5, 0, None, None)],
    expenses_raw=[
        *[
            make_monthly_expense("A", month, amount)
            for month, amount in [(1, 10), (2, 5), (2, -5), (3, 1), (4, -10)]
        ],
        make_monthly_expense("B", 1, 9, date_raw="2025-01-01"),
    ],
    budget=[
        make_budget_row("A", 1, 4),
        make_budget_row("A", None, 6),
        make_budget_row("B", 13, 5),
        make_budget_row("C", 1, 0),
    ],
)

register_case(
    "division_variance_rollup",
    [
        ("division_quarter", "North", 1, 12, 10, 2, 1),
        ("division_quarter", None, 1, 10, 10, 0, 0),
        ("division_quarter", None, 2, 3, 0, 3, 1),
        ("division", "North", None, 12, 10, 2, 1),
        ("division", None, None, 13, 10, 3, 1),
        ("total", None, None, 25, 20, 5, 2),
    ],
    expenses_raw=[
        make_monthly_expense("A", 1, 12),
        make_monthly_expense("B", 1, 10),
        make_monthly_expense("B", 4, 3),
        make_monthly_expense("X", 1, 9),
    ],
    budget=[
        make_budget_row("A", 1, 10),
        make_budget_row("B", 1, 10),
        make_budget_row("B", 4, None),
        make_budget_row("X", 1, 1),
    ],
    areas=[
        area("A", division="east"),
        area("A", division="North"),
        area("A"),
        area("B"),
    ],
)

register_case(
    "variance_with_unmatched",
    [
        (None, 1, 5, 3, 2, "both", False),
        ("A", 1, 0, 0, 0, "spend_only", True),
        ("a", 2, 0, 4, -4, "budget_only", False),
    ],
    expenses_raw=[
        make_monthly_expense(None, 1, 5),
        make_monthly_expense("A", 1, None),
        make_monthly_expense("A", 1, 9, date_raw="never"),
    ],
    budget=[
        make_budget_row(None, 2, 3),
        make_budget_row("a", 4, 4),
        make_budget_row("A", 13, 1),
        make_budget_row("A", 0, 1),
    ],
    areas=[area("A"), area("A")],
)

register_case(
    "variance_without_duplicates",
    [("A", 1, 35, 15, 20, 2, 20, 0, True), ("A", 2, None, 1, None, 1, 0, None, False)],
    expenses_raw=[
        *[
            make_monthly_expense("A", 1, 10, expense_id=expense_id, cost_center=blank)
            for expense_id, blank in enumerate([None, "", "  "])
        ],
        make_monthly_expense("A", 1, 5),
        *[make_monthly_expense("A", 4, None)] * 2,
    ],
    budget=[make_budget_row("A", 1, 15), make_budget_row("A", 4, 1)],
)

register_case(
    "variance_with_recovered_dates",
    [("A", 1, 7, 5, 2, 2, 4), ("A", 2, 1, 5, -4, 0, 0), ("A", 3, None, 5, None, 1, 0)],
    expenses_raw=[
        make_monthly_expense("A", 1, 3),
        make_monthly_expense("A", 4, 1),
        *[
            make_monthly_expense("A", 1, amount, date_raw=date_raw)
            for date_raw, amount in [
                ("5/3/24", 4),
                ("05-Mar-70", None),
                ("5-Abr-24", 9),
                ("1/7/24", None),
            ]
        ],
    ],
    budget=[make_budget_row("A", month, 5) for month in (1, 4, 7)],
)

register_case(
    "pending_approval_exposure",
    [
        ("A", 1, 2, D("0.01"), 10, 10, True),
        ("A", 2, 1, 4, 6, 10, False),
        (None, 1, 1, 9, 0, None, False),
    ],
    expenses_raw=[
        make_monthly_expense("A", 1, 10, approver="pending"),
        make_monthly_expense("A", 1, 0.01, approver="Pending"),
        make_monthly_expense("A", 1, None, approver="Pendiente de Aprobación"),
        make_monthly_expense("A", 4, 6),
        make_monthly_expense("A", 4, 4, approver=None),
        make_monthly_expense("A", 7, 1),
        make_monthly_expense(None, 1, 9, approver=None),
    ],
    budget=[
        make_budget_row("A", 1, 10),
        make_budget_row("A", 4, 10),
        make_budget_row(None, 1, 1),
    ],
)

# The 8th is seven days after the 1st, and the 16th eight days after that.
register_case(
    "near_duplicate_payments",
    [
        ("A01", "V1", 100, date(2024, 1, 8), 1, 2, date(2024, 1, 1)),
        ("A01", "V1", 100, date(2024, 3, 1), 2, 4, None),
    ],
    expenses_raw=[
        *[
            make_expense(expense_id, date_raw)
            for expense_id, date_raw in enumerate(
                ["2024-01-01", "8/1/2024", "16/Ene/2024", "2024-03-01"], 1
            )
        ],
        make_expense(5, "1/3/2024", "1e2"),
        *[
            make_expense(6, vendor=None),
            make_expense(7, amount_raw="0"),
            make_expense(8, area_id=None),
        ]
        * 2,
    ],
)

register_case(
    "catalog_name_mismatches",
    [
        ("expenses_raw", "A", "sales", 2, False),
        ("expenses_raw", "B", "Sales", 1, True),
        ("budget", "A", "Sales ", 1, False),
    ],
    expenses_raw=[
        make_expense(area_id=area_id, area_label=label)
        for area_id, label in [
            ("A", "sales"),
            ("A", "sales"),
            ("A", "Trade"),
            ("A", None),
            ("B", "Sales"),
            ("X", "Sales"),
        ]
    ],
    budget=[
        make_budget_row("A", 1, 1, area_name="Sales "),
        make_budget_row("A", 2, 1, area_name="Sales"),
    ],
    areas=[area("A", "Sales"), area("A", "Sales"), area("A", "Trade"), area("B")],
)

register_case(
    "budget_grid_faults",
    [
        ("A", 1, "missing", 0, 7),
        ("A", 2, "repeated", 2, 0),
        ("A", 3, "no_amount", 1, 0),
    ],
    expenses_raw=[
        make_monthly_expense("A", 1, 3),
        make_monthly_expense("A", 1, 4, date_raw="2023-01-31"),
        make_monthly_expense("A", 3, None),
    ],
    budget=[
        *[make_budget_row("A", month, None) for month in (2, 2, 3)],
        *[make_budget_row("A", month, 5 - month) for month in range(4, 14)],
        make_budget_row("a", 1, 1),
    ],
    areas=[area("A"), area("A")],
)

MARCH = parse_utc_timestamp("2024-03-01")
APRIL = parse_utc_timestamp("2024-04-01")
REVISED_BUDGET_TABLES = {
    "budget": [
        make_budget_row("A01", 1, 4),
        make_budget_row("A01", 1, 6),
        make_budget_row(None, 1, 9),
    ],
    "budget_patches": [
        *[make_budget_patch(8, "2024-03-01", "A01", 1, 30)] * 2,
        make_budget_patch(7, "2024-03-01", "A01", 1, 20),
        make_budget_patch(1, "2024-04-01", "A01", 1, None),
        make_budget_patch(2, "2024-04-01", "A01", 2, 5),
        make_budget_patch(3, "2024-01-01", None, 1, 5),
    ],
}

register_case(
    "budget_revision_history",
    [
        ("A01", 1, 0, None, 10, None, MARCH, False),
        ("A01", 1, 1, 7, 20, MARCH, MARCH, False),
        ("A01", 1, 2, 8, 30, MARCH, APRIL, False),
        ("A01", 1, 3, 1, None, APRIL, None, True),
        ("A01", 2, 1, 2, 5, APRIL, None, True),
    ],
    **REVISED_BUDGET_TABLES,
)

register_case(
    "budget_as_of_delivery",
    [
        (1, "A01", parse_utc_timestamp("2024-02-29T23:59:59.999999"), 1, None, 10),
        (2, "A01", MARCH, 1, 8, 30),
        (3, "A01", APRIL, 1, 1, None),
        (4, None, APRIL, 1, None, None),
        (5, "A01", APRIL, None, None, None),
    ],
    expense_feed=[
        make_delivery(1, "2024-02-29T23:59:59.999999"),
        *[make_delivery(2, "2024-03-01")] * 2,
        make_delivery(3, "2024-04-01"),
        make_delivery(4, "2024-04-01", area_id=None),
        make_delivery(5, "2024-04-01", date_raw=None),
    ],
    **REVISED_BUDGET_TABLES,
)

# Q1 and Q3 of these ten amounts are 10.25 and 19.75, so the outlier bounds (3 * IQR) are -18.25 and 48.25.
register_case(
    "amount_outliers",
    [(9, "Sin Clasificar", D("48.26"), D("-18.25"), D("48.25"))],
    expenses_raw=[
        *[
            make_expense(expense_id, amount_raw=str(amount), expense_type=None)
            for expense_id, amount in enumerate(
                [-18.25, 0, 10, 11, 15, 15, 19, 20, 48.25, 48.26]
            )
        ],
        *[make_expense()] * 3,
    ],
)

register_case(
    "suggest_cost_centers",
    [
        (1, "A", "x", "C2", "area_and_type"),
        (2, "A", None, "C3", "area"),
        (3, "B", "x", "K1", "catalog"),
        (4, None, "x", "9999-Desconocido", "none"),
    ],
    expenses_raw=[
        make_expense(
            expense_id,
            area_id=area_id,
            expense_type=expense_type,
            cost_center=cost_center,
        )
        for expense_id, area_id, expense_type, cost_center in [
            *[
                (1, "A", "x", None),
                (2, "A", None, " "),
                (3, "B", "x", ""),
                (4, None, "x", None),
            ],
            *[
                (0, "A", "x", "C3"),
                (0, "A", "x", "C2"),
                (0, "A", "y", "C3"),
                (0, "A", None, "C1"),
                (0, None, "x", "C9"),
            ],
        ]
    ],
    areas=[
        area("B", main_cost_center=cost_center) for cost_center in (" ", "K2", "K1")
    ],
)

register_case(
    "repeated_uploads",
    [("B.csv", "B.csv", 2, 3), ("a.csv", "B.csv", 2, 3)],
    csv_expenses=[
        *make_file_lines("a.csv", "x", "", "y"),
        {"file_name": "B.csv", "line_no": 1, "line_text": "another header"},
        *make_file_lines("B.csv", "x", "", "y")[1:],
        *make_file_lines("reordered.csv", "y", "", "x"),
        *make_file_lines("no blank.csv", "x", "y"),
        *make_file_lines("bare 1.csv"),
        *make_file_lines("bare 2.csv"),
    ],
)

EXPENSE_TYPE_TABLES = {
    "expenses_raw": [
        *[
            make_monthly_expense("A", 1, 1, expense_type=None),
            make_monthly_expense("B", 2, 3, expense_type=None),
            make_monthly_expense("B", 1, 5, expense_type="Parts"),
        ],
        *[
            make_monthly_expense("B", 1, None),
            make_monthly_expense("B", 1, -1, expense_type="parts"),
            make_monthly_expense("C", 1, 2),
            make_monthly_expense("D", 4, 6),
            make_monthly_expense("X", 1, 9),
        ],
    ],
    "areas": [
        area("A", "Zone"),
        area("A", "Zone"),
        area("B", "Zone"),
        area("C"),
        area("D", "Área"),
    ],
}
ORDERED_REPORT_ROWS = [
    ("Zone", 1, "Parts", 5),
    ("Zone", 1, "Sin Clasificar", 5),
    ("Zone", 1, "parts", -1),
    ("Zone", 1, "Travel", None),
    ("Área", 2, "Travel", 6),
    (None, 1, "Travel", 2),
]
register_case("spend_by_type", ORDERED_REPORT_ROWS, **EXPENSE_TYPE_TABLES)
register_case(
    "sorted_spend_report",
    [(row_number, *row) for row_number, row in enumerate(ORDERED_REPORT_ROWS, 1)],
    **EXPENSE_TYPE_TABLES,
)

# One row in sixteen is 6.25%, which rounds away from zero.
register_case(
    "issue_rates",
    [
        ("null_cost_center", 1, D("6.3")),
        ("null_expense_type", 1, D("6.3")),
        ("missing_approver", 2, D("12.5")),
        ("unparsed_short_date", 15, D("93.8")),
        ("unparsed_date", 2, D("12.5")),
        ("formatted_amount", 1, D("6.3")),
        ("repeated_id", 3, D("18.8")),
    ],
    expenses_raw=[
        {"expense_id": 0},
        make_expense(
            0, "5/3/24", "1,5", cost_center=" ", expense_type="", approver="Pending"
        ),
        *[
            make_expense(expense_id, amount_raw="1", approver="PENDING")
            for expense_id in range(14)
        ],
    ],
)

register_case(
    "key_uniqueness",
    [
        ("expenses_raw", 4, 0, 2, 1, False),
        ("areas", 2, 0, 2, 0, True),
        ("budget", 4, 3, 1, 0, False),
    ],
    expenses_raw=[make_expense(expense_id) for expense_id in (1, 1, 1, 2)],
    areas=[area("A"), area("a")],
    budget=[
        make_budget_row("A", 1, 1),
        make_budget_row("A", None, 1),
        *[make_budget_row(None, 1, 1)] * 2,
    ],
)

register_case(
    "expense_exceptions",
    [
        (1, None, None, None, True, True, False, True),
        *[(2, "A01", "2024-01-15", "-0.005", False, False, True, False)] * 2,
        (3, "a01", "2024-01-15", "$100.00", False, False, False, True),
    ],
    expenses_raw=[
        {"expense_id": 1},
        *[make_expense(2, amount_raw="-0.005")] * 2,
        make_expense(3, area_id="a01"),
        make_expense(4, amount_raw="-0.004", cost_center=None, approver=None),
    ],
    areas=[area("A01"), area("A01")],
)

register_case(
    "area_quality_scorecard",
    [("A01", 3, 1, 0, 1, 1, 0, 1, 1, D("33.3")), (None, 1, 1, 1, 1, 0, 1, 0, 0, 0)],
    expenses_raw=[
        make_expense(amount_raw=None),
        make_expense(amount_raw="N/A", cost_center="  "),
        make_expense(amount_raw="-1", approver="Pending"),
        {"expense_id": 1},
    ],
)

register_case(
    "value_shape_profile",
    [
        ("date_raw", "99/AAA/9999", 2, 1),
        ("date_raw", None, 1, 0),
        ("amount_raw", " $9,999", 2, 2),
        ("amount_raw", "AñA", 1, 0),
    ],
    expenses_raw=[
        make_expense(1, "05/Abr/2024", " $1,234"),
        make_expense(2, "31/Abr/2024", " $0,000"),
        make_expense(3, None, "año"),
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("by_hand")

    def run_query(name: str):
        return to_multiset(
            all_queries()[name](spark, str(write_tables(root / name, CASES[name][0])))
        )

    with running_ahead(
        get_selected_names(request, test_the_result_is_as_worked_out), run_query
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", CASES)
def test_the_result_is_as_worked_out(name, results):
    assert results[name].result() == to_multiset(CASES[name][1])
