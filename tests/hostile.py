"""Synthetic edge-case rows, some deliberately corrupted, to append to the clean sample tables.

They add nulls, ties, extreme values and malformed lines, and skew a third of each table onto a single key.
"""

from tests.support import (
    area,
    make_budget_row,
    make_delivery,
    make_expense,
    make_file_lines,
    make_budget_patch,
)

_VALID_LINE = '7,2024-02-03,B01,Name,CC,Type,"Vendor, Inc.","$1,000.00",Someone'


def with_edge_case_rows(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    skew_counts = {name: len(rows) // 2 for name, rows in tables.items()}
    edge_case_rows = {
        "areas": [
            area("Z1", "Twin", None),
            area("Z1", "Twin", "North"),
            area("Z2", "Twin", None, main_cost_center="  "),
            area("Z3", None, None, main_cost_center="CC-Z3"),
            area("", "Empty id"),
            *[area("A02", "Repeated", "South")] * skew_counts["areas"],
        ],
        "budget": [
            make_budget_row("Z1", 1, "0.01"),
            make_budget_row("Z1", 4, None),
            make_budget_row("Z1", 7, "-3"),
            make_budget_row("Z2", 1, "0"),
            make_budget_row("Z2", 5, "100"),
            make_budget_row("Z2", 6, "0", currency="usd"),
            make_budget_row("Z3", 13, "5"),
            make_budget_row("Z3", -2, "5"),
            make_budget_row("Z3", None, "5"),
            make_budget_row(None, 1, "5"),
            make_budget_row(None, None, None),
            *[make_budget_row("A03", 3, "10.50")] * skew_counts["budget"],
        ],
        "expenses_raw": [
            make_expense(-(2**63), area_id="Z1", amount_raw="99,999,999.994"),
            make_expense(2**63 - 1, area_id="Z1", date_raw="30/Abr/2024"),
            make_expense(3, area_id="Z1", date_raw="1/7/1999", amount_raw="-1.005"),
            make_expense(4, area_id="Z2", amount_raw="N/A", cost_center=None),
            make_expense(
                5, area_id="Z3", cost_center=" ", expense_type=None, vendor=None
            ),
            make_expense(
                6, area_id=None, approver="Pendiente de Aprobación", cost_center=""
            ),
            make_expense(
                7, area_id="", vendor="", expense_type="", date_raw="31-dec-69"
            ),
            make_expense(8, vendor="\U0001f9fe", date_raw="1/1/70", area_label="Twin"),
            make_expense(8, area_id=" z3", area_label="Twin"),
            make_expense(8, area_id="Z7", area_label="twin "),
            make_expense(8, area_id=None, area_label="EMPTY ID"),
            {"expense_id": 9},
            {"expense_id": 10},
            *[make_expense(0, date_raw="2024-03-05", approver=None, cost_center=None)]
            * skew_counts["expenses_raw"],
        ],
        "budget_patches": [
            make_budget_patch(1, "2024-05-01", "Z2", 5, None),
            make_budget_patch(2, "2024-05-01", "Z2", 5, "150"),
            make_budget_patch(3, "2024-05-01", None, 5, "1"),
            make_budget_patch(4, "2024-05-01", "Z9", 13, "1"),
            *[
                make_budget_patch(99 - n, f"2024-03-{1 + n // 2:02d}", "A01", 3, n)
                for n in range(skew_counts["budget_patches"])
            ],
        ],
        "expense_feed": [
            make_delivery(
                1, "2024-05-01", area_id="Z2", date_raw="2024-05-01", amount_raw="100"
            ),
            make_delivery(
                3, "2024-05-01", area_id="Z2", date_raw="2024-05-01", amount_raw="-50"
            ),
            make_delivery(
                2, "2024-05-01", area_id="Z2", date_raw="2023-05-01", amount_raw="0.01"
            ),
            make_delivery(4, "2024-03-31T23:59:59", area_id=None),
            make_delivery(5, "2024-04-01T00:00:00", area_id="Z8", amount_raw=None),
            *[
                make_delivery(
                    100 + n,
                    "2024-03-04",
                    expense_id=0,
                    date_raw="2024-03-04",
                    amount_raw=str(n * 40 - 1000),
                )
                for n in range(skew_counts["expense_feed"])
            ],
        ],
        "csv_expenses": [
            *make_file_lines("only header.csv"),
            *make_file_lines(
                "broken.csv",
                " \t",
                '1,"open',
                _VALID_LINE + ',"',
                _VALID_LINE + ',,"x',
                "9" * 20 + _VALID_LINE,
            ),
            *make_file_lines("large.csv", *[_VALID_LINE] * skew_counts["csv_expenses"]),
            *make_file_lines("pair a.csv", "x", "y"),
            *make_file_lines("pair b.csv", "y", "x"),
            {"file_name": "pair c.csv", "line_no": 5, "line_text": "x"},
            {"file_name": "pair c.csv", "line_no": 900_000, "line_text": "y"},
        ],
        "csv_budget": make_file_lines(
            "odd.csv",
            ",,,,,",
            "B01,,,+007, 1e2 ,",
            "B01,,,100,1,",
            'B01,,,1,"1,0",',
            "B01,,,1.0,1,",
        ),
        "csv_areas": make_file_lines(
            "odd.csv",
            "NULL,a,b,c,d,e",
            "B01,a,b,c,d," + "\U0001f9fe" * 5,
            "B01,a,b,c,d,toolong",
        ),
    }
    return {name: rows + edge_case_rows[name] for name, rows in tables.items()}
