"""Invariants for queries with no exact reference SQL. Each invariant is a SQL query that returns violating rows."""

from pathlib import Path

import pyarrow as pa

from spendlens.queries.crosscheck import expand_placeholders
from tests.support import run_sql


def symmetric_difference_sql(actual_sql: str, expected_sql: str) -> str:
    return f"(({actual_sql}) EXCEPT ALL ({expected_sql})) UNION ALL (({expected_sql}) EXCEPT ALL ({actual_sql}))"


def violations_sql(condition: str, relation: str = "result") -> str:
    return f"FROM {relation} WHERE ({condition}) IS NOT TRUE"


_AMOUNTS = "(FROM {clean_values} WHERE amount IS NOT NULL)"
_VENDOR_ROWS = "(SELECT vendor, count(*) AS n FROM expenses_raw WHERE vendor IS NOT NULL GROUP BY ALL)"
_COLUMN_COUNTS = """(
    SELECT column_name, count(*) AS n, count(DISTINCT value) AS different
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM expenses_raw) ON COLUMNS(*) INTO NAME column_name VALUE value)
    GROUP BY ALL)"""
_PERIOD_VENDORS = """(
    SELECT area_id, quarter(expense_date) AS period, count(*) AS n, count(DISTINCT vendor) AS different
    FROM {clean_values} WHERE area_id IS NOT NULL AND vendor IS NOT NULL AND expense_date IS NOT NULL
    GROUP BY area_id, ROLLUP (period))"""

INVARIANTS = {
    "clean_expenses": [
        symmetric_difference_sql(
            "SELECT * EXCLUDE (expense_uid) FROM result", "FROM {clean_values}"
        ),
        symmetric_difference_sql(
            "SELECT expense_uid, expense_id, expense_date FROM result",
            "FROM {assign_row_ids}",
        ),
    ],
    "approx_distinct_counts": [
        violations_sql(
            "non_null_count = n AND abs(approx_distinct - different) <= greatest(0.05 * different, 2)",
            f"result LEFT JOIN {_COLUMN_COUNTS} USING (column_name)",
        )
    ],
    "approx_amount_quantiles": [
        symmetric_difference_sql(
            "SELECT expense_type, amount_count FROM result",
            f"SELECT expense_type, count(*) FROM {_AMOUNTS} GROUP BY ROLLUP (expense_type)",
        ),
        violations_sql("p50 <= p90 AND p90 <= p99"),
        f"""SELECT result.expense_type
            FROM result JOIN {_AMOUNTS} AS e ON coalesce(result.expense_type = e.expense_type, true)
            GROUP BY ALL
            HAVING count_if(amount < p90) > 0.901 * count(*) OR count_if(amount <= p90) < 0.899 * count(*) - 1""",
    ],
    "approx_frequent_vendors": [
        violations_sql(
            "abs(approx_rows - n) <= 0.001 * total_rows AND n >= 0.004 * total_rows",
            f"result LEFT JOIN {_VENDOR_ROWS} USING (vendor)",
        ),
        f"""FROM {_VENDOR_ROWS} ANTI JOIN result USING (vendor)
            WHERE n >= (SELECT count(vendor) / 200 FROM expenses_raw)""",
    ],
    "approx_vendor_counts_by_period": [
        violations_sql(
            "row_count = n AND abs(approx_vendors - different) <= greatest(0.05 * different, 2)",
            f"""result FULL JOIN {_PERIOD_VENDORS} AS v
                ON result.area_id = v.area_id AND quarter IS NOT DISTINCT FROM period""",
        )
    ],
    "clipped_amount_baseline": [
        symmetric_difference_sql(
            "SELECT expense_type, amount_count FROM result",
            f"SELECT expense_type, count(*) FROM {_AMOUNTS} GROUP BY ALL",
        ),
        violations_sql("kept_count BETWEEN 1 AND amount_count"),
        violations_sql(
            "greatest(max_kept - avg_amount, avg_amount - min_kept) <= 3 * coalesce(stddev_amount, 0) + 1e-6"
        ),
    ],
    "audit_sample": [
        """SELECT expense_id, area_id, vendor, amount FROM result
           EXCEPT ALL SELECT expense_id, area_id, vendor, amount FROM {clean_values} WHERE amount > 0""",
        violations_sql(
            "abs(inclusion_probability - least(amount / mean / 100, 1)) < 1e-9",
            "result, (SELECT avg(amount) AS mean FROM {clean_values} WHERE amount > 0)",
        ),
    ],
    "vendor_name_clusters": [
        symmetric_difference_sql(
            "SELECT vendor, row_count FROM result", f"FROM {_VENDOR_ROWS}"
        ),
        """SELECT canonical_vendor FROM result GROUP BY canonical_vendor, spellings
           HAVING count(*) <> spellings OR first(vendor ORDER BY row_count DESC, vendor) <> canonical_vendor""",
    ],
    "score_unusual_expenses": [
        symmetric_difference_sql(
            "SELECT expense_id, vendor, amount FROM result",
            "SELECT expense_id, vendor, amount FROM {clean_values}",
        ),
        "FROM result QUALIFY audit_rank <> row_number() OVER (ORDER BY score DESC, audit_rank)",
        violations_sql("score >= 0 AND (score > 0) = (main_reason IS NOT NULL)"),
    ],
    "detect_misread_values": [
        violations_sql(
            "read_as <> proposed_value AND confidence > 0.5 AND confidence <= 1"
        ),
        """SELECT expense_id, raw_value FROM result
           EXCEPT ALL SELECT expense_id, unnest([date_raw, amount_raw]) FROM expenses_raw""",
    ],
    "predict_expense_type": [
        symmetric_difference_sql(
            "SELECT expense_id, vendor, amount_raw, expense_type, row_role FROM result",
            """SELECT expense_id, vendor, amount_raw, expense_type, if(expense_type IS NULL, 'unlabelled', 'holdout')
               FROM expenses_raw WHERE expense_type IS NULL OR expense_id % 5 = 0""",
        ),
        violations_sql(
            "predicted_type IN (SELECT expense_type FROM expenses_raw WHERE expense_id % 5 <> 0)"
        ),
        violations_sql("confidence BETWEEN 0 AND 1"),
    ],
    "forecast_fourth_quarter": [
        symmetric_difference_sql(
            "SELECT area_id, third_quarter_actual, fourth_quarter_actual FROM result",
            f"""SELECT area_id, sum(if(quarter(expense_date) = 3, amount, 0)),
                    sum(if(quarter(expense_date) = 4, amount, 0))
                FROM {_AMOUNTS} WHERE area_id IS NOT NULL AND year(expense_date) = 2024
                GROUP BY ALL HAVING min(quarter(expense_date)) < 4""",
        ),
        violations_sql("isfinite(forecast)"),
    ],
    "predict_overspend_risk": [
        symmetric_difference_sql(
            "SELECT area_id, quarter_budget, spent_so_far, went_over FROM result",
            """SELECT area_id, sum(month_budget), sum(month_actual) FILTER (month_num < 12),
                   sum(month_actual) > sum(month_budget)
               FROM {year_to_date_variance} WHERE month_num > 9 GROUP BY ALL HAVING sum(month_budget) > 0""",
        ),
        violations_sql("risk BETWEEN 0 AND 1"),
    ],
    "area_peer_groups": [
        symmetric_difference_sql(
            "SELECT area_id, row_count FROM result",
            "SELECT area_id, count(*) FROM expenses_raw SEMI JOIN areas USING (area_id) GROUP BY ALL",
        ),
        violations_sql("peer_group BETWEEN 0 AND 5 AND distance BETWEEN 0 AND sqrt(2)"),
    ],
}


def find_invariant_violations(
    query_name: str, result: pa.Table, data_dir: Path
) -> list[tuple[str, list[dict]]]:
    """Return each invariant that the query result violates, with up to three violating rows."""
    violations = {
        invariant: run_sql(data_dir, expand_placeholders(invariant), result=result)
        for invariant in INVARIANTS[query_name]
    }
    return [
        (invariant, rows[:3].to_pylist())
        for invariant, rows in violations.items()
        if rows.num_rows
    ]
