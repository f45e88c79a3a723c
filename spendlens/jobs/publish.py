"""Publish reports as catalog views over the stored tables, and serve dashboard data from them."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs.clean import LEDGER
from spendlens.operators import reports, variance
from spendlens.schemas import AREAS, BUDGET
from spendlens.sources.namespace import Namespace
from spendlens.sources.scratch import materialize

QUARTERLY_VIEW = "variance_by_quarter"
MONTHLY_VIEW = "variance_by_month"

_VIEW_DEFINITIONS = {
    QUARTERLY_VIEW: variance.QUARTERLY_VARIANCE,
    MONTHLY_VIEW: variance.MONTHLY_VARIANCE,
}


def publish_report(namespace: Namespace, view: str) -> None:
    """Create ``QUARTERLY_VIEW`` or ``MONTHLY_VIEW``. The view reflects later table changes without republishing."""
    tables = {"expenses": LEDGER, "budget": BUDGET.name, "areas": AREAS.name}
    qualified_names = {
        placeholder: namespace.qualified(table) for placeholder, table in tables.items()
    }
    namespace.publish_view(view, _VIEW_DEFINITIONS[view].format(**qualified_names))


class Dashboard:
    """Data source for a dashboard with a quarter selector, a grid and a bar chart.

    The quarterly view named ``view`` is materialized once in shared scratch space. Switching quarters
    therefore does not rescan the ledger, and the selector, grid and chart all read the same snapshot.
    """

    def __init__(self, spark: SparkSession, view: str):
        self._spark = spark
        self._view = view
        self.refresh()

    def refresh(self) -> None:
        """Materialize the view again to pick up changes to its source tables."""
        self._report = materialize(self._spark.table(self._view))

    def quarters(self) -> list[int]:
        """Return the available quarters (at most four) in ascending order."""
        return [
            row.quarter for row in reports.available_quarters(self._report).collect()
        ]

    def default_quarter(self) -> int | None:
        """Return the first available quarter, or ``None`` if the report is empty."""
        return min(self.quarters(), default=None)

    def rows(self, quarter: int | None) -> DataFrame:
        """Return the grid data: all report rows for the given quarter."""
        return reports.quarter_slice(self._report, quarter)

    def series(self, quarter: int | None) -> DataFrame:
        """Return the chart data: area name and variance for the given quarter."""
        return reports.variance_series(self._report, quarter)
