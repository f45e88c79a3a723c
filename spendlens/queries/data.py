"""Input tables for queries, including the ledger at different stages of cleaning."""

from pyspark.sql import DataFrame

from spendlens.operators.cleaning import clean_values, fill_labels, parse_money
from spendlens.schemas import EXPENSES_RAW
from spendlens.sources.inputs import Inputs


class QueryInputs(Inputs):
    """``Inputs`` with the ledger cleaned on the fly."""

    @property
    def expenses(self) -> DataFrame:
        """Expenses with dates and amounts parsed and missing labels filled."""
        return clean_values(self.expenses_raw)

    @property
    def amounts(self) -> DataFrame:
        """Expenses with amounts parsed and missing labels filled, for queries that do not need dates."""
        return fill_labels(parse_money(self.expenses_raw))

    @property
    def spread_expenses(self) -> DataFrame:
        """``expenses`` partitioned across all cores, even from one small file, for queries that write every row."""
        return clean_values(self.spread(EXPENSES_RAW, self.expenses_raw))
