"""Build and write the star schema tables."""

from pyspark.sql import DataFrame

from spendlens.operators import star
from spendlens.sources.namespace import Namespace

SPENDING_FACT = "fact_spending"
BUDGET_FACT = "fact_budget"
DATE_DIMENSION = "dim_date"
AREA_DIMENSION = "dim_area"


def build_star_schema(
    namespace: Namespace,
    expenses_df: DataFrame,
    budget_df: DataFrame,
    areas_df: DataFrame,
) -> None:
    """Overwrite both fact tables and both dimension tables."""
    namespace.replace_all(
        {
            SPENDING_FACT: star.spending_fact(expenses_df),
            BUDGET_FACT: star.budget_fact(budget_df),
            AREA_DIMENSION: star.area_dimension(areas_df),
        }
    )
    namespace.replace(
        DATE_DIMENSION, star.date_dimension(namespace.table(SPENDING_FACT))
    )


def spending_by_date(namespace: Namespace) -> DataFrame:
    """Return the spending fact table joined to the date dimension."""
    fact_df = namespace.table(SPENDING_FACT)
    dates_df = namespace.table(DATE_DIMENSION)
    return fact_df.join(dates_df, "expense_date").select(
        *fact_df.columns, *dates_df.drop("expense_date").columns
    )
