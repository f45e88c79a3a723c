"""Forecast Q4 spending and the risk of closing the quarter over budget.

Both models are trained on earlier quarters of the same year, using the same features as for Q4.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.money import null_to_zero, total, sum_or_zero
from spendlens.operators.overspend import monthly_budget_vs_actual
from spendlens.operators.periods import (
    actuals_by_period,
    budget_by_period,
    filter_by_year,
    require_present,
    with_period,
)
from spendlens.plans.ordering import running_sum
from spendlens.schemas import AREA_QUARTER, BUDGET_YEAR
from spendlens.sources.scratch import materialize

LAST_QUARTER = 4

# An outlier quarter can shift an area's run rate from its quarterly median by at most this fraction.
_MAX_SPIKE_INFLUENCE = 0.25

# The budget is clamped to within this many standard errors of the area's run rate.
_PLAN_TOLERANCE = 2.0

# Caps the seasonal increase or decrease implied by the budget.
_MAX_SEASONAL_FACTOR = 1.5

# Clamp range for quarterly budget utilization after two months. More extreme values add no signal.
_USED_SHARE_RANGE = (0.0, 1.5)


def forecast_fourth_quarter(
    expenses: DataFrame, budget: DataFrame, year: int = BUDGET_YEAR
) -> DataFrame:
    """Return Q3 and Q4 actuals and a Q4 ``forecast`` for each area with spending by the end of September.

    The forecast is a weighted average of the area's run rate and its budget. The weight is fitted by
    linear regression on Q2 and Q3.
    """
    quarters = materialize(_build_forecast_features(expenses, budget, year))
    # Variance grows roughly in proportion to spending, so weight samples to stop large areas dominating the fit.
    train_df = quarters.filter(
        (F.col("quarter") < LAST_QUARTER) & (F.col("plan") != F.col("pace"))
    ).select(
        array_to_vector(F.array(F.col("plan") - F.col("pace"))).alias("features"),
        (F.col("actual") - F.col("pace")).alias("label"),
        (1 / (1 + F.abs("pace") + F.abs("plan"))).alias("weight"),
    )
    plan_weight = 0.5
    if not train_df.isEmpty():
        regression = LinearRegression(
            fitIntercept=False, weightCol="weight", solver="normal"
        )
        plan_weight = min(
            max(round(regression.fit(train_df).coefficients[0], 6), 0.0), 1.0
        )
    return quarters.filter(F.col("quarter") == LAST_QUARTER).select(
        "area_id",
        F.col("previous_actual").alias("third_quarter_actual"),
        F.col("actual").alias("fourth_quarter_actual"),
        F.round(
            F.col("pace") + (F.col("plan") - F.col("pace")) * float(plan_weight), 2
        ).alias("forecast"),
    )


def compute_forecast_mae(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the forecast and of a naive baseline that repeats Q3."""
    actual = F.col("fourth_quarter_actual").cast("double")
    return forecasts.agg(
        F.count("*").alias("areas"),
        F.avg(F.abs(actual - F.col("forecast"))).alias("mean_absolute_error"),
        F.avg(F.abs(actual - F.col("third_quarter_actual"))).alias("baseline_error"),
    )


def predict_overspend_risk(
    expenses: DataFrame, budget: DataFrame, year: int = BUDGET_YEAR
) -> DataFrame:
    """Predict the ``risk`` of closing Q4 over budget, as of the end of November, for each area with a Q4 budget."""
    is_elapsed_month = F.col("month_num") % 3 != 0
    quarters = materialize(
        with_period(
            monthly_budget_vs_actual(expenses, budget, year), month_col="month_num"
        )
        .groupBy(AREA_QUARTER)
        .agg(
            total("month_budget").alias("quarter_budget"),
            sum_or_zero(F.when(is_elapsed_month, F.col("month_actual"))).alias(
                "spent_so_far"
            ),
            (total("month_actual") > total("month_budget")).alias("went_over"),
        )
        .filter(F.col("quarter_budget") > 0)
    )
    utilization = _clamp(
        (F.col("spent_so_far") / F.col("quarter_budget")).cast("double"),
        *map(F.lit, _USED_SHARE_RANGE)
    )
    # The cubic term lets risk rise steeply near full utilization; small budgets are less predictable.
    log_budget = F.log10("quarter_budget")
    features = [utilization, utilization**3, log_budget, utilization * log_budget]
    train_df = quarters.filter(F.col("quarter") < LAST_QUARTER)
    # Training needs both classes; otherwise fall back to scaled budget utilization.
    has_both_classes = train_df.agg(F.min("went_over") != F.max("went_over")).first()[0]
    risk = (
        _fit_logistic_regression(train_df, features, F.col("went_over"))
        if has_both_classes
        else utilization / _USED_SHARE_RANGE[1]
    )
    return (
        quarters.filter(F.col("quarter") == LAST_QUARTER)
        .drop("quarter")
        .withColumn("risk", F.round(risk, 9))
    )


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC for the model and for a budget utilization baseline."""
    scores = {
        "model": F.col("risk"),
        "share_spent": (F.col("spent_so_far") / F.col("quarter_budget")).cast("double"),
    }
    unpivoted = predictions.withColumns(scores).unpivot(
        "went_over", list(scores), "ranking", "score"
    )
    class_counts = unpivoted.groupBy("ranking", "score").agg(
        F.count_if("went_over").alias("over"),
        F.count_if(~F.col("went_over")).cast("double").alias("within"),
    )
    negatives_below = F.col("within_so_far") - F.col("within") / 2
    return (
        running_sum(
            class_counts, ["ranking"], ["score"], F.col("within"), "within_so_far"
        )
        .groupBy("ranking")
        .agg(
            F.try_divide(
                F.sum(F.col("over") * negatives_below), F.sum("over") * F.sum("within")
            ).alias("area_under_roc")
        )
    )


def _build_forecast_features(
    expenses: DataFrame, budget: DataFrame, year: int
) -> DataFrame:
    """Return ``actual`` and two estimates for each area-quarter with prior spending.

    ``pace`` is the run rate, scaled by the budget's seasonality. ``plan`` is the budget, clamped to a
    plausible range around ``pace``. Both use actuals from prior quarters only.
    """
    area_window = Window.partitionBy("area_id").orderBy("quarter")
    prior_window = area_window.rowsBetween(Window.unboundedPreceding, -1)
    median = F.percentile("actual", 0.5).over(prior_window)
    run_rate = _clamp_around(
        F.avg("actual").over(prior_window), median, _MAX_SPIKE_INFLUENCE * F.abs(median)
    )

    planned = F.col("planned").cast("double")
    seasonal_factor = F.coalesce(
        planned / F.avg(planned).over(prior_window), F.lit(1.0)
    )
    clamped_factor = _clamp(
        seasonal_factor, F.lit(1 / _MAX_SEASONAL_FACTOR), F.lit(_MAX_SEASONAL_FACTOR)
    )
    estimates = {
        "previous_actual": F.lag("actual").over(area_window),
        "pace": run_rate * clamped_factor,
        "standard_error": F.sqrt(F.sum("squares").over(prior_window))
        / (F.col("quarter") - 1),
    }
    plan = _clamp_around(
        F.coalesce(planned, "pace"),
        F.col("pace"),
        _PLAN_TOLERANCE * F.col("standard_error"),
    )
    return (
        _aggregate_area_quarters(expenses, budget, year)
        .withColumns(estimates)
        .filter(F.isnotnull("standard_error"))
        .select(*AREA_QUARTER, "actual", "previous_actual", "pace", plan.alias("plan"))
    )


def _aggregate_area_quarters(
    expenses: DataFrame, budget: DataFrame, year: int
) -> DataFrame:
    """Return ``actual``, ``squares`` (sum of squared amounts) and ``planned`` for all quarters of areas with spending."""
    valid_expenses = require_present(
        filter_by_year(expenses, year), ["area_id", "amount"]
    )
    actuals = actuals_by_period(
        valid_expenses, squares=F.sum(F.col("amount").cast("double") ** 2)
    )
    by_quarter = F.map_from_entries(
        F.collect_list(F.struct("quarter", F.struct("total_actual", "squares")))
    )
    # Extrapolate from the months that have an amount so a missing month does not understate the quarter.
    quarterly_budget = budget_by_period(
        budget.filter(F.col("budget_amount") > 0), planned=3 * F.avg("budget_amount")
    )
    return (
        actuals.groupBy("area_id")
        .agg(by_quarter.alias("by_quarter"))
        .withColumn("quarter", F.explode(F.sequence(F.lit(1), F.lit(LAST_QUARTER))))
        .withColumn("spent", F.col("by_quarter")[F.col("quarter")])
        .select(
            *AREA_QUARTER,
            null_to_zero("spent.total_actual").alias("actual"),
            "spent.squares"
        )
        .join(quarterly_budget, AREA_QUARTER, "left")
    )


def _fit_logistic_regression(
    df: DataFrame, features: list[Column], label: Column
) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression over ``features``."""
    vector = array_to_vector(F.array(*features))
    train_df = df.select(vector.alias("features"), label.cast("int").alias("label"))
    model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(train_df)
    log_odds = (
        sum(
            feature * float(weight)
            for feature, weight in zip(features, model.coefficients)
        )
        + model.intercept
    )
    return 1 / (1 + F.exp(-log_odds))


def _clamp(value: Column, lower: Column, upper: Column) -> Column:
    return F.least(F.greatest(value, lower), upper)


def _clamp_around(value: Column, center: Column, margin: Column) -> Column:
    return _clamp(value, center - margin, center + margin)
