"""Forecast next week's deaths per country with one linear model pooled over all countries.

The model is fitted on a log scale so that small and large countries have similar weight. Its
features are three weekly lags of deaths, cases, and the deaths those cases imply at the country's
cumulative case fatality ratio.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import calendar_window, week_start
from tallyhouse.scratch import checkpoint

_LOOKBACK_WEEKS = 3
# Just enough regularization to keep the fit well defined when features are collinear.
_RIDGE_PENALTY = 1e-4
# The log of an 18-digit count; caps extreme extrapolations so they stay finite.
_MAX_LOG_COUNT = 41.5


def forecast_deaths(series: DataFrame, test_from: date) -> DataFrame:
    """Train on the weeks before ``test_from`` and forecast mean daily deaths for the other weeks.

    Each forecast uses only earlier weeks. ``baseline_deaths`` is the previous week's value.
    """
    examples = checkpoint(_build_weekly_features(series))
    is_training = F.col("week_start") < test_from
    log_prediction = _fit(examples.filter(is_training))
    test_df = examples.filter(~is_training)
    log_deaths = F.least(F.greatest(log_prediction, F.lit(0.0)), F.lit(_MAX_LOG_COUNT))
    return test_df.withColumn("predicted_deaths", F.expm1(log_deaths)).drop("features")


def _build_weekly_features(series: DataFrame) -> DataFrame:
    """Build lag features for each country and week with data in that week and the three before."""
    week_window = calendar_window(["country_code"], "week_start")
    weeks = series.groupBy(
        "country_code", week_start("date_reported").alias("week_start")
    ).agg(F.avg("new_deaths").alias("deaths"), F.avg("new_cases").alias("cases"))
    preceding_window = week_window.rowsBetween(Window.unboundedPreceding, -1)
    fatality_ratio = F.sum("deaths").over(preceding_window) / (
        F.sum("cases").over(preceding_window) + 1
    )
    features = []
    for lag in range(1, _LOOKBACK_WEEKS + 1):
        deaths, cases = (
            F.lag(name, lag).over(week_window) for name in ("deaths", "cases")
        )
        features += [deaths, cases, cases * fatality_ratio]
    lookback_days = F.datediff(
        "week_start", F.lag("week_start", _LOOKBACK_WEEKS).over(week_window)
    )
    examples = weeks.select(
        "country_code",
        "week_start",
        F.col("deaths").alias("actual_deaths"),
        F.lag("deaths").over(week_window).alias("baseline_deaths"),
        F.array(*map(F.log1p, features)).alias("features"),
        (lookback_days == 7 * _LOOKBACK_WEEKS).alias("is_unbroken"),
    )
    return examples.filter("is_unbroken").drop("is_unbroken")


def _fit(train_df: DataFrame) -> Column:
    """Return the fitted ln(1 + deaths) expression, using the baseline if ``train_df`` is empty."""
    if train_df.isEmpty():
        return F.log1p("baseline_deaths")
    labelled = train_df.select(
        array_to_vector("features").alias("features"),
        F.log1p("actual_deaths").alias("label"),
    )
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(labelled)
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
