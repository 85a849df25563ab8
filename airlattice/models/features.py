"""Feature expressions and regression helpers for the hourly models."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlattice.operators.sites import SITE_WINDOW, partition_by_site
from airlattice.runtime import cached
from airlattice.schemas import MAIN_INDEX_MAX

DAY_WINDOW = f"{SITE_WINDOW} ORDER BY day"

# Just enough regularization to keep the fit well defined with constant or collinear features.
_RIDGE_PENALTY = 1e-4


def with_adjacent_days(days: DataFrame) -> DataFrame:
    """Add ``day`` (epoch day) and ``around``: 72 values for the previous, current and next day.

    Any lag or lead of up to a day is then an array lookup instead of a window over hourly rows.
    """
    over_clause = f"OVER ({DAY_WINDOW})"
    null_day = "array_repeat(tinyint(NULL), 24)"
    previous_day, next_day = (
        f"if(abs({shift}(day) {over_clause} - day) = 1, {shift}(hours) {over_clause}, {null_day})"
        for shift in ("lag", "lead")
    )
    with_epoch_day = partition_by_site(days).selectExpr(
        "*", "unix_date(utc_day) AS day"
    )
    return with_epoch_day.selectExpr(
        "*", f"concat({previous_day}, hours, {next_day}) AS around"
    )


def value_at(offset: int) -> str:
    """Return SQL for the value ``offset`` hours (-24 to 24) from the row's hour, or null."""
    return f"int(around[hour_of_day + {24 + offset}])"


def usual_at(offset: int) -> str:
    """Return SQL for the ``usual`` daily profile's value ``offset`` hours from the row's hour."""
    return f"usual[(hour_of_day + {offset % 24}) % 24]"


def clamp_to_index_range(estimate: str) -> str:
    """Clamp an estimate to the main index's range."""
    return f"greatest(least({estimate}, {MAIN_INDEX_MAX}d), 0d)"


def fit_linear(samples: DataFrame, features: Sequence[str], label: str) -> str:
    """Fit a linear regression in one pass and return the prediction as a SQL expression.

    Null features are treated as 0. The prediction is 0 if ``samples`` is empty.
    """
    if samples.isEmpty():
        return "0d"
    estimator = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, fitIntercept=True
    )
    return _fit_to_sql(
        estimator, _build_training_data(samples, features, label), features
    )


def fit_logistic(samples: DataFrame, features: Sequence[str], label: str) -> str:
    """Fit a logistic regression and return the probability as a SQL expression."""
    with cached(_build_training_data(samples, features, label)) as training_data:
        positive_rate = training_data.selectExpr("coalesce(avg(label), 0)").first()[0]
        if positive_rate in (0, 1):
            return f"{positive_rate}d"
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=_RIDGE_PENALTY, tol=1e-3
        )
        return f"1 / (1 + exp(-{_fit_to_sql(estimator, training_data, features)}))"


def _build_training_data(
    samples: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    values = ", ".join(f"coalesce(double({feature}), 0d)" for feature in features)
    return samples.select(
        array_to_vector(F.expr(f"array({values})")).alias("features"),
        F.expr(f"double({label}) AS label"),
    )


def _fit_to_sql(
    estimator: Estimator, training_data: DataFrame, features: Sequence[str]
) -> str:
    model = estimator.fit(training_data)
    # Round to eight significant digits to remove summation-order noise, so reruns match exactly.
    terms = (
        f"{weight:.7e} * coalesce({f}, 0)"
        for weight, f in zip(model.coefficients, features)
    )
    return f"({model.intercept:.7e} + {' + '.join(terms)})"
