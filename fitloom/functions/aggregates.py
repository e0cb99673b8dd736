"""Metrics and statistics for `agg`. All use map-side aggregation and scale to any group size."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.columns import ColumnOrName, column
from fitloom.functions.numbers import clip

# Probabilities are clipped to [epsilon, 1 - epsilon] before taking logarithms.
PROBABILITY_EPSILON = 1e-7


def mae(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Mean absolute error."""
    return F.avg(F.abs(column(label) - column(prediction)))


def mse(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Mean squared error."""
    error = column(label).cast("double") - column(prediction)
    return F.avg(error * error)


def rmse(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Root mean squared error."""
    return F.sqrt(mse(label, prediction))


def rmsle(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Root mean squared logarithmic error; negative values are clipped to 0."""
    return rmse(F.log1p(clip(label, 0.0)), F.log1p(clip(prediction, 0.0)))


def r_squared(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Coefficient of determination (R-squared); null for a constant label."""
    return 1 - F.try_divide(mse(label, prediction), F.pow(deviation(label), 2))


def accuracy(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Fraction of rows whose predicted class matches the label."""
    return F.avg((column(label) == column(prediction)).cast("double"))


def log_loss(label: ColumnOrName, probability: ColumnOrName) -> Column:
    """Binary cross-entropy of a 0/1 label and the predicted probability of class 1."""
    probability = column(probability)
    return _mean_negative_log_likelihood(
        F.when(column(label) == 1, probability).otherwise(1 - probability)
    )


def categorical_log_loss(label: ColumnOrName, probabilities: ColumnOrName) -> Column:
    """Cross-entropy of a 0-based class label and an array of per-class probabilities."""
    return _mean_negative_log_likelihood(
        F.get(column(probabilities), column(label).cast("int"))
    )


def _mean_negative_log_likelihood(probability: Column) -> Column:
    return F.avg(
        -F.log(clip(probability, PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON))
    )


def confusion_counts(label: ColumnOrName, is_positive: ColumnOrName) -> list[Column]:
    """Confusion matrix counts `tp`, `fp`, `tn` and `fn` of a 0/1 label and a boolean prediction."""
    actual = column(label) == 1
    predicted = column(is_positive)
    return [
        F.count_if(predicted & actual).alias("tp"),
        F.count_if(predicted & ~actual).alias("fp"),
        F.count_if(~predicted & ~actual).alias("tn"),
        F.count_if(~predicted & actual).alias("fn"),
    ]


def deviation(value: ColumnOrName, sample: bool = False) -> Column:
    """Standard deviation; exactly 0, with no floating-point noise, unless two values differ."""
    value = column(value)
    stddev = F.stddev_samp(value) if sample else F.stddev_pop(value)
    return F.when(F.min(value) < F.max(value), stddev).otherwise(0.0)


def pearson(x: ColumnOrName, y: ColumnOrName, min_stddev: float = 0.0) -> Column:
    """Pearson correlation over the rows where both values are non-null.

    Null if either column is constant or has a standard deviation below `min_stddev` on those rows.
    """
    x, y = column(x), column(y)
    x_stddev = deviation(F.when(y.isNotNull(), x))
    y_stddev = deviation(F.when(x.isNotNull(), y))
    correlation = F.try_divide(F.covar_pop(x, y), x_stddev * y_stddev)
    return F.when(F.least(x_stddev, y_stddev) >= min_stddev, correlation)
