"""Safe arithmetic: undefined results are null rather than NaN, infinity or an error."""

import math
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOGARITHMS = {"ln": F.ln, "log1p": F.log1p, "log10": F.log10}


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def log_scale(value: Column, kind: Literal["ln", "log1p", "log10"] = "ln") -> Column:
    """Return the logarithm, or null for values outside its domain."""
    return _LOGARITHMS[kind](finite(value))


def rate_per_time(amount: Column, duration: Column) -> Column:
    """Divide an amount by a signed duration, returning null if the duration is zero."""
    return finite(F.try_divide(amount, finite(duration)))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def threshold_label(score: Column, cutoff: float | Column) -> Column:
    """Return 1 if the score is strictly above the cutoff, else 0. Null if null or non-finite."""
    return (finite(score) > cutoff).cast("int")
