"""The exact binomial test as a column expression."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    factorial,
    greatest,
    lit,
    log,
    sequence,
    sqrt,
    when,
)

# Terms beyond this many standard deviations into the tail are negligible in double precision.
_TAIL_DEVIATIONS = 12


def lower_tail_p_value(events: Column, trials: Column, rate: float) -> Column:
    """Return the one-sided p-value for the null hypothesis that the true rate is >= ``rate``.

    This is P(X <= events) for X ~ Binomial(trials, rate), or 1 if events exceed the expected count.
    It is at most d exactly when the Clopper-Pearson upper bound at level 1 - d is at most ``rate``.
    """
    log_last_term = (
        _log_factorial(trials)
        - _log_factorial(events)
        - _log_factorial(trials - events)
        + events * math.log(rate)
        + (trials - events) * math.log1p(-rate)
    )
    tail_width = ceil(_TAIL_DEVIATIONS * (sqrt(trials * rate) + 1))
    # Use Horner's rule to compute the tail sum as a multiple of the last term.
    relative_sum = aggregate(
        sequence(greatest(events - tail_width, lit(0)), events),
        lit(0.0),
        lambda acc, k: 1 + acc * k * (1 - rate) / ((trials - k + 1) * rate),
    )
    return when(events <= trials * rate, exp(log_last_term) * relative_sum).otherwise(
        1.0
    )


def _log_factorial(n: Column) -> Column:
    x = n.cast("double")
    stirling = (x + 0.5) * log(x) - x + math.log(2 * math.pi) / 2
    correction = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return when(n <= 20, log(factorial(n.cast("int")))).otherwise(stirling + correction)
