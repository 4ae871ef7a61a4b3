"""The standard normal distribution as native expressions, accurate to about double precision."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    least,
    lit,
    log,
    log1p,
    sequence,
    signum,
    sqrt,
    when,
)

_LOG_ROOT_TWO_PI = 0.5 * math.log(2 * math.pi)
_SERIES_LIMIT = 3.0
_NUM_TERMS = 60

# Numerator and denominator coefficients of algorithm AS 241 (Wichura 1988), highest power first.
_CENTRAL_COEFFICIENTS = (
    (
        2509.0809287301226727,
        33430.575583588128105,
        67265.770927008700853,
        45921.953931549871457,
        13731.693765509461125,
        1971.5909503065514427,
        133.14166789178437745,
        3.387132872796366608,
    ),
    (
        5226.495278852854561,
        28729.085735721942674,
        39307.89580009271061,
        21213.794301586595867,
        5394.1960214247511077,
        687.1870074920579083,
        42.313330701600911252,
        1.0,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        7.7454501427834140764e-4,
        0.0227238449892691845833,
        0.24178072517745061177,
        1.27045825245236838258,
        3.64784832476320460504,
        5.7694972214606914055,
        4.6303378461565452959,
        1.42343711074968357734,
    ),
    (
        1.05075007164441684324e-9,
        5.475938084995344946e-4,
        0.0151986665636164571966,
        0.14810397642748007459,
        0.68976733498510000455,
        1.6763848301838038494,
        2.05319162663775882187,
        1.0,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        2.01033439929228813265e-7,
        2.71155556874348757815e-5,
        0.0012426609473880784386,
        0.026532189526576123093,
        0.29656057182850489123,
        1.7848265399172913358,
        5.4637849111641143699,
        6.6579046435011037772,
    ),
    (
        2.04426310338993978564e-15,
        1.4215117583164458887e-7,
        1.8463183175100546818e-5,
        7.868691311456132591e-4,
        0.0148753612908506148525,
        0.13692988092273580531,
        0.59983220655588793769,
        1.0,
    ),
)


def _evaluate_rational(
    x: Column, coefficients: tuple[Sequence[float], Sequence[float]]
) -> Column:
    numerator, denominator = (
        reduce(lambda acc, c: acc * x + c, terms) for terms in coefficients
    )
    return numerator / denominator


def normal_density(z: Column) -> Column:
    """Return the standard normal probability density at ``z``."""
    return exp(-0.5 * z * z - _LOG_ROOT_TWO_PI)


def normal_quantile(p: Column) -> Column:
    """Return the standard normal quantile (inverse CDF) for ``0 < p < 1``."""
    offset = p - 0.5
    r = sqrt(-log(least(p, 1 - p)))
    tail = when(r <= 5, _evaluate_rational(r - 1.6, _TAIL_COEFFICIENTS)).otherwise(
        _evaluate_rational(r - 5, _FAR_TAIL_COEFFICIENTS)
    )
    central = offset * _evaluate_rational(
        0.180625 - offset * offset, _CENTRAL_COEFFICIENTS
    )
    return when(F.abs(offset) <= 0.425, central).otherwise(signum(offset) * tail)


def log_normal_cdf(z: Column) -> Column:
    """Return the log of the standard normal CDF, which stays finite far into the lower tail.

    Uses a power series around 0 in the central region and Laplace's continued fraction for Mills' ratio in the tails.
    """
    term_indices = sequence(lit(_NUM_TERMS), lit(1))
    abs_z = F.abs(z)
    series = aggregate(
        term_indices, lit(1.0), lambda acc, k: 1 + acc * z * z / (2 * k + 1)
    )
    continued_fraction = aggregate(term_indices, abs_z, lambda acc, k: abs_z + k / acc)
    log_tail = -0.5 * z * z - _LOG_ROOT_TWO_PI - log(continued_fraction)
    return (
        when(abs_z < _SERIES_LIMIT, log(0.5 + normal_density(z) * z * series))
        .when(z < 0, log_tail)
        .otherwise(log1p(-exp(log_tail)))
    )
