"""The minimum-jerk quintic polynomial between two states (Flash and Hogan, 1985).

The expressions read position, velocity and acceleration from the columns `x0, v0, a0` at time 0
and `x1, v1, a1` at time `duration`. Polynomials are lists of coefficients, constant term first.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col

from driftwork.functions.numbers import squared

END_STATES = ("x0", "v0", "a0", "x1", "v1", "a1")
COEFFICIENTS = ("c0", "c1", "c2", "c3", "c4", "c5")

Polynomial = Sequence[Column]


def _jerk_modes() -> tuple[Column, Column, Column]:
    """Express jerk as coefficients of the first three Legendre polynomials over the duration."""
    x0, v0, a0, x1, v1, a1 = map(col, END_STATES)
    duration = col("duration")
    constant = (a1 - a0) / duration
    linear = 3 * (a0 + a1 - 2 * (v1 - v0) / duration) / duration
    quadratic = (
        5 * (a1 - a0 + 6 * (2 * (x1 - x0) / duration - v0 - v1) / duration) / duration
    )
    return constant, linear, quadratic


def coefficients() -> dict[str, Column]:
    """Return expressions for the coefficient columns `c0` to `c5`."""
    constant, linear, quadratic = _jerk_modes()
    duration = col("duration")
    return {
        "c0": col("x0"),
        "c1": col("v0"),
        "c2": col("a0") / 2,
        "c3": (constant - linear + quadratic) / 6,
        "c4": (linear - 3 * quadratic) / 12 / duration,
        "c5": quadratic / 10 / duration / duration,
    }


def integrated_squared_jerk() -> Column:
    """Compute the curve's cost, a non-negative sum of squares because the modes are orthogonal."""
    constant, linear, quadratic = _jerk_modes()
    return col("duration") * (
        squared(constant) + squared(linear) / 3 + squared(quadratic) / 5
    )


def derivative(order: int = 0) -> Polynomial:
    """Differentiate the polynomial in columns `c0` to `c5`; order 0 returns the curve itself."""
    coeffs = [col(name) for name in COEFFICIENTS]
    for _ in range(order):
        coeffs = [power * coeff for power, coeff in enumerate(coeffs) if power]
    return coeffs


def evaluate_polynomial(polynomial: Polynomial, t: Column) -> Column:
    """Evaluate a polynomial at `t` using Horner's rule."""
    return reduce(lambda acc, coeff: acc * t + coeff, reversed(polynomial))
