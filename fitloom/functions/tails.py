"""Tail probabilities for the hypothesis tests in a model summary. Each is evaluated once per coefficient or model."""

import math
from collections.abc import Callable

MIN_P_VALUE = 1e-10
# Above this threshold, the F distribution's chi-squared limit is more accurate than the incomplete beta function.
MAX_DEGREES_OF_FREEDOM = 1e8


def zero_small_p_value(p_value: float) -> float:
    """Round p-values below ``MIN_P_VALUE`` to 0, as they are too small to be meaningful."""
    return 0.0 if p_value < MIN_P_VALUE else p_value


def normal_two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def t_two_sided_p_value(t: float, dof: float) -> float:
    return f_sf(t * t, 1, dof)


def chi_squared_sf(statistic: float, dof: int) -> float:
    """Compute the chi-squared survival function using the finite series for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half = statistic / 2
    powers = (index + dof % 2 / 2 for index in range(dof // 2))
    series = sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, series + (math.erfc(math.sqrt(half)) if dof % 2 else 0.0))


def f_sf(statistic: float, numerator_dof: int, denominator_dof: float) -> float:
    if math.isnan(statistic):
        return math.nan
    if math.isinf(statistic):
        return 0.0
    scaled = numerator_dof * statistic
    if scaled <= 0 or denominator_dof > MAX_DEGREES_OF_FREEDOM:
        return chi_squared_sf(scaled, numerator_dof)
    total = denominator_dof + scaled
    return _incomplete_beta(
        denominator_dof / 2, numerator_dof / 2, denominator_dof / total, scaled / total
    )


def _incomplete_beta(a: float, b: float, x: float, one_minus_x: float) -> float:
    use_symmetry = x > (a + 1) / (a + b + 2)
    if use_symmetry:
        a, b, x, one_minus_x = b, a, one_minus_x, x

    def numerator(index: int) -> float:
        m = index // 2
        factor = -(a + m) * (a + b + m) if index % 2 else m * (b - m)
        return factor * x / ((a + index - 1) * (a + index))

    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    value = (
        math.exp(a * math.log(x) + b * math.log(one_minus_x) - log_beta)
        / a
        / _continued_fraction(numerator)
    )
    return 1 - value if use_symmetry else value


def _continued_fraction(numerator: Callable[[int], float]) -> float:
    """Evaluate 1 + n1 / (1 + n2 / (1 + ...)) using Lentz's method."""
    tiny = 1e-300
    value, c, d = 1.0, 1.0, 0.0
    for index in range(1, 200_000):
        term = numerator(index)
        d = 1 / (1 + term * d or tiny)
        c = 1 + term / c or tiny
        value *= c * d
        if index % 2 and abs(c * d - 1) < 1e-15:
            break
    return value
