"""Rate calculations and threshold-based health classification."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum success rates for the "good" and "warn" health bands.
GOOD_THRESHOLD = 0.95
WARN_THRESHOLD = 0.85


def is_true(flag: str) -> Column:
    """Check whether the flag is true, returning false for null."""
    return F.col(flag).eqNullSafe(True)


def is_false(flag: str) -> Column:
    """Check whether the flag is explicitly false, returning false for null."""
    return F.col(flag).eqNullSafe(False)


def share(condition: Column | str) -> Column:
    """Compute the fraction of a group's rows that meet a condition. Nulls count towards the denominator."""
    return F.count_if(condition) / F.count("*")


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows that meet a condition, returning 0 if none match."""
    return sum_or_zero(F.when(condition, F.col(column)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 unless the denominator is positive."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator)).otherwise(0.0)


def weighted_rate(rate: str, weight: str) -> Column:
    """Compute a group's mean rate, weighting each rate by its sample size."""
    return ratio(F.sum(F.col(rate) * F.col(weight)), F.sum(weight))


def weighted_stddev(value: Column, weight: Column) -> Column:
    """Compute a group's population standard deviation, using ``weight`` as a frequency weight.

    Integer and fractional parts are summed separately. Integer sums are exact, which avoids
    catastrophic cancellation when values are large and nearly equal.
    """

    def covariance(x: Column, y: Column) -> Column:
        return (
            F.sum(weight) * F.sum(weight * x * y)
            - F.sum(weight * x) * F.sum(weight * y)
        ) / F.sum(weight) ** 2

    int_part = F.rint(value)
    frac_part = value - int_part
    variance = (
        covariance(int_part, int_part)
        + 2 * covariance(int_part, frac_part)
        + covariance(frac_part, frac_part)
    )
    return F.sqrt(F.greatest(variance, F.lit(0.0)))


def round_for_comparison(value: Column | str) -> Column:
    """Round to nine decimal places so floating-point error does not affect threshold comparisons."""
    return F.round(value, 9)


def health_band(rate: Column) -> Column:
    """Classify a success rate as ``good``, ``warn`` or ``bad``."""
    return (
        F.when(rate >= GOOD_THRESHOLD, "good")
        .when(rate >= WARN_THRESHOLD, "warn")
        .otherwise("bad")
    )


def wilson_lower_bound(hits: Column, trials: Column, z: float = 1.96) -> Column:
    """Compute the lower bound of the Wilson score interval for a proportion, without continuity correction."""
    margin = z * F.sqrt(hits * (1 - hits / trials) + z * z / 4)
    return (hits + z * z / 2 - margin) / (trials + z * z)


def build_health() -> list[Column]:
    """Return the aggregate expressions for live build health metrics. A null outcome counts as a failure."""
    return [
        F.count("*").alias("build_count"),
        F.count_if("success").alias("success_count"),
        share("success").alias("success_rate"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
    ]
