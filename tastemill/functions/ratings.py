"""Column expressions for rating arithmetic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of the star rating scale used by the models.
MIN_RATING = 1.0
MAX_RATING = 5.0
# Scores are rounded to nine decimals for ranking, so floating-point summation order cannot affect ties.
RANK_SCALE_FACTOR = 1e9
# Means smaller than this in magnitude are treated as floating-point cancellation error.
EPSILON = 1e-12

ColumnOrName = Column | str


def _to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def has_ids() -> Column:
    """Check that ``user_id`` and ``item_id`` are both non-null."""
    return F.expr("user_id IS NOT NULL AND item_id IS NOT NULL")


@dataclass(frozen=True)
class RatingScale:
    """Bounds of a rating scale. Deviations are normalized, so a star-scale model works for any other scale."""

    lowest: float = MIN_RATING
    highest: float = MAX_RATING

    def __post_init__(self) -> None:
        if not self.lowest < self.highest:
            raise ValueError(
                f"the lowest rating must lie below the highest, not {self.lowest} and {self.highest}"
            )

    def convert(self, rating: ColumnOrName, target: RatingScale) -> Column:
        """Linearly rescale ``rating`` from this scale to ``target``."""
        normalized = (_to_column(rating) - self.lowest) / (self.highest - self.lowest)
        return target.lowest + normalized * (target.highest - target.lowest)


STAR_SCALE = RatingScale()


def is_rating_in_range(scale: RatingScale = STAR_SCALE) -> Column:
    """Check that the rating is within the bounds of ``scale``. Returns false, not null, for null and NaN."""
    return F.expr(
        f"rating IS NOT NULL AND rating >= {scale.lowest}D AND rating <= {scale.highest}D"
    )


def exact_mean(
    mean: ColumnOrName, minimum: ColumnOrName, maximum: ColumnOrName
) -> Column:
    """Return ``mean``, or the exact value when all values are equal, so rounding error causes no deviation."""
    return F.when(
        _to_column(minimum) == _to_column(maximum), _to_column(minimum)
    ).otherwise(_to_column(mean))


def normalized_deviation(rating: ColumnOrName, mean: ColumnOrName) -> Column:
    """Normalize ``rating - mean`` to [-1, 1] by the distance from the mean to the scale bound on that side."""
    mean = _to_column(mean)
    diff = _to_column(rating) - mean
    return (
        F.when(diff > 0, diff / (MAX_RATING - mean))
        .when(diff < 0, diff / (mean - MIN_RATING))
        .otherwise(0.0)
    )


def apply_deviation(mean: ColumnOrName, dev: ColumnOrName) -> Column:
    """Convert a deviation from ``mean`` back to a rating; the inverse of :func:`normalized_deviation`."""
    mean, dev = _to_column(mean), _to_column(dev)
    return mean + dev * F.when(dev > 0, MAX_RATING - mean).otherwise(mean - MIN_RATING)


def clip(
    value: ColumnOrName, low: float = MIN_RATING, high: float = MAX_RATING
) -> Column:
    """Clip ``value`` to ``[low, high]``, which defaults to the rating scale."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0, preserving the data type."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return null_to_zero(F.try_divide(numerator, denominator))


def jaccard_index(
    n_common: ColumnOrName, size: ColumnOrName, other_size: ColumnOrName
) -> Column:
    """Return the intersection size of two sets divided by their union size."""
    return safe_divide(
        n_common, _to_column(size) + _to_column(other_size) - _to_column(n_common)
    )


def snap_to_zero(value: ColumnOrName) -> Column:
    """Replace values within ``EPSILON`` of zero with exactly 0 to remove floating-point noise."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(_to_column(value))


def rank_key(score: ColumnOrName) -> Column:
    """Quantize a score to an integer sort key in units of 1e-9, rounding half away from zero."""
    return (_to_column(score) * RANK_SCALE_FACTOR + F.signum(score) * 0.5).cast("long")


def absolute_error(prediction: ColumnOrName = "prediction") -> Column:
    """Return the absolute difference between the ``rating`` column and ``prediction``."""
    return F.abs(F.col("rating") - _to_column(prediction))


def mean_absolute_error(prediction: ColumnOrName = "prediction") -> Column:
    """Aggregate :func:`absolute_error` to its mean, returning 0 for empty input."""
    return null_to_zero(F.avg(absolute_error(prediction)))
