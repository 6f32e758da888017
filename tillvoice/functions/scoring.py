"""Column expressions for the net promoter score (NPS), its classes and its bands.

Aggregates are kept as the four additive counts in `COUNT_COLUMNS` so they can be re-aggregated
after a join or at a coarser grain. NPS is derived from them in the final step.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    element_at,
    lit,
    try_divide,
    when,
)

# Inclusive score range for each response class.
CLASS_SCORE_RANGES = {"promoter": (9, 10), "neutral": (7, 8), "detractor": (0, 6)}
CLASSES = tuple(CLASS_SCORE_RANGES)
SCORE_RANGE = (0, 10)
COUNT_COLUMNS = ("promoters", "neutrals", "detractors", "responses")
CRITICAL = "Critical"
BANDS = (CRITICAL, "Quality", "Excellence")
QUALITY_RANGE = (0, 50)


def is_class(name: str) -> Column:
    return col("classification") == name


def is_rated() -> Column:
    """Check whether `classification` exactly matches one of the three classes."""
    return col("classification").isin(*CLASSES)


def has_valid_score() -> Column:
    return col("score").between(*SCORE_RANGE)


def class_value() -> Column:
    """Return a response's NPS contribution: 100, 0 or -100, or null for an unknown class."""
    return (
        when(is_class("promoter"), 100)
        .when(is_class("neutral"), 0)
        .when(is_class("detractor"), -100)
    )


def classify_score() -> Column:
    """Return the class for a row's score, or null if the score is out of range."""
    return coalesce(
        *(
            when(col("score").between(*bounds), name)
            for name, bounds in CLASS_SCORE_RANGES.items()
        )
    )


def class_score_band() -> Column:
    """Return the score range label of a row's class, such as ``0-6``, or null if unknown."""
    return coalesce(
        *(
            when(is_class(name), f"{low}-{high}")
            for name, (low, high) in CLASS_SCORE_RANGES.items()
        )
    )


def count_classes() -> list[Column]:
    """Return aggregate expressions that compute `COUNT_COLUMNS` for a group."""
    class_counts = [count_if(is_class(name)).alias(f"{name}s") for name in CLASSES]
    return [*class_counts, count("*").alias("responses")]


def sum_counts() -> list[Column]:
    """Return aggregate expressions that sum each of `COUNT_COLUMNS`."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def fill_null_counts() -> list[Column]:
    """Return `COUNT_COLUMNS` with the nulls from an outer join replaced by zero."""
    return [coalesce(name, lit(0)).alias(name) for name in COUNT_COLUMNS]


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is zero."""
    numerator = col(numerator) if isinstance(numerator, str) else numerator
    return try_divide(100.0 * numerator, denominator)


def net_promoters() -> Column:
    return col("promoters") - col("detractors")


def nps() -> Column:
    """Return the unrounded NPS from `COUNT_COLUMNS`, or null if there are no responses."""
    return percent(net_promoters(), "responses")


def rounded_nps(
    net_count: Column | None = None, response_count: Column | str = "responses"
) -> Column:
    """Return the NPS as shown on dashboards: a whole number, rounded half away from zero.

    This divides before scaling instead of rounding `nps`, because the order of floating-point
    operations changes which way some borderline scores round.
    """
    net_count = net_promoters() if net_count is None else net_count
    return F.round(try_divide(net_count, response_count) * 100)


def nps_band_order(score: Column) -> Column:
    """Return 1 for a score below `QUALITY_RANGE`, 2 within it, and 3 otherwise (including null)."""
    low, high = QUALITY_RANGE
    return when(score < low, 1).when(score <= high, 2).otherwise(3)


def nps_band(score: Column) -> Column:
    """Return the band name corresponding to `nps_band_order`."""
    return element_at(lit(list(BANDS)), nps_band_order(score))


def nps_columns() -> list[Column]:
    """Return the `nps` and `nps_band` dashboard columns, derived from `COUNT_COLUMNS`."""
    return [
        rounded_nps().alias("nps"),
        when(col("responses") > 0, nps_band(nps())).alias("nps_band"),
    ]
