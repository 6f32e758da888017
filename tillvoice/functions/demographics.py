"""Column expressions for age, age band and gender."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when, year

# Minimum age of each band. Minors are included in the youngest adult band.
AGE_BANDS = {"18-24": 0, "25-34": 25, "35-44": 35, "45-54": 45, "55-64": 55, "65+": 65}
UNKNOWN_AGE_BAND = "N/A"


def age_in_year(reference_date: date) -> Column:
    """Return the age the customer turns in the year of `reference_date`, ignoring month and day."""
    return reference_date.year - year("customer_birth_date")


def age_band(age: Column) -> Column:
    """Return the band for `age`, or `UNKNOWN_AGE_BAND` if it is null or negative."""
    cases_oldest_first = (
        when(age >= min_age, name) for name, min_age in reversed(AGE_BANDS.items())
    )
    return coalesce(*cases_oldest_first, lit(UNKNOWN_AGE_BAND))


def gender_group() -> Column:
    """Return a profile's gender as ``F`` or ``M``, or ``other`` for any other value or null."""
    gender = col("customer_gender")
    return when(gender.isin("F", "M"), gender).otherwise("other")
