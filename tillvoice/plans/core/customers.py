"""Customer attributes derived from profiles and order lines."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tillvoice.plans.core.orders import compute_trailing_spend
from tillvoice.plans.core.profiles import get_profile_demographics
from tillvoice.settings import Settings


class Customers(NamedTuple):
    """Customer demographics and trailing spend, reusable across the tables built in one run."""

    traits: DataFrame
    spend: DataFrame

    @classmethod
    def of(
        cls, profiles: DataFrame, order_lines: DataFrame, settings: Settings
    ) -> "Customers":
        return cls(
            get_profile_demographics(profiles, settings),
            compute_trailing_spend(order_lines, settings),
        )
