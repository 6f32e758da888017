"""The store dimension."""

from pyspark.sql import DataFrame

from tillvoice.operators.joins import skew_join
from tillvoice.operators.skew import KeysLike


def with_store(
    responses: DataFrame, stores: DataFrame, *columns: str, keys_like: KeysLike = None
) -> DataFrame:
    """Left join store `columns` (all by default) to responses, with nulls for unknown stores.

    A plain join is sufficient for rows that are already aggregated by store.
    """
    store_lookup = stores.select("store_id", *columns) if columns else stores
    return skew_join(
        responses,
        store_lookup,
        on="store_id",
        spread_by="response_id",
        keys_like=keys_like,
    )
