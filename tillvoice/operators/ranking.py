"""Ranking and top-N selection within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, min_by, row_number, struct, when

from tillvoice.operators.joins import skew_join
from tillvoice.operators.skew import HotKeys, Sample


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows per key, sorted by `order_by`, with a 1-based `position`.

    Spark applies a row number limit both before and after the shuffle, so each map task emits at
    most `limit` rows per key, regardless of skew. Null keys are grouped together.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. `order_by` must break all ties between distinct rows."""
    return top_n_per_key(df, keys, order_by, 1).drop("position")


def max_rows_per_key(
    df: DataFrame,
    keys: Sequence[str],
    by: str,
    spread_by: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Return all rows with the maximum `by` for their key, excluding nulls in `keys` or `by`.

    A rank limit cannot prune tied rows, so very large ties are handled by a semi join against the
    per-key maximum instead. See `skew_join` for `spread_by` and `keys_like`.
    """
    join_keys = [*keys, by]
    df = df.dropna(subset=join_keys)
    keys_like = Sample((keys_like or df).select(*join_keys).dropna())
    if HotKeys.of(df, join_keys, keys_like):
        max_values = df.groupBy(*keys).agg(F.max(by).alias(by))
        max_rows = skew_join(
            df,
            max_values,
            on=join_keys,
            spread_by=spread_by,
            how="left_semi",
            keys_like=keys_like,
        )
    else:
        rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc(by)))
        max_rows = df.withColumn("_rank", rank).where(col("_rank") == 1)
    return max_rows.select(*df.columns)


def most_frequent(value: Column | str, count: Column | str) -> Column:
    """Aggregate to the non-null `value` with the highest `count`. Ties go to the smallest value."""
    value, count = (col(c) if isinstance(c, str) else c for c in (value, count))
    return min_by(value, when(value.isNotNull(), struct(-count, value)))


def desc_nulls_last(*columns: str) -> list[Column]:
    """Return descending sort expressions for `columns`, with nulls last."""
    return [F.desc_nulls_last(column) for column in columns]
