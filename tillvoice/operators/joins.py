"""Joins for skewed data, where one join key, possibly null, may account for many of the rows.

Adaptive query execution (AQE) is not enough to handle this skew: it does not split a join that
reads directly from an aggregate, as most lookup tables do, or the right side of a left join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillvoice.operators.skew import HotKeys, KeysLike, fits_broadcast


def skew_join(
    df: DataFrame,
    *lookups: DataFrame,
    on: str | Sequence[str],
    spread_by: str | Sequence[str],
    how: str = "left",
    keys_like: KeysLike = None,
) -> DataFrame:
    """Join `df` to lookup tables with few rows per key, spreading hot keys across tasks.

    If all tables fit the broadcast threshold they are joined directly, which avoids shuffling
    `df`. Otherwise the rows of each hot key are salted, and only those keys' lookup rows are
    replicated. All `lookups` share one shuffle of `df`.

    Args:
        on: the join keys, with the same names on both sides. Null keys never match.
        spread_by: columns of `df` that vary within a key, used to compute the salt.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        keys_like: a cheaper DataFrame with roughly the same key distribution as `df`.
    """
    keys = _as_list(on)
    hot_keys = (
        None if all(map(fits_broadcast, lookups)) else HotKeys.of(df, keys, keys_like)
    )
    if hot_keys:
        df = df.withColumn("_salt", hot_keys.one_piece(_as_list(spread_by)))
        lookups = [
            lookup.withColumn("_salt", hot_keys.every_piece()) for lookup in lookups
        ]
        keys = [*keys, "_salt"]
    for lookup in lookups:
        _check_key_types(df, lookup, keys)
        df = df.join(lookup, keys, how)
    return df.drop("_salt") if hot_keys else df


def skew_join_many(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    spread_by: str | Sequence[str],
    keys_like: KeysLike = None,
    table_like: KeysLike = None,
) -> DataFrame:
    """Run a left `skew_join` against a `lookup` of distinct rows, with any number of rows per key.

    Hot keys in `lookup` are salted, and matching rows of `df` are replicated to each salt bucket.
    If given, `table_like` is used to detect those keys. Any key it shares with `df` must also
    exist in `lookup`.
    """
    keys = _as_list(on)
    lookup = lookup.dropna(subset=keys)
    if table_like is None:
        hot_keys = HotKeys.of_distinct(lookup, keys)
    else:
        hot_keys = HotKeys.of(
            lookup, keys, table_like.transform(lambda proxy: proxy.dropna(subset=keys))
        )
    if not hot_keys:
        return skew_join(df, lookup, on=keys, spread_by=spread_by, keys_like=keys_like)

    def replicate_rows(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("_part", hot_keys.every_piece())

    salted = lookup.withColumns(
        {"_part": hot_keys.one_piece(lookup.columns), "_matched": lit(True)}
    )
    replicated = replicate_rows(df)
    replicated_like = keys_like and keys_like.transform(replicate_rows)
    joined = skew_join(
        replicated,
        salted,
        on=[*keys, "_part"],
        spread_by=spread_by,
        keys_like=replicated_like,
    )
    # A hot key always has matches, so drop the unmatched rows produced by empty salt buckets.
    return joined.where(col("_matched") | ~hot_keys.is_hot()).drop("_part", "_matched")


def _check_key_types(df: DataFrame, lookup: DataFrame, keys: list[str]) -> None:
    """Require matching join key types.

    Equal numbers of different types hash differently, so only one side would treat them as hot.
    """
    left, right = dict(df.dtypes), dict(lookup.dtypes)
    for key in keys:
        if left[key] != right[key]:
            raise TypeError(
                f"{key} is {left[key]} in the rows but {right[key]} in the table"
            )


def _as_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
