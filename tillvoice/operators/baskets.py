"""Label co-occurrence counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)


def count_co_occurrences(
    baskets: DataFrame, group_col: str, labels_col: str, **sums: Column
) -> DataFrame:
    """Count `baskets` and aggregate `sums` per `group_col` and co-occurring label pair `a` <= `b`.

    A null label is added to every basket, so (x, x) and (null, x) count the baskets containing x,
    and (null, null) counts all baskets. This is the upper triangle of the Gram matrix of a design
    matrix with an intercept.

    `labels_col` is an array of distinct values from a small vocabulary, such as taxonomy groups.
    Identical baskets are pre-aggregated before pairs are generated, so the number of pairs depends
    on the vocabulary and not on the number of baskets.
    """
    basket_counts = baskets.groupBy(
        group_col, sort_array(labels_col).alias(labels_col)
    ).agg(
        count("*").alias("baskets"),
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    return (
        basket_counts.withColumn(
            labels_col, array_prepend(labels_col, lit(None).cast("string"))
        )
        .select("*", posexplode(labels_col).alias("place", "a"))
        .withColumn(
            "b", explode(F.slice(labels_col, col("place") + 1, size(labels_col)))
        )
        .groupBy(group_col, "a", "b")
        .agg(*(F.sum(name).alias(name) for name in ("baskets", *sums)))
    )
