"""Ridge regressions that explain the 0 to 10 score by store and customer, and by reason group."""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    posexplode_outer,
    when,
)

from tillvoice.catalog import query
from tillvoice.functions.identifiers import response_store_id, response_tax_id
from tillvoice.functions.scoring import has_valid_score
from tillvoice.operators.baskets import count_co_occurrences
from tillvoice.operators.joins import skew_join
from tillvoice.operators.linear import conjugate_gradient
from tillvoice.plans.core.reasons import distinct_reason_groups, match_reasons
from tillvoice.plans.core.responses import clean, deduplicate_responses
from tillvoice.plans.core.stores import with_store
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources
from tillvoice.sources.workspace import materialize

_COEFFICIENTS_SCHEMA = (
    "region_id long, reason_group string, coefficient double, observations long"
)


def aggregate_store_visits(survey: DataFrame) -> DataFrame:
    """Count and sum valid scores per store and customer, after deduplicating by raw id."""
    answers = deduplicate_responses(
        survey.where(has_valid_score()),
        response_store_id().alias("store_id"),
        response_tax_id().alias("customer_tax_id"),
        "score",
    )
    return (
        answers.dropna()
        .groupBy("store_id", "customer_tax_id")
        .agg(count("*").alias("responses"), F.sum("score").alias("points"))
    )


def estimate_store_effects(visits: DataFrame, l2_penalty: float = 5.0) -> DataFrame:
    """Return each store's raw mean score and its score adjusted for customer rating bias.

    A score is modelled as the global mean plus a store effect and a customer effect, with an L2
    penalty on all effects. Given the store effects, a customer's effect is a shrunken mean of their
    residuals, with each store weighted by `share`. Substituting it back leaves a linear system in
    the store effects only. The solver is matrix-free: each matrix-vector product is one pass over
    `visits`, where even the walk-in id has only one row per store.
    """
    customer_totals = {
        f"own_{name}": F.sum(name).over(_customer_window())
        for name in ("responses", "points")
    }
    share = col("responses") / (col("own_responses") + l2_penalty)
    visits = materialize(visits.withColumns(customer_totals).withColumn("share", share))
    # Only multi-store customers contribute off-diagonal terms. Partition by customer and cache so
    # all iterations share one shuffle. Lost partitions are recomputed from the materialized visits.
    multi_store_visits = (
        visits.where(col("own_responses") > col("responses"))
        .select("store_id", "customer_tax_id", "responses", "share")
        .repartition("customer_tax_id")
        .sortWithinPartitions("customer_tax_id")
        .persist()
    )
    try:
        solution_df = conjugate_gradient(
            _build_store_linear_system(visits, l2_penalty),
            partial(_multiply_matrix_vector, multi_store_visits),
        )
    finally:
        multi_store_visits.unpersist()
    adjusted_score = (col("mean") + col("solution")).alias("adjusted_score")
    return solution_df.select(
        "store_id", "responses", "customers", "raw_score", adjusted_score
    )


def _customer_window() -> WindowSpec:
    return Window.partitionBy("customer_tax_id")


def _build_store_linear_system(visits: DataFrame, l2_penalty: float) -> DataFrame:
    responses = col("responses")
    points = col("points")
    share = col("share")
    return (
        visits.groupBy("store_id")
        .agg(
            F.sum(responses).alias("responses"),
            count("*").alias("customers"),
            (F.sum(points) / F.sum(responses)).alias("raw_score"),
            (F.sum(responses * (1 - share)) + l2_penalty).alias("diagonal"),
            F.sum(points - share * col("own_points")).alias("net_points"),
            F.sum(responses - share * col("own_responses")).alias("net_responses"),
        )
        .withColumn("mean", visits.select(F.sum(points) / F.sum(responses)).scalar())
        .withColumn("target", col("net_points") - col("mean") * col("net_responses"))
    )


def _multiply_matrix_vector(ties: DataFrame, stores: DataFrame) -> DataFrame:
    directions = stores.select("store_id", "direction")
    weighted_direction = col("responses") * col("direction")
    off_diagonal_terms = (
        skew_join(ties, directions, on="store_id", spread_by="customer_tax_id")
        .withColumn(
            "tie",
            col("share")
            * (F.sum(weighted_direction).over(_customer_window()) - weighted_direction),
        )
        .groupBy("store_id")
        .agg(F.sum("tie").alias("tie"))
    )
    product = col("diagonal") * col("direction") - coalesce("tie", lit(0.0))
    joined_df = stores.join(off_diagonal_terms, "store_id", "left")
    return joined_df.select(*stores.columns, product.alias("product"))


def build_order_observations(
    responses: DataFrame, sources: Sources, settings: Settings
) -> DataFrame:
    """Aggregate cleaned `responses` to a mean valid score and reason `groups` per region and order."""
    scored_df = responses.where(has_valid_score() & col("external_id").isNotNull())
    with_region_df = with_store(scored_df, sources.stores, "region_id").where(
        col("region_id").isNotNull()
    )
    is_first_response_row = coalesce("place", lit(0)) == 0
    return (
        match_reasons(with_region_df, sources.mapping, settings)
        .select(
            "*",
            posexplode_outer(distinct_reason_groups()).alias("place", "reason_group"),
        )
        .groupBy("region_id", "external_id")
        .agg(
            avg(when(is_first_response_row, col("score"))).alias("outcome"),
            collect_set("reason_group").alias("groups"),
        )
    )


def estimate_group_effects(
    observations: DataFrame, l2_penalty: float = 1.0
) -> DataFrame:
    """Estimate each reason group's coefficient per region; the null group is the intercept.

    Spark aggregates the normal equations, so a task solves a system with one row per reason group.
    The L2 penalty applies to the group coefficients but not to the intercept.
    """

    def solve_ridge(key: tuple, pairs_pdf: pd.DataFrame) -> pd.DataFrame:
        marginals = pairs_pdf[pairs_pdf["a"].isna()].sort_values(
            "b", na_position="first"
        )
        group_index = pd.Index(marginals["b"].iloc[1:])
        # The null group is not in the index, so get_indexer returns -1 and it maps to position 0.
        row_indices, col_indices = (
            group_index.get_indexer(pairs_pdf[side]) + 1 for side in ("a", "b")
        )
        gram = np.zeros((len(marginals), len(marginals)))
        gram[row_indices, col_indices] = gram[col_indices, row_indices] = pairs_pdf[
            "baskets"
        ]
        gram += np.diag([0, *[l2_penalty] * len(group_index)])
        return pd.DataFrame(
            {
                "region_id": key[0],
                "reason_group": marginals["b"],
                "coefficient": np.linalg.solve(gram, marginals["outcome"]),
                "observations": marginals["baskets"],
            }
        )

    co_occurrences = count_co_occurrences(
        observations, "region_id", "groups", outcome=col("outcome")
    )
    return co_occurrences.groupBy("region_id").applyInPandas(
        solve_ridge, _COEFFICIENTS_SCHEMA
    )


@query
def adjusted_store_scores(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each store's mean score, adjusted for its customers' rating bias across stores."""
    return estimate_store_effects(
        aggregate_store_visits(Sources.of(spark, source).survey)
    )


@query
def score_drivers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each reason group's effect on the score per region, controlling for other groups."""
    sources = Sources.of(spark, source)
    return estimate_group_effects(
        build_order_observations(clean(sources.survey, settings), sources, settings)
    )
