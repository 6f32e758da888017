"""Customer identity resolution across accounts and tax ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    when,
)

from tillvoice.catalog import query
from tillvoice.functions.identifiers import LINE_TAX_ID_COLUMNS
from tillvoice.operators.components import connected_components
from tillvoice.operators.joins import skew_join
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources

ACCOUNT_PREFIX, TAX_PREFIX = "account:", "tax:"
PROFILE_TAX_ID_COLUMNS = ("customer_cpf", "customer_cnpj")


def identifying_tax_id(tax_column: str, settings: Settings) -> Column:
    """Return the tax id, or null for empty and walk-in ids, which would link unrelated buyers."""
    return when(~col(tax_column).isin("", settings.walk_in_tax_id), col(tax_column))


def build_identifier_edges(
    df: DataFrame, tax_columns: Sequence[str], settings: Settings
) -> DataFrame:
    """Build edges from each row's first identifier to its others, or a self-loop if it has none."""
    tax_ids = (
        identifying_tax_id(name, settings).alias(f"tax_{i}")
        for i, name in enumerate(tax_columns)
    )
    distinct_ids = df.select("customer_id", *tax_ids).distinct()
    identifiers = [
        concat(lit(ACCOUNT_PREFIX), "customer_id"),
        *(concat(lit(TAX_PREFIX), column) for column in distinct_ids.columns[1:]),
    ]
    has_single_id = least(*identifiers) == greatest(*identifiers)
    return (
        distinct_ids.select(
            coalesce(*identifiers).alias("a"),
            explode(array(*identifiers)).alias("b"),
            has_single_id.alias("alone"),
        )
        .where(col("b").isNotNull() & (col("alone") | (col("a") != col("b"))))
        .drop("alone")
    )


def resolve_identities(
    lines: DataFrame, profiles: DataFrame, settings: Settings
) -> DataFrame:
    """Assign each identifier to its group: its connected component in the identifier graph."""
    edges = build_identifier_edges(lines, LINE_TAX_ID_COLUMNS, settings).union(
        build_identifier_edges(profiles, PROFILE_TAX_ID_COLUMNS, settings)
    )
    members = connected_components(edges).withColumnRenamed("node", "identifier")
    groups = members.groupBy("component").agg(
        F.min("identifier").alias("group_id"),
        count("*").alias("group_size"),
        count_if(col("identifier").startswith(ACCOUNT_PREFIX)).alias("accounts"),
    )
    return skew_join(members, groups, on="component", spread_by="identifier").drop(
        "component"
    )


@query
def customer_identity_groups(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group linked accounts and tax ids to identify customers that span multiple tax ids."""
    sources = Sources.of(spark, source)
    return resolve_identities(sources.lines, sources.profiles, settings)
