"""Current customer profiles by tax id, and enrichment of responses with gender and age."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from tillvoice.catalog import query
from tillvoice.functions.demographics import age_band, age_in_year
from tillvoice.functions.identifiers import profile_tax_id
from tillvoice.operators.joins import skew_join
from tillvoice.operators.ranking import desc_nulls_last, first_per_key, max_rows_per_key
from tillvoice.plans.core.responses import clean, select_raw_join_keys
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources

# Attribute columns of a profile version, in tie-breaking order.
PROFILE_VALUE_COLUMNS = (
    "brand",
    "customer_cpf",
    "customer_cnpj",
    "customer_gender",
    "customer_birth_date",
)


def version_time() -> Column:
    """Return a version's modification time, or the registration date if it was never modified."""
    return coalesce("customer_last_modification", "customer_registration_date")


def get_current_profiles(profiles: DataFrame) -> DataFrame:
    """Keep the latest version per CPF, then the latest per brand and tax id, including ties.

    All versions with a null CPF form one group. A CPF whose latest version lacks a brand, tax id
    or modification time has no current profile: there is no fallback to an older version.
    """
    tie_breakers = desc_nulls_last(
        "customer_id",
        *PROFILE_VALUE_COLUMNS,
        "customer_last_modification",
        "customer_registration_date"
    )
    latest_per_cpf = first_per_key(
        profiles, ["customer_cpf"], [version_time().desc(), *tie_breakers]
    )
    columns = [
        "customer_cpf",
        profile_tax_id().alias("tax_id"),
        "brand",
        "customer_id",
        "customer_gender",
        "customer_birth_date",
        col("customer_last_modification").alias("last_modified"),
    ]
    return max_rows_per_key(
        latest_per_cpf.select(*columns),
        ["brand", "tax_id"],
        by="last_modified",
        spread_by="customer_cpf",
        keys_like=profiles.select(*columns),
    )


def get_profile_demographics(profiles: DataFrame, settings: Settings) -> DataFrame:
    """Return gender and age per current profile, with the response join key `customer_tax_id`."""
    return get_current_profiles(profiles).select(
        col("tax_id").alias("customer_tax_id"),
        "customer_gender",
        age_in_year(settings.run_date).alias("age"),
    )


def build_demographics(profiles: DataFrame, settings: Settings) -> DataFrame:
    """Build the deduplicated demographics lookup from the current `profiles`."""
    return deduplicate_demographics(get_profile_demographics(profiles, settings))


def deduplicate_demographics(demographics: DataFrame) -> DataFrame:
    """Deduplicate the output of `get_profile_demographics`.

    The join key is copied to `tax_id`, which is null after a left join if no profile matched.
    """
    return demographics.distinct().withColumn("tax_id", col("customer_tax_id"))


def age_columns() -> dict[str, Column]:
    """Return the report's string `age` and `age_band` for rows joined to `build_demographics`."""
    return {"age": col("age").cast("string"), "age_band": age_band(col("age"))}


def with_demographics(
    responses: DataFrame,
    profiles: DataFrame,
    settings: Settings,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left join cleaned responses to demographics, with one row per matching gender and age."""
    demographics = build_demographics(profiles, settings)
    return skew_join(
        responses,
        demographics,
        on="customer_tax_id",
        spread_by="response_id",
        keys_like=keys_like,
    ).withColumns(age_columns())


@query
def current_profiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the current profile per tax id and brand from the account version history."""
    return get_current_profiles(Sources.of(spark, source).profiles)


@query
def response_demographics(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the customer's gender, age and age band for each cleaned response."""
    sources = Sources.of(spark, source)
    responses = clean(sources.survey, settings)
    join_keys = select_raw_join_keys(sources.survey)
    return with_demographics(responses, sources.profiles, settings, join_keys).select(
        "response_id", "tax_id", "customer_gender", "age", "age_band"
    )
