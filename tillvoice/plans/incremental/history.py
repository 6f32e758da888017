"""Customer account history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, struct, when, year

from tillvoice.catalog import query
from tillvoice.functions.identifiers import profile_tax_id, response_tax_id
from tillvoice.operators.ranking import desc_nulls_last, first_per_key
from tillvoice.operators.timelines import Timeline, max_measure, min_measure
from tillvoice.plans.core.profiles import PROFILE_VALUE_COLUMNS, version_time
from tillvoice.plans.core.responses import clean
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources
from tillvoice.sources.tables import Table
from tillvoice.sources.workspace import resolve_output_folder


def build_validity_periods(profiles: DataFrame) -> DataFrame:
    """Return one row for each period in which an account's attributes were unchanged.

    Timestamp ties go to the version with the greatest values, and undated versions are dropped.
    `valid_to` is exclusive, and null for the current period. The walk-in account causes heavy skew,
    so adjacent versions are found with a `Timeline` rather than a window partitioned by account.
    """
    timestamped = profiles.select(
        "customer_id", version_time().alias("valid_from"), *PROFILE_VALUE_COLUMNS
    )
    versions = first_per_key(
        timestamped.dropna(subset="valid_from"),
        ["customer_id", "valid_from"],
        desc_nulls_last(*PROFILE_VALUE_COLUMNS),
    )
    attributes = struct(*PROFILE_VALUE_COLUMNS)
    periods = (
        Timeline.of(versions, "customer_id", ["valid_from"], keys_like=profiles)
        .look_back(
            previous=max_measure(struct("valid_from", attributes.alias("values")))
        )
        .where(~attributes.eqNullSafe(col("previous.values")))
        .look_ahead(valid_to=min_measure(col("valid_from")))
    )
    return periods.rows.select(
        "customer_id",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
        *PROFILE_VALUE_COLUMNS,
    )


def join_profiles_as_of_answer(
    survey: DataFrame, profiles: DataFrame, settings: Settings
) -> DataFrame:
    """As-of join each cleaned response to the profile period that was valid at answer time.

    Periods come from `build_validity_periods`. The join key is the report's tax id: the cnpj,
    falling back to the cpf. If several accounts share it, the most recently started period is used
    or, if that has expired, the one that ends last. Ties go to the later start, then the greater
    account id. The profile columns are null if no period was valid.
    """
    responses = clean(survey, settings).select(
        "response_id", "customer_tax_id", col("survey_answered_at").alias("time")
    )
    profile_columns = ["customer_id", "brand", "customer_gender"]
    period = struct(
        "valid_from", *profile_columns, "customer_birth_date", "valid_to"
    ).alias("period")
    periods = build_validity_periods(profiles).select(
        profile_tax_id().alias("customer_tax_id"),
        col("valid_from").alias("time"),
        struct("is_current", "valid_to", period).alias("until"),
    )
    events = responses.unionByName(periods.dropna(), allowMissingColumns=True)
    tax_ids = survey.select(response_tax_id()).union(profiles.select(profile_tax_id()))
    # A period has a null response id, so it sorts before an answer with the same timestamp.
    timeline = Timeline.of(
        events,
        "customer_tax_id",
        ["time", "response_id"],
        tax_ids.toDF("customer_tax_id"),
    ).look_back(
        latest=max_measure(col("until.period")), longest=max_measure(col("until"))
    )

    def null_if_expired(candidate: Column) -> Column:
        return when(
            candidate["valid_to"].isNull() | (col("time") < candidate["valid_to"]),
            candidate,
        )

    active_period = coalesce(
        null_if_expired(col("latest")), null_if_expired(col("longest.period"))
    )
    return (
        timeline.rows.where(col("response_id").isNotNull())
        .withColumn("held", active_period)
        .select(
            "response_id",
            "customer_tax_id",
            col("time").alias("survey_answered_at"),
            *(f"held.{name}" for name in ("valid_from", "valid_to", *profile_columns)),
            (year("time") - year("held.customer_birth_date")).alias("age"),
        )
    )


@query
def profile_history(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each account's validity periods for point-in-time profile lookups."""
    table = Table(spark, f"{resolve_output_folder(spark, output_dir)}/profile_history")
    return table.replace(
        build_validity_periods(Sources.checked(spark, source).profiles)
    )


@query
def profile_at_response(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each respondent's gender and age as of answer time rather than run time."""
    sources = Sources.of(spark, source)
    return join_profiles_as_of_answer(sources.survey, sources.profiles, settings)
