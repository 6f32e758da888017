"""Quarantine of dropped responses, with the cleaning rule that dropped each one."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
    when,
)

from tillvoice.catalog import query
from tillvoice.functions.dates import month_start
from tillvoice.functions.scoring import class_value, percent
from tillvoice.operators.joins import skew_join
from tillvoice.operators.ranking import first_per_key
from tillvoice.operators.sieves import apply_bloom_filter
from tillvoice.plans.core.responses import (
    clean,
    get_latest_answers,
    passes_date_rules,
    reason_key,
    store_filters,
    store_rows,
)
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources
from tillvoice.sources.tables import Table
from tillvoice.sources.workspace import materialized, resolve_output_folder


class ReconciliationError(RuntimeError):
    """Raised when the kept and dropped response counts do not add up to the input count."""


def assign_drop_reasons(survey: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per raw id with its `copies` count and `drop_reason` (null if kept).

    The drop reason is the first cleaning rule that the row fails. For a ``superseded`` row,
    `superseded_by` is the id of the latest answer, even if the date rules then drop that one too.
    Columns that no rule uses are omitted.
    """
    survey = survey.drop("comment", "customer_ref", "score")
    dedup_key = struct("external_id", reason_key().alias("reason"))
    latest_answers = get_latest_answers(store_rows(survey, settings)).select(
        dedup_key.alias("question"), col("id").alias("winner")
    )
    failed_filter = coalesce(
        *(when(~passes, reason) for reason, passes in store_filters(settings).items())
    )
    join_key_columns = {"question": when(failed_filter.isNull(), dedup_key)}
    deduplicated = survey.groupBy(*survey.columns).agg(count("*").alias("copies"))

    is_superseded = col("winner") != col("id")
    post_filter_reason = (
        when(is_superseded, "superseded")
        .when(passes_date_rules(settings), None)
        .when(isnull("survey_answered_at"), "no_answer_date")
        .when(isnull("order_created_at"), "no_order_date")
        .otherwise("late")
    )
    return skew_join(
        deduplicated.withColumns(join_key_columns),
        latest_answers,
        on="question",
        spread_by="id",
        keys_like=survey.withColumns(join_key_columns),
    ).select(
        *survey.columns,
        coalesce(failed_filter, post_filter_reason).alias("drop_reason"),
        when(is_superseded, col("winner")).alias("superseded_by"),
        "copies",
    )


def publish_quarantine(
    survey: DataFrame, output_dir: str, settings: Settings
) -> DataFrame:
    """Publish the full dropped rows, provided the kept and dropped counts add up to the input."""

    def reconcile_counts(dropped: DataFrame) -> None:
        counts_df = survey.sparkSession.range(1).select(
            survey.select(count_distinct("id")).scalar().alias("given"),
            clean(survey, settings).select(count("*")).scalar().alias("kept"),
            dropped.select(count("*")).scalar().alias("dropped"),
        )
        counts = counts_df.first()
        if counts.kept + counts.dropped != counts.given:
            raise ReconciliationError(
                f"{counts.kept} kept and {counts.dropped} dropped responses, but {counts.given} were given"
            )

    table = Table(survey.sparkSession, f"{output_dir}/response_quarantine")
    drop_reasons = assign_drop_reasons(survey, settings).select(
        "id", "drop_reason", "superseded_by", "copies"
    )
    with materialized(drop_reasons.dropna(subset="drop_reason")) as drop_reasons:
        # Fetch full rows last. The Bloom filter removes most kept rows before the shuffle.
        full_rows = first_per_key(
            apply_bloom_filter(survey, ["id"], drop_reasons, ["id"]), ["id"], ["id"]
        )
        return table.replace(full_rows.join(drop_reasons, "id"), audit=reconcile_counts)


def compute_cleaning_funnel(survey: DataFrame, settings: Settings) -> DataFrame:
    """Compute the count, share and NPS of raw responses per answer month and `outcome`."""
    month_total = F.sum("responses").over(Window.partitionBy("month"))
    return (
        assign_drop_reasons(survey, settings)
        .groupBy(
            month_start("survey_answered_at").alias("month"),
            coalesce("drop_reason", lit("kept")).alias("outcome"),
        )
        .agg(count("*").alias("responses"), avg(class_value()).alias("nps"))
        .withColumn("share_pct", percent("responses", month_total))
    )


@query
def response_quarantine(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine every raw response that cleaning drops, with the rule that dropped it."""
    survey = Sources.checked(spark, source).survey
    return publish_quarantine(
        survey, resolve_output_folder(spark, output_dir), settings
    ).select(col("id").alias("response_id"), "drop_reason", "superseded_by", "copies")


@query
def cleaning_funnel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the monthly count and NPS of the responses that each cleaning rule drops."""
    return compute_cleaning_funnel(Sources.of(spark, source).survey, settings)
