"""Compare two versions of the report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    col,
    lit,
    md5,
    posexplode,
    struct,
    to_json,
    unhex,
    when,
)

from tillvoice.catalog import query
from tillvoice.plans.core.report import publish_report, get_report_table
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources
from tillvoice.sources.tables import Table
from tillvoice.sources.workspace import resolve_output_folder

# Maps each change flag to the report columns populated by the corresponding lookup.
CHANGE_COLUMN_GROUPS = {
    "profile_changed": ("tax_id", "customer_gender", "age"),
    "order_changed": ("order_id", "order_datetime_raw"),
    "spend_changed": ("spending", "avg_ticket"),
}
_OLD, _NEW, _BOTH = 1, 2, 3


def diff_reports(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return added, removed and changed responses, with a flag per `CHANGE_COLUMN_GROUPS` entry.

    Before the shuffle, each row is reduced to one hash of all columns except `refreshed_at` and one
    hash per column group. A response's set of rows differs if any hash appears in only one version,
    which avoids joining or collecting rows.
    """
    column_groups = {
        "row": [name for name in new_df.columns if name != "refreshed_at"],
        **CHANGE_COLUMN_GROUPS,
    }
    digests = array(*(_hash_columns(columns) for columns in column_groups.values()))
    metadata = struct("builds", "month", "classification")
    change_type = when(col("builds") == _OLD, "removed").when(
        col("builds") == _NEW, "added"
    )
    change_flags = (
        bool_or((col("aspect") == index) & (col("builds") != _BOTH)).alias(name)
        for index, name in enumerate(column_groups)
    )
    return (
        old_df.withColumn("builds", lit(_OLD))
        .unionByName(new_df.withColumn("builds", lit(_NEW)))
        .select("*", posexplode(digests).alias("aspect", "digest"))
        .groupBy("response_id", "aspect", "digest")
        .agg(bit_or("builds").alias("builds"), F.max(metadata).alias("about"))
        .groupBy("response_id")
        .agg(
            *change_flags,
            bit_or("builds").alias("builds"),
            F.max("about").alias("about"),
        )
        .where("row")
        .select(
            "response_id",
            "about.month",
            "about.classification",
            change_type.otherwise("changed").alias("change"),
            *(
                when(col("builds") == _BOTH, col(name)).alias(name)
                for name in CHANGE_COLUMN_GROUPS
            ),
        )
    )


def _hash_columns(columns) -> Column:
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return unhex(md5(to_json(struct(*columns), json_options)))


@query
def report_version_diff(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    earlier_dir: str = "",
    reuse_report: bool = False,
) -> DataFrame:
    """Publish the report and its response-level diff against an earlier version.

    The baseline is the report in the output folder `earlier_dir` if given, otherwise the previous
    version. If there is no earlier version, every response is marked as added.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    if not reuse_report:
        publish_report(Sources.of(spark, source), output_dir, settings)
    report = get_report_table(spark, output_dir)
    new_df = report.read()
    previous_version = report.latest().version - 1
    if earlier_dir:
        old_df = get_report_table(spark, earlier_dir).read()
    else:
        old_df = report.read(previous_version) if previous_version else new_df.limit(0)
    return Table(spark, f"{output_dir}/report_version_diff").replace(
        diff_reports(old_df, new_df)
    )
