"""A pseudonymised report for sharing, with no raw store, district, customer or order identifiers."""

import hashlib
import os
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha2, struct, unhex, when

from tillvoice.catalog import query
from tillvoice.operators.joins import skew_join
from tillvoice.operators.timelines import Timeline, total
from tillvoice.plans.core.report import publish_report, get_report_table
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources
from tillvoice.sources.tables import Table
from tillvoice.sources.workspace import materialize, resolve_output_folder

SECRET_ENV_VAR = "TILLVOICE_SHARING_SECRET"

_SHARED_COLUMNS = (
    "store_type",
    "classification",
    "score",
    "reason_group",
    "customer_gender",
    "age_band",
)
# The block size of SHA-256, and the inner and outer pads of HMAC (RFC 2104).
_HMAC_BLOCK_BYTES = 64
_HMAC_PADS = (0x36, 0x5C)


def hmac_token(column: str, secret: str) -> Column:
    """Return the HMAC-SHA256 of ``column:value``. A plain hash of a tax id could be brute-forced."""
    key = secret.encode()
    key = hashlib.sha256(key).digest() if len(key) > _HMAC_BLOCK_BYTES else key
    inner_key, outer_key = (
        lit(bytes(b ^ pad for b in key.ljust(_HMAC_BLOCK_BYTES, b"\0")))
        for pad in _HMAC_PADS
    )
    message = concat(lit(f"{column}:"), col(column).cast("string")).cast("binary")
    return sha2(concat(outer_key, unhex(sha2(concat(inner_key, message), 256))), 256)


def with_surrogate_label(
    df: DataFrame, output_column: str, prefix: str, key_columns: Sequence[str]
) -> DataFrame:
    """Add `output_column`, a label made of `prefix` and the dense rank of `key_columns`.

    The label is null when the last key column is null.
    """
    df = df.withColumn(
        "_value", when(col(key_columns[-1]).isNotNull(), struct(*key_columns))
    )
    distinct_keys = materialize(
        df.select("_value", lit(0).alias("_all")).dropna().distinct()
    )
    ranked = (
        Timeline.of(distinct_keys, "_all", ["_value"])
        .look_back(_before=total(lit(1)))
        .rows
    )
    labels = ranked.select(
        "_value", concat(lit(prefix), col("_before") + 1).alias(output_column)
    )
    return skew_join(df, labels, on="_value", spread_by="response_id").drop("_value")


def pseudonymise_report(report: DataFrame, secret: str) -> DataFrame:
    """Replace stores and districts with surrogate labels, and response and tax ids with tokens."""
    labelled = with_surrogate_label(report, "store_label", "Loja ", ["store_id"])
    labelled = with_surrogate_label(
        labelled, "district_label", "Distrito ", ["region_id", "district_name"]
    )
    return labelled.select(
        hmac_token("response_id", secret).alias("response_token"),
        hmac_token("tax_id", secret).alias("customer_token"),
        "month",
        "store_label",
        "district_label",
        "region_id",
        *_SHARED_COLUMNS,
    )


@query
def pseudonymised_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    secret: str = "",
    reuse_report: bool = False,
) -> DataFrame:
    """Publish the report, then a pseudonymised copy for sharing.

    Copies made with the same `secret` can be joined on their tokens. The secret defaults to the
    ``TILLVOICE_SHARING_SECRET`` environment variable, or else to a random value that is not stored.
    It is never written to the output, but can be recovered from the query plan, so this job's event
    logs must be kept private.
    """
    secret = secret or os.environ.get(SECRET_ENV_VAR) or secrets.token_hex()
    output_dir = resolve_output_folder(spark, output_dir)
    if not reuse_report:
        publish_report(Sources.of(spark, source), output_dir, settings)
    pseudonymised = pseudonymise_report(
        get_report_table(spark, output_dir).read(), secret
    )
    return Table(spark, f"{output_dir}/pseudonymised_report").replace(pseudonymised)
