"""The five raw tables, read with declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from tillvoice.sources.files import Location

SCHEMAS = {
    "survey_responses": """
        id bigint, survey_answered_at timestamp_ntz, order_created_at timestamp_ntz,
        external_id string, journey string, store_ref string, customer_ref string, score int,
        classification string, reason string, comment string""",
    "order_lines": """
        order_id string, order_date timestamp_ntz, customer_id bigint, customer_cpf string,
        customer_cnpj string,
        exclusive_physical struct<customer_cpf_ame: string, employee_cpf: string>,
        order_line_total_value decimal(12, 2), department string, payment_type string""",
    "customer_profiles": """
        customer_id bigint, brand string, customer_cpf string, customer_cnpj string,
        customer_gender string, customer_birth_date date,
        customer_last_modification timestamp_ntz, customer_registration_date timestamp_ntz""",
    "dim_store": """
        store_id bigint, store_name string, store_type string, region_id bigint,
        district_name string, state string""",
    "reason_mapping": """
        channel string, base_classification string, old_reason string, new_reason string,
        score_band string, reason_group string""",
}


class SourceError(ValueError):
    """A raw table is missing or does not match its declared schema."""


@dataclass(frozen=True)
class Sources:
    """Locations of and readers for the raw tables.

    Attributes:
        folder: contains each table as ``NAME.parquet``, either a file or a directory.
        catalog: maps table names to catalog names, for tables read from the session catalog.
        strict: whether to validate each table with `check` before its first read.
    """

    spark: SparkSession
    folder: str | None = None
    catalog: Mapping[str, str] = field(default_factory=dict)
    strict: bool = False
    _checked: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "Sources":
        return source if isinstance(source, cls) else cls(spark, source)

    @classmethod
    def checked(cls, spark: SparkSession, source: "Source") -> "Sources":
        """Return sources that validate schemas, so a job cannot publish from an invalid table."""
        sources = cls.of(spark, source)
        return sources if sources.strict else replace(sources, strict=True)

    def path(self, table: str) -> str:
        if self.folder is None:
            raise SourceError(
                f"{table} has no name in the catalog, and there is no source folder"
            )
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        if self.strict and table not in self._checked:
            self.check(table)
        if table in self.catalog:
            return self._as_stored(table).select(
                *DataType.fromDDL(SCHEMAS[table]).names
            )
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def fingerprint(self) -> dict[str, str] | None:
        """Return file fingerprints for change detection, or None if any catalog table is used."""
        if self.catalog:
            return None
        return {
            path: Location(self.spark, path).fingerprint()
            for path in map(self.path, SCHEMAS)
        }

    @property
    def survey(self) -> DataFrame:
        """One row per reason selected in a response. Rows with the same id are exact duplicates."""
        return self.read("survey_responses")

    @property
    def lines(self) -> DataFrame:
        """One row per order line."""
        return self.read("order_lines")

    @property
    def profiles(self) -> DataFrame:
        """One row per saved version of a customer account."""
        return self.read("customer_profiles")

    @property
    def stores(self) -> DataFrame:
        """One row per store."""
        return self.read("dim_store")

    @property
    def mapping(self) -> DataFrame:
        """The manually maintained mapping from old to new reason labels."""
        return self.read("reason_mapping")

    def check(self, *tables: str) -> None:
        """Validate `tables` (default: all), raising a `SourceError` that lists every schema error.

        Reading with a declared schema fills a missing column with nulls, so a renamed column
        would otherwise silently produce an empty report.
        """
        tables = tables or tuple(SCHEMAS)
        errors = [error for table in tables for error in self._problems(table)]
        if errors:
            raise SourceError("unusable sources: " + "; ".join(errors))
        self._checked.update(tables)

    def _as_stored(self, table: str) -> DataFrame:
        if table in self.catalog:
            return self.spark.table(self.catalog[table])
        return self.spark.read.parquet(self.path(table))

    def _problems(self, table: str) -> list[str]:
        try:
            actual_types = _get_leaf_types(self._as_stored(table).schema)
        except AnalysisException as error:
            return [f"{table} cannot be read ({error.getCondition()})"]
        return [
            f"{table}.{column} must be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in _get_leaf_types(
                DataType.fromDDL(SCHEMAS[table])
            ).items()
            if actual_types.get(column) != expected_type
        ]


# A query's input: a folder of raw tables, or `Sources` that may also reference catalog tables.
Source = str | Sources


def _get_leaf_types(schema: StructType, prefix: str = "") -> dict[str, str]:
    types = {}
    for column in schema:
        name = prefix + column.name.lower()
        if isinstance(column.dataType, StructType):
            types.update(_get_leaf_types(column.dataType, f"{name}."))
        else:
            types[name] = column.dataType.simpleString()
    return types
