"""Row factories for the raw tables. All names, tax IDs and comments are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tillvoice.settings import Settings
from tillvoice.sources.raw import SCHEMAS

TAX_ID = "00000000042"
# The final run of the reporting period. All tests and SQL statements assume this as-of time.
YEAR_END_SETTINGS = Settings(run_time=datetime(2026, 12, 31, 12))

_CLASSES = {"P": "promoter", "N": "neutral", "D": "detractor", "U": "unrated"}
_IDS = count(1000)


def at(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


def answer(
    id, answered="2026-03-10 12:00", ordered="2026-03-09 12:00", **changes
) -> dict:
    """Build a survey response that passes every cleaning rule, then apply the overrides in `changes`."""
    return {
        "id": id,
        "survey_answered_at": at(answered),
        "order_created_at": at(ordered),
        "external_id": f"order-{id}",
        "journey": "physical_store",
        "store_ref": "7",
        "customer_ref": "42",
        "score": 10,
        "classification": "promoter",
        "reason": "Price",
        **changes,
    }


def answers(class_codes: str, day="2026-03-10", store=7, **changes) -> list[dict]:
    """Build one response per letter in `class_codes`, each with a new ID and submitted on its order date."""
    changes = {"store_ref": str(store), **changes}
    return [
        answer(next(_IDS), day, day, classification=_CLASSES[code], **changes)
        for code in class_codes
    ]


def store(store_id, region_id=1, **changes) -> dict:
    return {"store_id": store_id, "region_id": region_id, **changes}


def line(order_id, time="2026-03-09 12:00", value="10.00", **changes) -> dict:
    return {
        "order_id": order_id,
        "order_date": at(time),
        "customer_cpf": TAX_ID,
        "order_line_total_value": None if value is None else Decimal(value),
        **changes,
    }


def make_profile(customer_id, modified="2025-05-01", **changes) -> dict:
    return {
        "customer_id": customer_id,
        "brand": "A",
        "customer_cpf": TAX_ID,
        "customer_gender": "F",
        "customer_birth_date": date(1990, 12, 31),
        "customer_last_modification": at(modified),
        "customer_registration_date": at("2020-01-01"),
        **changes,
    }


def make_reason_mapping(old_reason, new_reason, group="Pricing", **changes) -> dict:
    return {
        "channel": "Physical Store",
        "base_classification": "Promoter",
        "old_reason": old_reason,
        "new_reason": new_reason,
        "score_band": "9-10",
        "reason_group": group,
        **changes,
    }


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write `rows` as one Parquet file with the schema of `table`; missing fields are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(DataType.fromDDL(SCHEMAS[table]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def read_sources(folder: str) -> dict[str, list[dict]]:
    """Read all five raw tables in the format accepted by `write_sources`."""
    return {
        table: pq.read_table(f"{folder}/{table}.parquet").to_pylist()
        for table in SCHEMAS
    }


def write_sources(folder: Path, **tables: list[dict]) -> str:
    """Write all five raw tables to `folder`; omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)
