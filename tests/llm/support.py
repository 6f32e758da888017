"""Helpers for building small test corpora. All text is synthetic."""

import random
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, plus a dotted name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    """key row digest fingerprint first kept keep_id lot rank good fold score spans doc
    names cuts id size step host path rule verdict weight count quality a.b""".split()
)

_SYLLABLES = "ba ke li mo nu ra se ti vo zu pra sto gli fen dor".split()
_VOCABULARY = [
    "".join(random.Random(index).choices(_SYLLABLES, k=min(1 + index // 12, 4)))
    for index in range(20_000)
]
_ZIPF_CUM_WEIGHTS = list(
    accumulate(1 / rank for rank in range(1, len(_VOCABULARY) + 1))
)


def generate_text(seed, num_words: int) -> str:
    """Generate text with Zipf-distributed word frequencies to mimic natural language."""
    return " ".join(
        random.Random(seed).choices(
            _VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
        )
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (903, "one"),
    (904, generate_text("long", 60_000)),
    (905, generate_text("twice", 40)),
    (905, generate_text("twice", 40)),
    (906, generate_text("this", 40)),
    (906, generate_text("that", 40)),
    (None, generate_text("nameless", 40)),
    (None, generate_text("this", 40)),
    (None, None),
    (-5, "Ünï\N{NO-BREAK SPACE}CODE 😀 \x00 İ ß " * 8),
]


def table(spark: SparkSession, rows: list[tuple], **types: str) -> DataFrame:
    """Build a three-partition DataFrame from `rows`, adding missing `CONFLICTING_COLUMN_NAMES`."""
    schema = pa.schema(
        {name: pa.type_for_alias(dtype) for name, dtype in types.items()}
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(types, r)) for r in rows], schema)
    )
    extra_columns = {
        name: lit("other") for name in CONFLICTING_COLUMN_NAMES if name not in types
    }
    return df.repartition(3).withColumns(extra_columns)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, doc_id="int64", text="string")


def read_parquet_rows(source_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def nulls_last(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0
