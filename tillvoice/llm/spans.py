"""Helpers for arrays of typed text spans, with zero-based, end-exclusive code point offsets."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    concat,
    concat_ws,
    greatest,
    lit,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort `spans` by start offset, breaking ties by the order of `kinds`."""

    def with_sort_key(span: Column) -> Column:
        rank = array_position(lit(list(kinds)), span["kind"])
        return struct(
            span["start"].alias("start"), rank.alias("rank"), span.alias("span")
        )

    return sort_array(transform(spans, with_sort_key))["span"]


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format `spans` as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def redact(text: Column, spans: Column) -> Column:
    """Replace each of the sorted `spans` in `text` with ``[kind]``. Overlaps share one mask."""

    def make_state(masked: Column, end: Column) -> Column:
        return struct(masked.alias("masked"), end.alias("end"))

    def mask_span(acc: Column, span: Column) -> Column:
        gap = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        appended = concat(acc["masked"], gap, lit("["), span["kind"], lit("]"))
        masked = when(span["start"] >= acc["end"], appended).otherwise(acc["masked"])
        return make_state(masked, greatest(acc["end"], span["end"]))

    def finish(acc: Column) -> Column:
        return concat(acc["masked"], substr(text, acc["end"] + 1))

    return aggregate(spans, make_state(lit(""), lit(0)), mask_span, finish)
