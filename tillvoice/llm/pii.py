"""PII detection for email addresses, IP addresses, card numbers and phone numbers.

Regex patterns provide the baseline. A semi-Markov conditional random field adds what they miss:
alternative formats, non-ASCII letters, and adjacent entities that a regex merges into one match.
"""

from collections.abc import Iterator
from itertools import chain, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tillvoice.llm.batches import decode_utf8, apply_text_udf, iter_rows, utf8_text
from tillvoice.llm.pii_patterns import KINDS, Span, sort_spans, find_pattern_spans
from tillvoice.llm.pii_segments import (
    FEATURE_SLOTS,
    might_contain_entity,
    find_token_runs,
)
from tillvoice.llm.semicrf import Lattice, Segment, SemiCRF
from tillvoice.llm.spans import SPANS_TYPE
from tillvoice.sources.workspace import materialized

_LEARNING_RATE = 0.4


def detect_pii(model: SemiCRF) -> Column:
    """Return a struct of all PII `spans` in the `text` column and the regex-only `base` spans.

    Spans use code point offsets and are sorted by start, then kind. Predicted spans are added
    unless regex spans fully cover them. Null or empty text has no spans.
    """

    def find_spans(utf8: bytes) -> tuple[list[Span], list[Span]]:
        text = decode_utf8(utf8)
        if not might_contain_entity(text):
            return [], []
        base_spans = find_pattern_spans(text)
        covered_mask = bytearray(len(text))
        for _, start, end in base_spans:
            covered_mask[start:end] = b"\1" * (end - start)
        model_spans = [
            span
            for span in predict_spans(model, text)
            if 0 in covered_mask[span[1] : span[2]]
        ]
        return sort_spans(base_spans + model_spans), sort_spans(base_spans)

    return apply_text_udf(find_spans, f"spans {SPANS_TYPE}, base {SPANS_TYPE}")


def predict_spans(model: SemiCRF, text: str) -> Iterator[Span]:
    for lattice, bounds in find_token_runs(text):
        for candidate, kind in model.decode(lattice):
            yield KINDS[kind], *bounds[candidate].tolist()


def train_pii_model(
    annotated_df: DataFrame, epochs: int = 4, num_shards: int = 4
) -> SemiCRF:
    """Train on rows of `text` with fully annotated `spans`; null spans mean no entities.

    Each epoch trains on every shard in a separate task and averages the resulting parameters
    (McDonald et al., 2010). Spans that do not exactly match a candidate are skipped.
    """
    shard = pmod(F.hash("text"), lit(num_shards)).alias("shard")
    train_df = annotated_df.select(
        shard, xxhash64("text", "spans").alias("turn"), utf8_text(), "spans"
    )
    model = SemiCRF.untrained(FEATURE_SLOTS, len(KINDS))
    with materialized(train_df) as train_df:
        for _ in range(epochs):
            model = _train_epoch(model, train_df.repartitionById(num_shards, "shard"))
    return model


def _train_epoch(model: SemiCRF, train_df: DataFrame) -> SemiCRF:
    def train_shard(shard: pa.Table) -> pa.Table:
        excerpts = iter_rows(
            shard.sort_by("turn").select(["text", "spans"]).to_batches()
        )
        examples = chain.from_iterable(starmap(_iter_training_examples, excerpts))
        updated_model = model.improved(examples, _LEARNING_RATE)
        return pa.table(
            {name: [param.ravel()] for name, param in updated_model._asdict().items()}
        )

    schema = "weights array<double>, transitions array<double>"
    shard_params = train_df.groupBy("shard").applyInArrow(train_shard, schema).toArrow()
    if not shard_params.num_rows:
        return model
    means = (
        np.mean([param.values.to_numpy() for param in column], axis=0)
        for column in shard_params.columns
    )
    return SemiCRF(*(mean.reshape(param.shape) for mean, param in zip(means, model)))


def _iter_training_examples(
    utf8: bytes, spans: list[dict] | None
) -> Iterator[tuple[Lattice, list[Segment]]]:
    text = decode_utf8(utf8)
    kind_by_span = {
        (span["start"], span["end"]): KINDS.index(span["kind"]) for span in spans or []
    }
    annotated_mask = np.zeros(len(text), bool)
    for start, end in kind_by_span:
        annotated_mask[start:end] = True
    for lattice, bounds in find_token_runs(text):
        candidates = list(map(tuple, bounds.tolist()))
        gold_segments = [
            (i, kind_by_span[span])
            for i, span in enumerate(candidates)
            if span in kind_by_span
        ]
        matched_length = sum(
            candidates[i][1] - candidates[i][0] for i, _ in gold_segments
        )
        # Skip runs with a span that matches no candidate, as it would be learned as a non-entity.
        if matched_length == annotated_mask[bounds.min() : bounds.max()].sum():
            yield lattice, gold_segments
