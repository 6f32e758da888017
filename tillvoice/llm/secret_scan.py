"""Secret scanning using only built-in DataFrame functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tillvoice.llm import trigrams
from tillvoice.llm.corpus import text_or_empty
from tillvoice.llm.spans import SPANS_TYPE, sort_spans
from tillvoice.sources.workspace import materialize


@dataclass(frozen=True)
class SecretRule:
    """Reports the leftmost non-overlapping matches of `pattern` as spans of `kind`.

    A match whose `group` is shorter than `min_length` is dropped, and its text is not rescanned.
    The pattern must behave the same in Java and Python, and must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def __post_init__(self) -> None:
        if trigrams.can_match_empty(self.pattern):
            raise ValueError(f"the pattern of {self.kind} matches the empty text")


# Long values assigned to credential-like names, access key ids, and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The published formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY( BLOCK)?-----"),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule(
        "jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return the `doc_id` and the `spans` matched by `rules` for each row of `docs`.

    Each rule runs only on its candidates from the trigram `index`, or on all texts if it has no
    required trigram. Pass a stored result of `trigrams.build_inverted_index(docs)` to avoid
    rebuilding the index. Spans use code point offsets and are sorted by start, then rule. Null or
    empty text has no spans. Rows with null or duplicate ids are preserved, each with its own spans.
    """
    kinds = [rule.kind for rule in rules]
    if not kinds or len(set(kinds)) < len(kinds):
        raise ValueError("there must be at least one rule, and no two of one kind")
    queries = {rule.kind: trigrams.build_trigram_query(rule.pattern) for rule in rules}
    indexed_queries = {kind: query for kind, query in queries.items() if query}

    texts = docs.select(
        "doc_id", text_or_empty().alias("text"), trigrams.doc_key().alias("doc")
    )
    if indexed_queries:
        index = trigrams.build_inverted_index(docs) if index is None else index
        # Materialize for accurate size statistics, so a small candidate set can be broadcast
        # instead of shuffling the texts.
        texts = texts.join(
            materialize(trigrams.candidates(index, indexed_queries)), "doc", "left"
        )

    def apply_rule(rule: SecretRule) -> Column:
        is_candidate = (
            array_contains("names", rule.kind)
            if rule.kind in indexed_queries
            else lit(True)
        )
        spans = when(
            is_candidate, when(col("text").rlike(rule.pattern), _match_spans(rule))
        )
        return coalesce(spans, array().cast(SPANS_TYPE))

    detections = texts.select("doc_id", concat(*map(apply_rule, rules)).alias("spans"))
    return detections.select("doc_id", sort_spans(col("spans"), kinds).alias("spans"))


def _match_spans(rule: SecretRule) -> Column:
    """Return the spans matching `rule`. End offsets are prefix sums of gap and match lengths."""

    def get_match_lengths(group: int) -> Column:
        captures = regexp_extract_all("text", lit(rule.pattern), group)
        return transform(captures, lambda text: F.length(text))

    gaps = split("text", rule.pattern)
    offset_deltas = zip_with(
        gaps, get_match_lengths(0), lambda gap, length: F.length(gap) + length
    )
    matches = arrays_zip(
        _running_sum(array_compact(offset_deltas)).alias("end"),
        get_match_lengths(0).alias("length"),
        get_match_lengths(rule.group).alias("checked"),
    )
    return transform(
        F.filter(matches, lambda match: match["checked"] >= rule.min_length),
        lambda match: struct(
            lit(rule.kind).alias("kind"),
            (match["end"] - match["length"]).alias("start"),
            match["end"].alias("end"),
        ),
    )


def _running_sum(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, as array appends would take quadratic time."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(acc, lambda x, i: x + zeroifnull(get(acc, i - stride)))

    return aggregate(
        sequence(lit(0), log2(size(values)).cast("int")), values, scan_step
    )
