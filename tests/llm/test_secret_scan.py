"""Check secret detection against a full regex scan. All credentials are synthetic."""

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.support import EDGE_CASE_ROWS, documents, read_parquet_rows
from tests.support.compare import get_physical_plan, collect_sorted_rows
from tillvoice.llm import spans, trigrams
from tillvoice.llm.queries import secret_scan
from tillvoice.llm.secret_scan import BASE_RULES, FORMAT_RULES, SecretRule, find_secrets

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
# Secret kind -> (pattern, capture group to check, minimum length of that group).
REFERENCE_RULES = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]+"), 0, 16),
}
FAKE_SECRETS = {
    "private_key": "-----BEGIN TEST PRIVATE KEY-----",
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "X" * 12,
    "google": "AIza" + "X" * 35,
    "stripe": "sk_live_" + "X" * 16,
    "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    "bearer": "Bearer " + "X" * 24,
    "url_password": "://user:XXXX@",
}


def reference_spans(text: str | None) -> str:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return ",".join(span for *_, span in sorted(matches))


def matches_query(text: str, query) -> bool:
    if query is None or isinstance(query, str):
        return query is None or query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, term) for term in query.terms
    )


def collect_formatted_spans(df) -> list[tuple]:
    return collect_sorted_rows(df.select("doc_id", spans.format_spans(col("spans"))))


@given(
    st.sampled_from(
        [rule.pattern for rule in BASE_RULES + FORMAT_RULES]
        + [
            "ab(cd|e)?fg+h",
            "(abc|x)yz{2,}",
            "a[bc]{3}d*(ef|gh){2}",
            "abc.def|ghi[^j]kl",
            "é(abc)+",
        ]
    ),
    st.data(),
)
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert matches_query(text, trigrams.build_trigram_query(pattern))


def test_queries_require_only_mandatory_trigrams():
    assign_query, access_query, hex_query = (
        trigrams.build_trigram_query(rule.pattern) for rule in BASE_RULES
    )
    assert access_query.trigrams() == {"aki", "kia"} and hex_query is None
    assert matches_query("ApiKey", assign_query) and not matches_query(
        "pass the tok, a secr", assign_query
    )
    assert all(trigrams.build_trigram_query(rule.pattern) for rule in FORMAT_RULES)


def test_edge_cases_match_full_scan(at_scale):
    texts = [
        "😀 é API_KEY\" :  '"
        + "0123456789abcdef" * 2
        + " Token=short token="
        + "x" * 12,
        "token=secret: " + "x" * 20,
        "\N{KELVIN SIGN} to\N{KELVIN SIGN}en=" + "x" * 12 + " İ passwd=" + "x" * 11,
        "AKIA" + "X" * 13 + " AKIA" + "X" * 14 + "y AKIAAKIA" + "0" * 16,
        "f" * 15 + " " + "F" * 16 + " " + "f" * 16,
        ("ü " + "0a" * 9) * 3000,
    ]
    rows = (
        EDGE_CASE_ROWS
        + list(enumerate(texts))
        + [(None, texts[0]), (3, texts[0]), (3, texts[3])]
    )
    result_df = find_secrets(documents(at_scale, rows))
    assert Counter(collect_formatted_spans(result_df)) == Counter(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_detects_and_redacts_known_secret_formats(spark):
    docs_df = documents(
        spark,
        [(n, f"see {secret} here") for n, secret in enumerate(FAKE_SECRETS.values())],
    )
    secrets_df = find_secrets(docs_df).join(docs_df.select("doc_id", "text"), "doc_id")
    redacted = collect_sorted_rows(
        secrets_df.select("doc_id", spans.redact(col("text"), col("spans")))
    )
    assert redacted == [
        (n, f"see [{kind}] here") for n, kind in enumerate(FAKE_SECRETS)
    ]


def test_stored_index_limits_rule_to_candidate_documents(spark, tmp_path):
    docs_df = documents(spark, [(n, f"AKIA{n:016}") for n in (1, 2)])
    trigrams.build_inverted_index(docs_df.where("doc_id = 1")).write.parquet(
        str(tmp_path / "index")
    )
    result_df = find_secrets(docs_df, index=spark.read.parquet(str(tmp_path / "index")))
    assert collect_formatted_spans(result_df) == [
        (1, "access:0:20,hex:4:20"),
        (2, "hex:4:20"),
    ]


def test_sample_corpus_matches_full_scan(spark, sample_dir):
    expected = []
    for doc_id, text in read_parquet_rows(sample_dir, "documents", "doc_id", "text"):
        doc_spans = reference_spans(text)
        digest = hashlib.sha256(doc_spans.encode()).hexdigest()
        expected.append(
            (doc_id, *map(doc_spans.count, REFERENCE_RULES), digest, doc_spans)
        )
    assert collect_sorted_rows(secret_scan(spark, sample_dir)) == sorted(expected)


def test_rejects_rule_matching_empty_string():
    with pytest.raises(ValueError, match="empty text"):
        SecretRule("any", "x*")


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
