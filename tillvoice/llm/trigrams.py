"""An inverted trigram index for finding candidate documents in regular expression searches.

Based on Cox, "Regular expression matching with a trigram index" (2012). The index ignores case and
queries use only ASCII trigrams, so a query may return false positives but never false negatives.
"""

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    explode,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    size,
    substring,
    when,
    xxhash64,
)

from tillvoice.llm.corpus import document_key, text_or_empty

# A subexpression that matches more than this many strings is treated as matching anything.
_MAX_STRING_VARIANTS = 16
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean AND or OR over `terms`, each of which is a trigram or a nested query."""

    needs_all: bool
    terms: tuple["TrigramQuery | str", ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )

    def holds_for(self, doc_trigrams: Column) -> Column:
        """Return a predicate that checks whether the `doc_trigrams` array satisfies this query."""
        predicates = (
            (
                array_contains(doc_trigrams, term)
                if isinstance(term, str)
                else term.holds_for(doc_trigrams)
            )
            for term in self.terms
        )
        return reduce(operator.and_ if self.needs_all else operator.or_, predicates)


def build_trigram_query(pattern: str) -> TrigramQuery | None:
    """Return a query that all matches of `pattern` satisfy, or None if no trigram is required."""
    return _analyze_sequence(syntax.parse(pattern))[1]


def can_match_empty(pattern: str) -> bool:
    return syntax.parse(pattern).getwidth()[0] == 0


def doc_key() -> Column:
    """Return the hashed document key used in the index. Collisions only add extra candidates."""
    return xxhash64(document_key())


def build_inverted_index(docs: DataFrame) -> DataFrame:
    """Return distinct (`trigram`, `doc`) pairs, where a trigram is three bytes of lowercased text.

    The index can be persisted for reuse across searches. Otherwise Spark pushes the trigram filter
    below the shuffle and builds only the posting lists that a search needs.
    """
    texts = docs.where(octet_length("text") >= 3).select(
        doc_key().alias("doc"), lower(text_or_empty()).cast("binary").alias("bytes")
    )
    positions = texts.withColumn(
        "place", explode(sequence(lit(1), length("bytes") - 2))
    )
    trigram = substring("bytes", col("place"), 3).cast("string")
    return positions.select(trigram.alias("trigram"), "doc").distinct()


def candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each `doc` that matches any of `queries`, with the `names` of the matching queries."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    postings = index.where(col("trigram").isin(query_trigrams))
    doc_trigrams = postings.groupBy("doc").agg(collect_set("trigram").alias("present"))
    names = (
        when(query.holds_for(col("present")), name) for name, query in queries.items()
    )
    matches = doc_trigrams.select("doc", array_compact(array(*names)).alias("names"))
    return matches.where(size("names") > 0)


# The literal strings a subexpression can match (None if unknown or too many), and its query.
_RegexInfo = tuple[set[str] | None, TrigramQuery | None]


def _analyze_sequence(nodes: Iterable) -> _RegexInfo:
    queries, prefixes, is_exact = [], {""}, True
    for node in nodes:
        literals, query = _analyze_node(*node)
        if literals and len(prefixes) * len(literals) <= _MAX_STRING_VARIANTS:
            prefixes = {prefix + suffix for prefix in prefixes for suffix in literals}
        else:
            queries += [_literals_to_query(prefixes), None if literals else query]
            prefixes, is_exact = literals or {""}, False
    return prefixes if is_exact else None, _all(
        [*queries, _literals_to_query(prefixes)]
    )


def _analyze_node(opcode, value) -> _RegexInfo:
    if opcode is syntax.LITERAL and value < 128:
        return {chr(value).lower()}, None
    if opcode is syntax.RANGE and value[1] - value[0] < _MAX_STRING_VARIANTS:
        return _analyze_alternation(
            [
                _analyze_node(syntax.LITERAL, code)
                for code in range(value[0], value[1] + 1)
            ]
        )
    if opcode is syntax.IN:
        return _analyze_alternation([_analyze_node(*member) for member in value])
    if opcode is syntax.BRANCH:
        return _analyze_alternation([_analyze_sequence(branch) for branch in value[1]])
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if opcode in _ZERO_WIDTH:
        return {""}, None
    if opcode in _REPEATS:
        min_repeats, max_repeats, body = value
        if (min_repeats, max_repeats) == (0, 1):
            return _analyze_alternation([({""}, None), _analyze_sequence(body)])
        literals, query = _analyze_sequence(list(body) * min(min_repeats, 3))
        return literals if min_repeats == max_repeats <= 3 else None, query
    return None, None


def _analyze_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    literal_sets, queries = zip(*branches)
    literals = set().union(*literal_sets) if all(literal_sets) else None
    return (
        literals if literals and len(literals) <= _MAX_STRING_VARIANTS else None
    ), _or_query(queries)


def _literals_to_query(literals: set[str]) -> TrigramQuery | None:
    return _or_query(
        [_all([s[i : i + 3] for i in range(len(s) - 2)]) for s in sorted(literals)]
    )


def _all(terms) -> TrigramQuery | None:
    terms = tuple(dict.fromkeys(filter(None, terms)))
    return TrigramQuery(True, terms) if terms else None


def _or_query(terms) -> TrigramQuery | None:
    return TrigramQuery(False, tuple(terms)) if all(terms) else None
