"""Candidate segment generation and feature extraction for PII detection.

An entity contains a digit or an at sign, has bounded length, and never extends across prose. All
other tokens are labeled as outside in every segmentation, so the dynamic program only needs to
visit the regions around those characters to produce the same result as on the full text.
"""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillvoice.llm.pii_patterns import extract_digits, has_byte_parts, passes_luhn
from tillvoice.llm.semicrf import Lattice

FEATURE_SLOTS = 1 << 16

_NUM_FEATURES = 11
_MAX_ENTITY_TOKENS = 16
_ENTITY_LENGTH_RANGE = range(6, 129)
_CONTEXT_CHARACTERS = 32
# A digit or an at sign, which may be spelled out as in "ann [at] example [dot] org".
_ANCHOR = re.compile(r"[0-9@\[(](?:(?<=[0-9@])|[aA][tT][\])])")
_TOKEN = re.compile(r"[\[(](at|dot|\.)[\])]|([^\W_]+)|\S", re.IGNORECASE)
_EMAIL_SHAPE = re.compile(r"w(?:[._%+-]w)*@w(?:-w)*(?:\.w(?:-w)*)+")
_WORD_SHAPE = re.compile(r"[ax]|d\d+")


class _Token(NamedTuple):
    """A token whose `shape` is ``a`` (letters), ``dN`` (N digits), ``x`` (mixed) or its symbol."""

    start: int
    end: int
    text: str
    shape: str

    @property
    def is_word(self) -> bool:
        return self.shape in ("a", "x")

    @property
    def is_spelled_mark(self) -> bool:
        return self.shape in "@." and self.end - self.start > 1


class TokenRun(NamedTuple):
    """A candidate `lattice` and the text offsets (`bounds`) of each candidate."""

    lattice: Lattice
    bounds: np.ndarray


def might_contain_entity(text: str) -> bool:
    return _ANCHOR.search(text) is not None


def find_candidate_regions(text: str) -> Iterator[tuple[int, int]]:
    """Yield disjoint ranges of `text` that cover every possible entity and its context."""
    radius = _ENTITY_LENGTH_RANGE.stop + _CONTEXT_CHARACTERS
    start = end = 0
    for anchor in _ANCHOR.finditer(text):
        if anchor.start() - radius > end:
            if end:
                yield start, end
            start = anchor.start() - radius
        end = anchor.end() + radius
    if end:
        yield start, end


def find_token_runs(text: str) -> Iterator[TokenRun]:
    """Yield the maximal token runs that one entity could span, skipping any without candidates."""
    for start, end in find_candidate_regions(text):
        # Pad each end with two blank tokens so that every candidate has context.
        left_pad = _Token(start - 2, start - 2, "", "^")
        right_pad = _Token(end + 2, end + 2, "", "^")
        tokens = [
            left_pad,
            left_pad,
            *map(_parse_token, _TOKEN.finditer(text, start, end)),
            right_pad,
            right_pad,
        ]
        first = 2
        for last in range(2, len(tokens) - 2):
            if tokens[last + 1] is right_pad or not _can_join(
                text, tokens[last], tokens[last + 1]
            ):
                if _ANCHOR.search(text, tokens[first].start, tokens[last].end):
                    yield from _build_token_run(tokens, first, last + 1)
                first = last + 1


def _parse_token(match: re.Match) -> _Token:
    spelled_mark, word = match.groups()
    text = shape = (
        match[0] if not spelled_mark else "@" if spelled_mark.lower() == "at" else "."
    )
    if word:
        is_number = word.isascii() and word.isdigit()
        shape = (
            "a" if word.isalpha() else f"d{min(len(word), 20)}" if is_number else "x"
        )
    return _Token(match.start(), match.end(), text, shape)


def _can_join(text: str, left: _Token, right: _Token) -> bool:
    gap = text[left.end : right.start]
    is_prose = (left.is_word or right.is_word) and _gap(left, right)
    return not gap or gap == " " and not is_prose


def _gap(left: _Token, right: _Token) -> str:
    """Return the normalized whitespace between tokens, ignoring it around spelled-out symbols."""
    return (
        ""
        if left.end == right.start or left.is_spelled_mark or right.is_spelled_mark
        else " "
    )


def _build_token_run(tokens: list[_Token], first: int, stop: int) -> Iterator[TokenRun]:
    def iter_table_values() -> Iterator[int]:
        for start, end, shape, text in _candidates(tokens, first, stop):
            yield from (
                start - first,
                end - first,
                tokens[start].start,
                tokens[end - 1].end,
            )
            for feature_index, feature in enumerate(
                _extract_features(tokens, start, end, shape, text)
            ):
                yield zlib.crc32(feature.encode(), feature_index) % FEATURE_SLOTS

    table = np.fromiter(iter_table_values(), np.int32).reshape(-1, 4 + _NUM_FEATURES)
    if len(table):
        yield TokenRun(
            Lattice(stop - first, table[:, 0], table[:, 1], table[:, 4:]), table[:, 2:4]
        )


def _candidates(
    tokens: list[_Token], first: int, stop: int
) -> Iterator[tuple[int, int, str, str]]:
    """Yield each candidate's token range, shape and text without spaces, ordered by end index."""
    for last in range(first, stop):
        if not tokens[last].text.isalnum():
            continue
        shape = text = ""
        for start in range(last, max(first - 1, last - _MAX_ENTITY_TOKENS), -1):
            token = tokens[start]
            shape = (
                token.shape + (_gap(token, tokens[start + 1]) if shape else "") + shape
            )
            text = token.text + text
            is_valid_start = token.text.isalnum() or token.text in "+("
            if (
                is_valid_start
                and tokens[last].end - token.start in _ENTITY_LENGTH_RANGE
                and _ANCHOR.search(text)
            ):
                yield start, last + 1, shape, text


def _extract_features(
    tokens: list[_Token], start: int, end: int, shape: str, text: str
) -> list[str]:
    coarse_shape = _WORD_SHAPE.sub("w", shape)
    digits = extract_digits(text)
    digit_bucket = "lettered" if "a" in shape or "x" in shape else min(len(digits), 20)
    is_luhn_valid = (
        digit_bucket != "lettered" and digit_bucket >= 12 and passes_luhn(digits)
    )
    is_dotted_quad = coarse_shape == "w.w.w.w" and digit_bucket != "lettered"
    (far_left, left), (right, far_right) = (
        tokens[start - 2 : start],
        tokens[end : end + 2],
    )
    left_context = f"{left.shape[0]}{_gap(left, tokens[start])}"
    right_context = f"{_gap(tokens[end - 1], right)}{right.shape[0]}"
    return [
        "bias",
        shape,
        f"{coarse_shape} {digit_bucket}",
        f"{digit_bucket} {is_luhn_valid}",
        (
            f"quad {has_byte_parts(text)}"
            if is_dotted_quad
            else f"checksum {is_luhn_valid}"
        ),
        f"mailbox {bool(_EMAIL_SHAPE.fullmatch(coarse_shape))} {shape[-1] == 'a'}",
        f"{left_context}|{shape[0]}",
        f"{tokens[end - 1].shape[0]}|{right_context}",
        (
            " "
            if " " in left_context
            else f"{far_left.shape[0]}{_gap(far_left, left)}{left_context}"
        ),
        (
            " "
            if " " in right_context
            else f"{right_context}{_gap(right, far_right)}{far_right.shape[0]}"
        ),
        (left if left.is_word else far_left).text.lower(),
    ]
