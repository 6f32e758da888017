"""Tests that packing keeps each token once and is about as efficient as best-fit decreasing."""

import bisect
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, documents, read_parquet_rows, table
from tests.support.compare import collect_sorted_rows
from tillvoice.llm.packing import pack_pieces, assemble_sequences
from tillvoice.llm.queries import best_fit_packing, build_packing_plan
from tillvoice.llm.tokens import CachingEncoder, default_tokenizer, tokenize_into_pieces

PIECE_COLUMNS = ("doc_id", "piece", "start", "length")
EDGE_CASE_FRAGMENTS = [
    *"aJsΣé.,'^!1 \n\xa0\N{COMBINING CARON}",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def reference_pieces(
    rows: list[tuple], tokenizer_file: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = []
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = np.array(token_ids[start : start + capacity], "<u4")
            pieces.append((doc_id, piece_index, start, len(chunk), chunk.tobytes()))
    return pieces


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_bin = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(best_bin) if best_bin < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def validated_sequence_lengths(packed, capacity: int) -> list[list[int]]:
    """Return piece lengths per sequence, asserting that pieces are contiguous and fit `capacity`."""
    lengths_by_sequence = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert (
            offset == sum(lengths_by_sequence[sequence_id])
            and offset + length <= capacity
        )
        lengths_by_sequence[sequence_id].append(length)
    return sorted(lengths_by_sequence.values())


def pack_lengths(spark, lengths: list, capacity: int) -> list[list[int]]:
    return validated_sequence_lengths(
        pack_pieces(table(spark, list(zip(lengths)), length="int64"), capacity),
        capacity,
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_pieces_match_reference_tokenizer(spark, name):
    tokenizer_file = os.path.join(os.path.dirname(default_tokenizer()), name)
    rows = EDGE_CASE_ROWS + [
        (1, "a<|endoftext|>b ́é ΟΔΟΣ   it's\x1c4²"),
        (2, "a " * 4095),
    ]
    actual = collect_sorted_rows(
        tokenize_into_pieces(
            documents(spark, rows), tokenizer_file, capacity=4096, end_id=1
        )
    )
    assert Counter(actual) == Counter(reference_pieces(rows, tokenizer_file, 4096))


@pytest.fixture(scope="module")
def encoders():
    return CachingEncoder(Path(default_tokenizer()).read_text()), Tokenizer.from_file(
        default_tokenizer()
    )


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
        ).map("".join)
    )
)
def test_caching_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    encoded = encoder.encode([text.encode() for text in texts])
    actual = [np.frombuffer(token_ids, "<u4").tolist() for token_ids in encoded]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_assigns_pieces_to_best_fit_in_decreasing_length_order(spark):
    sequences = pack_lengths(spark, [55, 60, 70, 80, 29, 28, 15], 100)
    assert sequences == [[55], [60, 28], [70, 29], [80, 15]]


@pytest.mark.parametrize("shortest, longest", [(1, 100), (26, 50), (34, 34), (1, 1)])
def test_sequence_count_is_within_two_percent_of_sequential_best_fit(
    at_scale, shortest, longest
):
    rng = random.Random(longest)
    lengths = [rng.randint(shortest, longest) for _ in range(1500)]
    sequences = pack_lengths(at_scale, lengths, 100)
    assert Counter(sum(sequences, [])) == Counter(lengths)
    assert len(sequences) <= 1.02 * best_fit_decreasing(lengths, 100)


def test_assembled_sequences_preserve_token_ids(spark):
    rows = [row for row in EDGE_CASE_ROWS if len(row[1] or "") < 1000]
    pieces = tokenize_into_pieces(
        documents(spark, rows), default_tokenizer(), 64, end_id=1
    )
    actual = Counter()
    for row in assemble_sequences(pack_pieces(pieces, 64)).collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual.update(zip(row.doc_ids, (chunk.tobytes() for chunk in chunks)))
    assert actual == Counter(
        (p[0], p[-1]) for p in reference_pieces(rows, default_tokenizer(), 64)
    )


def test_sample_corpus_packing_is_lossless_and_efficient(spark, sample_dir):
    rows = read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (*p[:-1], zlib.crc32(p[-1]))
        for p in reference_pieces(rows, default_tokenizer(), 4096)
    ]
    packed = best_fit_packing(spark, sample_dir)
    assert collect_sorted_rows(packed, *PIECE_COLUMNS, "ids_crc32") == sorted(expected)
    assert len(validated_sequence_lengths(packed, 4096)) <= best_fit_decreasing(
        [p[3] for p in expected], 4096
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="not from 1 to 10"):
        pack_lengths(spark, [3, length], 10)


def test_empty_input_returns_no_rows(spark):
    assert build_packing_plan(documents(spark, [])).isEmpty()
