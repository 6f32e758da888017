"""Tokenize texts and split the token ids into pieces that fit a training sequence."""

import os
import struct
from collections.abc import Iterator, Sequence
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillvoice.llm.batches import (
    Batches,
    decode_utf8,
    batch_by_size,
    map_batches,
    iter_rows,
    utf8_text,
)

_ID_BYTES = 4
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_TEXT_BATCH_BYTES = 2 << 20
_WORD_CACHE_SIZE = 250_000
_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
)
# UTF-8 lead bytes of combining accents, which may compose with only one case of a letter.
_COMBINING_MARKS = (b"\xcc", b"\xcd")
_PROBE_TEXT = " It's  TWO\twords,\r\nor 3.\v\fÉtude... e.g.,so".encode()


def default_tokenizer() -> str:
    """Return the path to the word-level BPE vocabulary in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "name a tokenizer file, or set TOKENIZER_DIR to the folder that has it"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result if it exceeds `capacity` tokens.

    Returns `doc_id`, the zero-based `piece` index, its `start` token offset, its `length`, and the
    `ids` as little-endian 32-bit integers. A null or empty text yields only `end_id`. Every row
    produces its own pieces, even if its id is null or duplicated. `tokenizer_file` is read only on
    the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    eos_bytes = _pack_ids([end_id])

    def tokenize(batches: Batches) -> Batches:
        encoder = None
        for rows in batch_by_size(
            iter_rows(batches), lambda row: len(row[1]) + 1, _TEXT_BATCH_BYTES
        ):
            encoder = encoder or CachingEncoder(tokenizer_json)
            doc_ids, texts = zip(*rows)
            pieces = [
                (doc_id, *piece)
                for doc_id, ids in zip(doc_ids, encoder.encode(texts))
                for piece in _split_into_pieces(ids + eos_bytes, capacity)
            ]
            yield pa.record_batch(list(zip(*pieces)), schema=_PIECE_SCHEMA)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        docs.select(col("doc_id").cast("long"), utf8_text()), tokenize, schema
    )


def _split_into_pieces(ids: bytes, capacity: int) -> Iterator[tuple]:
    max_bytes = capacity * _ID_BYTES
    for index, offset in enumerate(range(0, len(ids), max_bytes)):
        piece = ids[offset : offset + max_bytes]
        yield index, index * capacity, len(piece) // _ID_BYTES, piece


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word when this does not change the output.

    Caching is safe if the tokenizer ignores case and whitespace and splits punctuation from words.
    This is detected by encoding a probe text.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._known: dict[bytes, bytes] = {}
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._case_matters = [
            *_COMBINING_MARKS,
            *(t.content.encode().lower() for t in added_tokens),
        ]
        self._by_word = self._word_by_word([_PROBE_TEXT]) == [self._whole(_PROBE_TEXT)]

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        cacheable = [
            self._by_word
            and not any(map(text.lower().__contains__, self._case_matters))
            for text in texts
        ]
        cached_ids = iter(self._word_by_word(list(compress(texts, cacheable))))
        return [
            next(cached_ids) if use_cache else self._whole(text)
            for text, use_cache in zip(texts, cacheable)
        ]

    def _whole(self, text: bytes) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [decode_utf8(text)], add_special_tokens=False
        )
        return _pack_ids(encoding.ids)

    def _word_by_word(self, texts: list[bytes]) -> list[bytes]:
        words, text_offsets = _pretokenize(texts)
        words = words.dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        get_cached = self._known.get
        ids = pa.array(
            [get_cached(word) or self._new_word(word) for word in unique_words],
            pa.binary(),
        )
        ids_by_text = pa.LargeListArray.from_arrays(
            text_offsets, ids.take(words.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _new_word(self, word: bytes) -> bytes:
        stripped = word.lstrip()
        # Call the model directly: most tokenizer time goes to steps that are no-ops for a-z words.
        if stripped.isalpha():
            ids = _pack_ids(
                [token.id for token in self._model.tokenize(stripped.decode())]
            )
        else:
            ids = self._whole(word)
        # Frequent words tend to appear first, so the cache needs no eviction.
        if len(self._known) < _WORD_CACHE_SIZE:
            self._known[word] = ids
        return ids


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _pretokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split `texts` into lowercased words and trailing punctuation, with each text's offsets."""
    data = b" ".join([b"", *texts]).translate(_NORMALIZATION_TABLE)
    codes = np.frombuffer(data, np.uint8)
    is_start = codes == ord(" ")
    punct_idx = np.flatnonzero((codes == ord(".")) | (codes == ord(",")))
    is_start[punct_idx] = (codes[punct_idx - 1] >= ord("a")) & (
        codes[punct_idx - 1] <= ord("z")
    )
    offsets = np.append(np.flatnonzero(is_start), len(data))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    text_offsets = np.searchsorted(
        offsets, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    return (
        pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers),
        text_offsets,
    )
