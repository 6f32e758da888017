"""Weakly supervised PII training data for an unlabeled corpus.

Real examples are excerpts around digits and at signs in the corpus, labeled by the regex patterns.
Synthetic examples cover what those patterns miss. They embed generated entities in other common
formats, along with similar-looking numbers as hard negatives, between words from the corpus.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame

from tillvoice.llm.batches import Batches, decode_utf8, iter_rows, utf8_text
from tillvoice.llm.corpus import bounded_sample, lot
from tillvoice.llm.pii_patterns import (
    Span,
    extract_digits,
    passes_luhn,
    find_pattern_spans,
)
from tillvoice.llm.pii_segments import find_candidate_regions
from tillvoice.llm.spans import SPANS_TYPE

# Placeholders: # is a digit, B a number up to 255, G one above 255, W a word and H a hex string.
_CARD_TEMPLATES = (
    "################",
    "###############",
    "#### #### #### ####",
    "####-####-####-####",
    "####.####.####.####",
    "#### ###### #####",
)
_PII_TEMPLATES = {
    "email": (
        "W@W.W",
        "W.W@W.W.W",
        "W.##@W#.W.W",
        "W_W##@W-W.W",
        "W [at] W [dot] W",
        "W.W (at) W.W",
    ),
    "ip": ("B.B.B.B", "B[.]B[.]B[.]B"),
    "card": _CARD_TEMPLATES,
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "(##) #####-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
    ),
}
# Dates, amounts, versions, ranges, references and handles.
_NON_PII_TEMPLATES = (
    "####-##-##",
    "##.##.####",
    "##/##/#### ##:##",
    "#,###,###.##",
    "### ### ###",
    "#.##.#",
    "####-####",
    "## ## ## ## ##",
    "#### #### ####",
    "###-#-##-######-#",
    "######",
    "##########",
    "B.G.B.B",
    "B.B.B.G",
    "B.B.B.B.B",
    "W-####",
    "W@W",
    "H",
)
# Words that often precede an entity.
_CONTEXT_CUES = {
    "email": ("email:", "contact", "mail"),
    "ip": ("ip", "host", "from"),
    "card": ("card", "visa", "card:"),
    "phone": ("tel.", "phone:", "call", "fax"),
    None: ("order", "version", "isbn", "on", "no."),
}
_ENDINGS = ("", "", "", ".", ",", "\n")
_MIN_SYNTHETIC_EXAMPLES = 2000
_EXCERPT_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        ),
    }
)


def generate_weak_annotations(
    docs: DataFrame,
    max_documents: int = 2000,
    max_excerpts: int = 4,
    max_length: int = 1000,
) -> DataFrame:
    """Return labeled excerpts (`text`, `spans`) from a sample of at most `max_documents` docs.

    Each document contributes at most `max_excerpts` real excerpts of up to `max_length` characters,
    so that numeric tables cannot dominate. Null or empty text yields only synthetic examples.
    """
    num_docs = docs.count()
    sample_df = bounded_sample(
        docs.select(utf8_text(), lot().alias("lot")), max_documents, num_docs
    )
    synthetic_per_doc = -(
        -_MIN_SYNTHETIC_EXAMPLES // max(min(num_docs, max_documents), 1)
    )

    def annotate(batches: Batches) -> Batches:
        for text, seed in iter_rows(batches):
            text, rng = decode_utf8(text), random.Random(seed)
            real_excerpts = [
                text[start:end] for start, end in find_candidate_regions(text)
            ]
            real_excerpts = [
                excerpt for excerpt in real_excerpts if len(excerpt) <= max_length
            ]
            real_excerpts = rng.sample(
                real_excerpts, min(len(real_excerpts), max_excerpts)
            )
            excerpts = [
                (excerpt, find_pattern_spans(excerpt)) for excerpt in real_excerpts
            ]
            words = re.findall(r"[^\W\d_]{1,20}", text) or ["and"]
            excerpts += [
                _generate_synthetic_example(words, rng)
                for _ in range(synthetic_per_doc)
            ]
            yield pa.record_batch(list(zip(*excerpts)), schema=_EXCERPT_SCHEMA)

    return sample_df.mapInArrow(annotate, f"text string, spans {SPANS_TYPE}")


def _generate_synthetic_example(
    words: list[str], rng: random.Random
) -> tuple[str, list[Span]]:
    text = "".join(f"{word} " for word in rng.choices(words, k=rng.randrange(3)))
    spans = []
    for _ in range(rng.choice((1, 1, 2))):
        kind = rng.choice([*_PII_TEMPLATES, None, None, None])
        if rng.random() < 0.2:
            text += rng.choice(_CONTEXT_CUES[kind]) + " "
        value = _value(kind, words, rng)
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += value + rng.choice(_ENDINGS) + " "
    return text + " ".join(rng.choices(words, k=rng.randrange(3))), spans


def _value(kind: str | None, words: list[str], rng: random.Random) -> str:
    """Generate an entity of `kind`, or a hard negative (e.g. a Luhn-invalid card) if it is None."""
    generators = {
        "#": lambda: rng.choice(string.digits),
        "B": lambda: str(rng.randrange(rng.choice((10, 256, 256)))),
        "G": lambda: str(rng.randrange(256, 1000)),
        "W": lambda: rng.choice(words),
        "H": lambda: rng.randbytes(rng.randrange(8, 21)).hex(),
    }
    negative_templates = _CARD_TEMPLATES if rng.random() < 0.3 else _NON_PII_TEMPLATES
    template = rng.choice(_PII_TEMPLATES.get(kind, negative_templates))
    while True:
        value = "".join(
            generators[char]() if char in generators else char for char in template
        )
        if template not in _CARD_TEMPLATES or passes_luhn(
            extract_digits(value)
        ) == bool(kind):
            return value
