"""Column expressions for normalizing free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substr,
    trim,
    upper,
    when,
)

# Zero-width characters found in pasted text and emoji.
INVISIBLE_CHARS = (
    "\N{ZERO WIDTH SPACE}\N{ZERO WIDTH JOINER}\N{WORD JOINER}\N{VARIATION SELECTOR-16}"
)
# Punctuation that varies between spellings of the same reason.
PUNCTUATION = "/,()"


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's built-in trim only removes spaces."""
    # The lookbehind tries each inner whitespace run only once, avoiding quadratic matching time.
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def normalize_text(text: Column) -> Column:
    """Normalize a reason for comparison: drop invisible characters, collapse spaces, uppercase."""
    visible_text = regexp_replace(text, f"[{INVISIBLE_CHARS}]", "")
    cleaned_text = trim_whitespace(regexp_replace(visible_text, r"[ \t\r\n\f]+", " "))
    # Fast path: most text is single-spaced printable ASCII, which is much cheaper to detect than clean.
    is_plain_ascii = text.rlike(r"\A[ -~]*+\z") & ~text.contains("  ")
    return upper(when(is_plain_ascii, trim(text)).otherwise(cleaned_text))


def remove_punctuation(text: Column) -> Column:
    """Remove slashes, commas and parentheses, preserving any surrounding spaces."""
    return regexp_replace(text, f"[{PUNCTUATION}]", "")


def sentence_case(text: Column) -> Column:
    """Uppercase the first character of `text` and lowercase the rest."""
    return concat(upper(left(text, lit(1))), lower(substr(text, lit(2))))


def has_letter(text: Column) -> Column:
    """Check whether `text` contains a Unicode letter, rather than only digits, symbols or emoji."""
    return text.rlike(r"\p{L}")


def words(text: Column) -> Column:
    """Tokenize `text` into lowercase runs of letters, preserving their order."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)
