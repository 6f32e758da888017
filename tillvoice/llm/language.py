"""Hierarchical language identification: predict the family, then the language within it.

Both stages use linear support vector machines (SVMs) on character n-grams: one-vs-rest for the
families, then one-vs-one for the languages of the predicted family. A classifier that only has to
separate two closely related languages can focus its weights on their few differences.
"""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, coalesce, col, lit, row_number, when

from tillvoice.llm.arrays import code_points, ngram_hashes, top_bits
from tillvoice.llm.batches import decode_utf8, apply_text_udf, utf8_text, values_of
from tillvoice.llm.corpus import lot
from tillvoice.llm.svm import SparseRow, fit_linear_svm, normalize_row
from tillvoice.sources.workspace import materialized

UNDETERMINED = "und"
# ISO 639-1 codes by language family. Any unlisted language is treated as its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Finnic": ("et", "fi"),
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Indo-Aryan": ("bn", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "tr", "uz"),
}

_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 16
_CHAR_BATCH_SIZE = 1 << 18
_MAX_LANGUAGES = 256
# Scales a margin of 1 to odds of about 20 to 1.
_LOG_ODDS_PER_MARGIN = 3.0


def profile(text: bytes) -> SparseRow:
    """Return normalised square roots of hashed n-gram counts. Non-letter runs act as one space."""
    lowercased = decode_utf8(text).lower()
    starts = range(0, len(lowercased) + 1, _CHAR_BATCH_SIZE)
    chunks = (lowercased[start : start + _CHAR_BATCH_SIZE] for start in starts)
    counts = reduce(np.add, map(_ngram_counts, chunks))
    indices = np.flatnonzero(counts > 0)
    return normalize_row(indices, np.sqrt(counts[indices], dtype=np.float32))


def _ngram_counts(text: str) -> np.ndarray:
    codes = code_points(f" {text} ")
    is_letter = np.strings.isalpha(codes.view("U1"))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[0] = is_letter.any()
    hashes = ngram_hashes(
        (codes * is_letter)[keep_mask].astype(np.uint64), _MAX_NGRAM_LENGTH
    )
    return np.bincount(top_bits(hashes, _HASH_BITS), minlength=1 << _HASH_BITS)


class MulticlassSVM(NamedTuple):
    """A classifier over `classes`. Each column of `weights` is a binary SVM, with the bias last."""

    classes: list[str]
    weights: np.ndarray

    def one_versus_rest(self, features: SparseRow) -> tuple[str, float]:
        """Return the class with the largest margin and its probability, using one SVM per class."""
        odds = np.exp(self._log_odds(features))
        return self.classes[odds.argmax()], float(odds.max() / odds.sum())

    def one_versus_one(self, features: SparseRow) -> tuple[str, float]:
        """Return the class with the most pairwise votes and its probability, which breaks ties."""
        num_classes = len(self.classes)
        pairwise_log_odds = np.zeros((num_classes, num_classes))
        pairwise_log_odds[~np.tri(num_classes, dtype=bool)] = self._log_odds(features)
        pairwise_log_odds -= pairwise_log_odds.T
        probabilities = 1 / np.exp(-pairwise_log_odds).sum(axis=1)
        best_idx = np.argmax((pairwise_log_odds > 0).sum(axis=1) + probabilities)
        return self.classes[best_idx], float(probabilities[best_idx])

    def _log_odds(self, features: SparseRow) -> np.ndarray:
        margins = (
            features.values @ self.weights.take(features.slots, axis=0)
            + self.weights[-1]
        )
        return _LOG_ODDS_PER_MARGIN * margins


class LanguageModel(NamedTuple):
    """A family classifier (`families`) and one language classifier per family (`within`)."""

    families: MulticlassSVM
    within: dict[str, MulticlassSVM]

    def predict(self, text: bytes) -> tuple[str, float, str | None]:
        features = profile(text)
        if not len(features.slots) or not self.within:
            return UNDETERMINED, 0.0, None
        family, family_prob = self.families.one_versus_rest(features)
        language, language_prob = self.within[family].one_versus_one(features)
        return language, family_prob * language_prob, family


def predict_language(model: LanguageModel) -> Column:
    """Predict the `lang`, a `score` from 0 to 1, and the language `family` of the `text` column.

    Returns ``und`` with a score of 0 for texts that are null or have no letters, and for all
    texts if the model had no training data.
    """
    return apply_text_udf(model.predict, "lang string, score double, family string")


def train_language_model(
    docs: DataFrame,
    examples_per_class: int = 1000,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
    cost: float = 1.0,
) -> LanguageModel:
    """Train on the rows of `docs` that have a `lang` label and at least one letter in `text`.

    Each binary SVM is fitted in its own task, on the full texts of at most `examples_per_class`
    sampled documents per class. That quota is split evenly among the languages in the class.
    """
    with materialized(_sample_examples(docs, examples_per_class)) as examples:
        family_by_lang = {
            code: name for name, codes in families.items() for code in codes
        }
        languages = {row.lang for row in examples.select("lang").distinct().collect()}
        members = defaultdict(list)
        for language in sorted(languages):
            members[family_by_lang.get(language, language)].append(language)

        one_vs_rest = [
            (langs, sorted(languages.difference(langs))) for langs in members.values()
        ]
        problems = [
            one_vs_rest,
            *(list(combinations(zip(langs), 2)) for langs in members.values()),
        ]
        weights = _fit_binary_svms(
            examples, sum(problems, []), examples_per_class, cost
        )
    model_weights = np.split(
        weights, np.cumsum([len(group) for group in problems[:-1]], dtype=int)
    )
    classes = [list(members), *members.values()]
    family_svm, *lang_svms = (
        MulticlassSVM(names, w.T.copy()) for names, w in zip(classes, model_weights)
    )
    return LanguageModel(family_svm, dict(zip(members, lang_svms)))


def _sample_examples(docs: DataFrame, max_per_lang: int) -> DataFrame:
    """Sample up to `max_per_lang` texts per `lang`, with their `rank` in the sampling order."""
    labelled = docs.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = labelled.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    # Downsample before the shuffle so that frequent languages do not cause skew.
    rates = (
        when(col("lang") == lang, 1.2 * max_per_lang / count) for lang, count in counts
    )
    sampled = labelled.select("lang", utf8_text(), lot().alias("lot"))
    sampled = sampled.where(col("lot") <= coalesce(*rates, lit(0.0)))
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    return sampled.select("lang", "text", rank.alias("rank")).where(
        col("rank") <= max_per_lang
    )


def _fit_binary_svms(
    examples: DataFrame, problems: list, max_per_class: int, cost: float
) -> np.ndarray:
    """Fit one row of weights per binary problem, given as (positive, negative) language lists."""
    weights = np.zeros((len(problems), (1 << _HASH_BITS) + 1), np.float32)
    if not problems:
        return weights

    def fit_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("lang", "ascending"), ("rank", "ascending")])
        features = list(map(profile, values_of(table["text"])))
        coefs = fit_linear_svm(
            features, table["sign"].to_pylist(), 1 << _HASH_BITS, cost
        )
        return pa.table(
            {"duel": table["duel"][:1], "weights": [coefs.astype("f4").tobytes()]}
        )

    quotas = [
        {
            "duel": idx,
            "lang": language,
            "sign": sign,
            "quota": max(max_per_class // len(langs), 1),
        }
        for idx, problem in enumerate(problems)
        for sign, langs in zip((1, -1), problem)
        for language in langs
    ]
    quotas = examples.sparkSession.createDataFrame(
        pa.Table.from_pylist(quotas), "duel int, lang string, sign int, quota int"
    )
    training_df = examples.join(broadcast(quotas), "lang").where("rank <= quota")
    grouped = training_df.repartitionById(len(problems), "duel").groupBy("duel")
    for row in grouped.applyInArrow(fit_group, "duel int, weights binary").collect():
        weights[row.duel] = np.frombuffer(row.weights, np.float32)
    return weights
