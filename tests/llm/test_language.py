"""Tests for hierarchical language identification (family, then language) on held-out text."""

import zlib

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, read_parquet_rows, table
from tests.support.compare import to_pandas, collect_sorted_rows
from tillvoice.llm.language import predict_language, train_language_model
from tillvoice.llm.queries import language_id
from tillvoice.llm.svm import SparseRow, fit_linear_svm

# The sentences are synthetic test data.
TRAINING_SENTENCES = {
    "es": [
        "el niño come una manzana en la ciudad",
        "los niños no tienen la llave de la ciudad",
    ],
    "pt": ["o menino come uma maçã na cidade", "os meninos não têm a chave da cidade"],
    "it": [
        "il bambino mangia una mela in città",
        "i bambini non hanno la chiave della città",
    ],
    "en": [
        "the child eats an apple in the town",
        "the children do not have the key of the town",
    ],
    "el": [
        "το παιδί τρώει ένα μήλο στην πόλη",
        "τα παιδιά δεν έχουν το κλειδί της πόλης",
    ],
}
HELD_OUT_SENTENCES = {
    "los niños no comen manzanas": "es",
    "os meninos não comem maçãs": "pt",
    "i bambini non mangiano mele": "it",
    "the children do not eat apples": "en",
    "τα παιδιά δεν τρώνε μήλα": "el",
}


def train_model(spark, rows: list[tuple], **options):
    docs = table(spark, rows, doc_id="int64", text="string", lang="string")
    return train_language_model(docs, **options)


def predict_languages(spark, model, rows: list[tuple]) -> list[tuple]:
    predictions = documents(spark, rows).select(
        "text", predict_language(model).alias("guess")
    )
    return collect_sorted_rows(predictions.select("text", "guess.*"))


def test_coordinate_descent_converges_near_minimum_loss():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(200, 2))
    labels = np.where(points @ [2, -1] + 0.5 + rng.normal(size=200) > 0, 1, -1)

    def loss(weights: np.ndarray) -> np.ndarray:
        margins = labels * (weights[..., :2] @ points.T + weights[..., 2:])
        return (weights**2).sum(axis=-1) / 2 + 0.1 * np.maximum(1 - margins, 0).sum(
            axis=-1
        )

    fitted_weights = fit_linear_svm(
        [SparseRow(np.arange(2), p) for p in points], labels.tolist(), 2, cost=0.1
    )
    grid = np.stack(np.meshgrid(*[np.linspace(-2, 2, 41)] * 3), axis=-1)
    assert loss(fitted_weights) == pytest.approx(loss(grid).min(), rel=0.01)


def test_distinguishes_languages_within_family(spark):
    model = train_model(
        spark,
        [
            (None, text, lang)
            for lang in TRAINING_SENTENCES
            for text in TRAINING_SENTENCES[lang]
        ],
    )
    assert {
        family: classifier.weights.shape[1]
        for family, classifier in model.within.items()
    } == {
        "Romance": 3,
        "Germanic": 0,
        "el": 0,
    }
    predictions = predict_languages(
        spark, model, [(1, text) for text in HELD_OUT_SENTENCES]
    )
    assert {text: lang for text, lang, *_ in predictions} == HELD_OUT_SENTENCES


def test_training_and_prediction_handle_edge_case_rows(at_scale):
    rows = [(*row, lang) for row in EDGE_CASE_ROWS for lang in (None, "en")] + [
        (1, "12 3", "de")
    ]
    predictions = predict_languages(
        at_scale, train_model(at_scale, rows), EDGE_CASE_ROWS + [(1, "42 ½ 😀")]
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    for text, lang, score, _ in predictions:
        assert (lang, score) == (
            ("en", 1) if any(map(str.isalpha, text or "")) else ("und", 0)
        )


def test_prediction_does_not_truncate_long_text(spark):
    model = train_model(
        spark, [(1, texts[0], lang) for lang, texts in TRAINING_SENTENCES.items()]
    )
    text = " ".join(
        [TRAINING_SENTENCES["en"][0]] * 8000 + [TRAINING_SENTENCES["pt"][0]] * 80_000
    )
    assert model.predict(text.encode())[0] == "pt"


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    predictions = to_pandas(language_id(spark, sample_dir))
    labels = predictions.doc_id.map(
        dict(read_parquet_rows(sample_dir, "documents", "doc_id", "lang"))
    )
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in predictions.doc_id
    ]
    assert (predictions.lang_pred == labels)[predictions.held_out].mean() > 0.98
    assert predictions.score.between(0, 1).all()


def test_empty_training_set_predicts_undetermined(spark):
    assert predict_languages(spark, train_model(spark, []), [(1, "word")]) == [
        ("word", "und", 0, None)
    ]
