"""Test that models beat baselines on holdout data, avoid leakage, and match exact solutions."""

import random
from collections import Counter
from datetime import date, datetime
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.support.compare import (
    collect_as_dict,
    to_pandas,
    run_library_sql,
    collect_sorted_rows,
)
from tests.support.rows import answer, line, make_reason_mapping, read_sources
from tillvoice.plans.models.comments import (
    comment_class_model,
    comment_reason_model,
    predict_classes,
)
from tillvoice.plans.models.effects import adjusted_store_scores, score_drivers
from tillvoice.plans.models.forecast import store_nps_forecast
from tillvoice.plans.models.lapse import lapse_model
from tillvoice.plans.models.risk import detractor_risk_model
from tillvoice.plans.models.segments import RFM_COLUMNS, customer_segments
from tillvoice.plans.models.topics import comment_topics
from tillvoice.sources.models import Model
from tillvoice.sources.tables import Table

SPLIT_TIME = datetime(2026, 7, 1)
CLASSES = ["promoter", "neutral", "detractor"]


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def is_after_split(timestamp: datetime | None) -> bool:
    return timestamp is not None and timestamp >= SPLIT_TIME


def replace_responses_after_split(tables: dict) -> dict:
    """Return the tables with dummy values in all classified responses from the test period."""
    dummy = {
        "classification": "neutral",
        "score": 7,
        "reason": "Other",
        "comment": "whatever",
    }
    return tables | {
        "survey_responses": [
            (
                row | dummy
                if is_after_split(row["survey_answered_at"])
                and row["classification"] in CLASSES
                else row
            )
            for row in tables["survey_responses"]
        ]
    }


def test_comment_classifier_beats_baseline_and_saved_model_scores_new_rows(
    spark, sample_dir, sources_of, tmp_path
):
    result = to_pandas(comment_class_model(spark, sample_dir, output_dir=str(tmp_path)))
    assert result.response_id.is_unique and result.predicted_class.isin(CLASSES).all()
    labelled = result[result.classification.isin(CLASSES)]
    accuracy = (labelled.classification == labelled.predicted_class).mean()
    assert accuracy > labelled.classification.value_counts(normalize=True).max() + 0.2
    assert labelled.confidence.mean() == pytest.approx(accuracy, abs=0.05)

    # Synthetic comments. In the last one, only the final token is predictive.
    comments = [
        "Awful, a mess: straße",
        "AWFUL, A MESS: STRASSE",
        "zz " * 9000 + "awful",
    ]
    sources = sources_of(
        survey_responses=[answer(id, comment=c) for id, c in enumerate(comments)]
    )
    model = Model.load(spark, f"{tmp_path}/comment_class_model")
    scored = to_pandas(predict_classes(model, sources.survey)).set_index("response_id")
    assert set(scored.predicted_class) == {"detractor"}
    assert scored.confidence[0] == scored.confidence[1]


def test_comment_classifier_handles_zero_or_one_training_class(run_on):
    holdout = answer(2, "2026-08-01", comment="good", classification=None)
    result = run_on(
        comment_class_model, survey_responses=[holdout, answer(1, comment="10 👍")]
    )
    assert collect_sorted_rows(result) == [(2, None, None, None)]
    result = run_on(
        comment_class_model, survey_responses=[holdout, answer(1, comment="fine")]
    )
    assert collect_sorted_rows(result) == [(2, None, "promoter", 1.0)]


def test_comment_classifier_scores_all_holdout_comments_without_leakage(
    spark, odd_dir, run_on
):
    tables = read_sources(odd_dir)
    holdout = [
        row
        for row in tables["survey_responses"]
        if is_after_split(row["survey_answered_at"])
    ]
    result = collect_as_dict(
        comment_class_model(spark, odd_dir), "response_id", "confidence"
    )
    assert set(result) == {
        row["id"] for row in holdout if any(map(str.isalpha, row["comment"] or ""))
    }
    for row in holdout:
        row.update(classification="neutral", score=7)
    relabelled = run_on(comment_class_model, **tables)
    assert collect_as_dict(relabelled, "response_id", "confidence") == pytest.approx(
        result, abs=1e-9
    )


def test_comment_reason_model_scores_holdout_and_ungrouped_responses(run_on):
    def make_holdout_response(id, **overrides):
        return answer(id, "2026-08-02", "2026-08-01", **overrides)

    # Synthetic comments.
    rows = [
        *(answer(id, comment="a cheap offer") for id in range(5)),
        *(answer(id, comment="a kind cashier", reason="Staff") for id in range(5, 9)),
        answer(10, comment="So CHEAP!", reason=None),
        answer(11, comment="👍 10", reason=None),
        make_holdout_response(12, comment="kind\ncashier"),
        make_holdout_response(13, comment="never seen before", reason="Parking"),
        make_holdout_response(14, comment=None),
    ]
    mappings = [
        make_reason_mapping(name, name, name) for name in ("Price", "Staff", "Parking")
    ]
    result = run_on(
        comment_reason_model, survey_responses=rows * 2, reason_mapping=mappings
    )
    assert collect_sorted_rows(result) == [
        (10, False, "Price"),
        (12, True, "Staff"),
        (13, True, "Price"),
    ]


def test_comment_reason_model_beats_majority_class_baseline(spark, sample_dir):
    result = to_pandas(comment_reason_model(spark, sample_dir))
    labels = run_library_sql("standard_reasons", sample_dir).dropna(
        subset="reason_group"
    )
    assert (
        result.response_id.is_unique
        and result.predicted_group.isin(labels.reason_group).all()
    )
    assert list(result.has_group) == list(result.response_id.isin(labels.response_id))
    joined = result.merge(labels, on="response_id")

    def accuracy(prediction) -> float:
        return (
            (joined.reason_group == prediction).groupby(joined.response_id).any().mean()
        )

    assert (
        accuracy(joined.predicted_group)
        > accuracy(joined.reason_group.mode()[0]) + 0.25
    )


def test_detractor_risk_model_is_predictive_calibrated_and_reusable(
    spark, sample_dir, tmp_path
):
    result = to_pandas(
        detractor_risk_model(spark, sample_dir, output_dir=str(tmp_path))
    )
    assert area_under_roc(result.is_detractor, result.risk) > 0.7
    assert result.risk.mean() == pytest.approx(result.is_detractor.mean(), abs=0.03)

    rescored = detractor_risk_model(
        spark, sample_dir, output_dir=str(tmp_path), reuse_model=True
    )
    assert collect_as_dict(rescored, "response_id", "risk") == dict(
        zip(result.response_id, result.risk)
    )
    assert len(list(tmp_path.glob("*/versions/*"))) == 1


def test_detractor_risk_model_scores_all_holdout_responses_without_leakage(
    spark, odd_dir, run_on
):
    rows = run_library_sql("survey_rows", odd_dir).dropna(subset="class_value")
    risks = collect_as_dict(detractor_risk_model(spark, odd_dir), "response_id", "risk")
    assert set(risks) == set(rows.id[rows.survey_answered_at >= SPLIT_TIME])
    assert all(0 < risk < 1 for risk in risks.values())
    perturbed = run_on(
        detractor_risk_model, **replace_responses_after_split(read_sources(odd_dir))
    )
    assert collect_as_dict(perturbed, "response_id", "risk") == pytest.approx(
        risks, abs=1e-9
    )


def test_lapse_model_is_predictive_and_calibrated(spark, sample_dir):
    result = to_pandas(lapse_model(spark, sample_dir))
    assert area_under_roc(result.lapsed, result.lapse_probability) > 0.74
    assert result.lapse_probability.mean() == pytest.approx(
        result.lapsed.mean(), abs=0.06
    )


def test_lapse_model_uses_post_split_rows_for_labels_but_not_predictions(
    spark, odd_dir, run_on
):
    lines = run_library_sql("keyed_lines", odd_dir).dropna(
        subset=["line_value", "tax_id"]
    )
    lines = lines[(lines.line_value > 0) & (lines.tax_id != "")]
    pre_split = lines[lines.order_date.between("2025-07-01", SPLIT_TIME, "left")]
    post_split = lines[lines.order_date.between(SPLIT_TIME, "2027-01-01", "left")]
    result = to_pandas(lapse_model(spark, odd_dir)).set_index("tax_id")
    assert (
        result.recent_orders.to_dict()
        == pre_split.groupby("tax_id").order_id.nunique().to_dict()
    )
    assert set(result.index[result.lapsed]) == set(pre_split.tax_id) - set(
        post_split.tax_id
    )

    tables = replace_responses_after_split(read_sources(odd_dir))
    tables["order_lines"] = [
        row for row in tables["order_lines"] if not is_after_split(row["order_date"])
    ]
    perturbed = collect_as_dict(
        run_on(lapse_model, **tables), "tax_id", "lapse_probability"
    )
    assert perturbed == pytest.approx(result.lapse_probability.to_dict(), abs=1e-9)


def test_segments_have_low_inertia_and_correct_summary(spark, sample_dir, tmp_path):
    result = to_pandas(customer_segments(spark, sample_dir, output_dir=str(tmp_path)))
    spend = run_library_sql("customer_spend_12m", sample_dir).dropna(subset="tax_id")
    assert dict(zip(result.tax_id, result.order_count)) == dict(
        zip(spend.tax_id, spend.order_count)
    )
    log_rfm = np.log1p(result[list(RFM_COLUMNS)].clip(lower=0))
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = features.groupby(result.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == result.segment).mean() > 0.98
    assert distances[result.index, result.segment].sum() < 0.35 * features.size

    summary = to_pandas(Table(spark, f"{tmp_path}/segment_summary").read()).set_index(
        "segment"
    )
    responses = run_library_sql("survey_rows", sample_dir).merge(
        result, left_on="customer_tax_id", right_on="tax_id"
    )
    assert summary.customers.to_dict() == result.segment.value_counts().to_dict()
    scores = responses.groupby("segment").class_value.mean()
    assert summary.nps.to_dict() == pytest.approx(scores.to_dict())


def test_segments_cover_all_buyers_in_edge_case_data(spark, odd_dir):
    lines = run_library_sql("keyed_lines", odd_dir).dropna(
        subset=["line_value", "tax_id"]
    )
    buyers = lines[lines.order_date >= "2025-12-31"].groupby("tax_id")
    recency_days = (
        pd.Timestamp("2026-12-31") - buyers.order_date.max().dt.normalize()
    ).dt.days
    result = to_pandas(customer_segments(spark, odd_dir)).set_index("tax_id")
    assert result.recency_days.to_dict() == recency_days.clip(lower=0).to_dict()
    assert result.spending.to_dict() == buyers.line_value.sum().map(float).to_dict()
    assert set(result.segment) == {0, 1, 2, 3, 4}


def test_segmentation_returns_one_segment_when_all_customers_are_identical(run_on):
    result = run_on(
        customer_segments, order_lines=[line("a"), line("b", customer_cpf="7")]
    )
    assert collect_sorted_rows(result, "recency_days", "segment") == [
        (297, 0),
        (297, 0),
    ]


@pytest.mark.parametrize(
    "tables, error_ratio", [("sample_dir", 0.9), ("large_dir", 0.7)]
)
def test_forecast_beats_global_mean_baseline(spark, request, tables, error_ratio):
    data_dir = request.getfixturevalue(tables)
    rows = run_library_sql("rated_responses", data_dir).dropna(subset="store_id")
    history = rows[rows.ref_date < date(2026, 10, 1)]
    holdout = rows[rows.ref_date.between(date(2026, 10, 1), date(2026, 12, 31))]
    result = to_pandas(store_nps_forecast(spark, data_dir)).set_index("store_id")
    assert (
        result.history_responses.to_dict() == history.store_id.value_counts().to_dict()
    )
    actual = holdout.groupby("store_id").class_value.mean().reindex(result.index)
    assert list(result.actual_nps) == pytest.approx(list(actual), nan_ok=True)

    def weighted_sse(forecast) -> float:
        return (result.actual_responses * (forecast - result.actual_nps) ** 2).sum()

    assert weighted_sse(result.forecast_nps) < error_ratio * weighted_sse(
        history.class_value.mean()
    )


def test_forecast_has_no_leakage_from_target_quarter(spark, odd_dir, run_on):
    forecasts = collect_as_dict(
        store_nps_forecast(spark, odd_dir), "store_id", "forecast_nps"
    )
    tables = read_sources(odd_dir)
    for row in tables["survey_responses"]:
        if row["classification"] and (
            row["order_created_at"] or SPLIT_TIME
        ) >= datetime(2026, 10, 1):
            row["classification"] = "promoter"
    perturbed = run_on(store_nps_forecast, **tables)
    assert collect_as_dict(perturbed, "store_id", "forecast_nps") == pytest.approx(
        forecasts
    )
    assert set(collect_sorted_rows(perturbed, "actual_nps")) == {(100.0,)}


def test_forecast_from_single_response_equals_its_nps(run_on):
    rows = [
        answer(1),
        answer(2, "2026-10-02", "2026-10-01", classification="detractor"),
    ]
    assert collect_sorted_rows(run_on(store_nps_forecast, survey_responses=rows)) == [
        (7, 1, pytest.approx(100), 1, -100.0)
    ]


def fit_ridge(
    design: np.ndarray, target: pd.Series, penalties: list[float]
) -> np.ndarray:
    return np.linalg.solve(
        design.T @ design + np.diag(penalties), design.T @ target.to_numpy()
    )


@pytest.mark.parametrize(
    "session, tables", [("spark", "sample_dir"), ("at_scale", "odd_dir")]
)
def test_adjusted_scores_match_dense_ridge_solution(request, session, tables):
    session, data_dir = map(request.getfixturevalue, (session, tables))
    rows = run_library_sql("survey_rows", data_dir).dropna(
        subset=["store_id", "customer_tax_id"]
    )
    rows = rows[rows.score.between(0, 10)]
    stores = rows.groupby("store_id")
    design = (
        np.hstack(
            [pd.get_dummies(rows[key]) for key in ("store_id", "customer_tax_id")]
        )
        * 1.0
    )
    effects = fit_ridge(design, rows.score - rows.score.mean(), [5] * design.shape[1])
    result = to_pandas(adjusted_store_scores(session, data_dir)).sort_values("store_id")
    assert list(result.responses) == list(stores.size())
    assert list(result.customers) == list(stores.customer_tax_id.nunique())
    assert list(result.raw_score) == pytest.approx(list(stores.score.mean()))
    expected = rows.score.mean() + effects[: stores.ngroups]
    assert list(result.adjusted_score) == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_reason_group_coefficients_match_dense_ridge_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    stores = pd.DataFrame(read_sources(data_dir)["dim_store"]).dropna(
        subset="region_id"
    )
    rows = (
        run_library_sql("clean_responses", data_dir)
        .dropna(subset="external_id")
        .merge(stores)
    )
    reasons = run_library_sql("standard_reasons", data_dir)[
        ["response_id", "reason_group"]
    ].dropna()
    result = to_pandas(score_drivers(spark, data_dir)).sort_values(
        "reason_group", na_position="first"
    )
    regions = rows[rows.score.between(0, 10)].groupby("region_id")
    assert result.region_id.nunique() == regions.ngroups
    for region, region_rows in regions:
        target = region_rows.groupby("external_id").score.mean()
        joined = region_rows.merge(reasons)
        indicators = (
            pd.crosstab(joined.external_id, joined.reason_group).reindex(target.index)
            > 0
        )
        design = np.column_stack([np.ones(len(target)), indicators])
        fitted = result[result.region_id == region]
        assert list(fitted.reason_group[1:]) == list(indicators.columns)
        assert list(fitted.observations) == list(design.sum(axis=0))
        expected = fit_ridge(design, target, [0] + [1] * indicators.shape[1])
        assert list(fitted.coefficient) == pytest.approx(expected)


def test_topics_cluster_related_words_and_separate_sentiment_words(spark, large_dir):
    result = to_pandas(comment_topics(spark, large_dir))
    assert (
        not result.duplicated(["topic", "month"]).any()
        and result.share_pct.between(0, 100).all()
    )
    topics = result.drop_duplicates("topic")
    topic_of = {
        w: t.topic for t in topics.itertuples() for w in t.typical_words.split(", ")
    }
    assert (
        topic_of["parking"]
        == topic_of["trolley"]
        != topic_of["queue"]
        == topic_of["till"]
    )
    assert not {"the", "honestly"} & set(topic_of)
    subjects = {
        topic_of[word] for word in ("parking", "queue", "coupon", "refund", "locker")
    }
    assert len(subjects) == 5 and not subjects & {
        topic_of.get("excellent"),
        topic_of.get("awful"),
    }
    new_words = set(", ".join(topics.new_words).split(", "))
    assert "trolley" in new_words and "queue" not in new_words


def test_synthetic_topics_are_detected_and_counted_once_per_survey(run_on):
    # Each synthetic comment contains either two words from one topic or no topic words.
    topics = [["parking", "barrier", "garage"], ["prices", "coupon", "sale"]]
    rng = random.Random(1)
    rows = []
    expected = Counter()
    for id in range(0, 1200, 2):
        answered_at = rng.choice(["2026-01-01", "2026-02-01", None])
        comment = rng.choice(["whatever", "whatever", "the", "👍", None])
        if id < 100:
            topic = rng.choice(topics)
            comment = "The {} and the {}!".format(*rng.sample(topic, 2))
            expected[
                frozenset(topic), answered_at and date.fromisoformat(answered_at)
            ] += 1
        rows += [
            answer(id + n, answered_at, external_id=str(id), comment=comment)
            for n in (0, 1, 1)
        ]

    result = to_pandas(run_on(comment_topics, survey_responses=rows))
    words = result.typical_words.str.split(", ").map(frozenset)
    assert dict(zip(zip(words, result.month), result.comments)) == expected
    assert set(", ".join(result.new_words).split(", ")) == {
        *topics[0],
        "coupon",
        "sale",
    }


def test_detects_frequent_polarised_rare_and_large_vocabulary_topics(
    at_scale, sources_of
):
    # Synthetic comments. Each of the 1,600 isolated words is more frequent than "ev".
    isolated_words = [
        "".join(letters) for letters in product("bcdfghjklmnpq", repeat=3)
    ][:1600]
    large_vocab = [f"aisle{letter}" for letter in "abcdefghijklmn"]
    comments = [
        *[("The wifi password and signal", "promoter")] * 8000,
        *[("A cockroach, toilet sewage!", "detractor")] * 100,
        *[("EV charger", "neutral")] * 11,
        *[(" ".join(large_vocab[: 12 + n % 3]), "neutral") for n in range(90)],
        *[(word, "neutral") for word in isolated_words] * 15,
    ]
    rows = [
        answer(n, comment=text, classification=c)
        for n, (text, c) in enumerate(comments)
    ]
    rows.append(answer(-1, reason=" ".join(["Toilets", *large_vocab[:13]])))

    result = comment_topics(at_scale, sources_of(survey_responses=rows).folder)
    assert collect_sorted_rows(
        result, "typical_words", "new_words", "word_count", "comments", "nps"
    ) == [
        (", ".join(large_vocab[:12]), "aislen", 14, 90, 0),
        ("charger, ev", "charger, ev", 2, 11, 0),
        ("cockroach, sewage, toilet", "cockroach, sewage", 3, 100, -100),
        ("password, signal, wifi", "password, signal, wifi", 3, 8000, 100),
    ]
