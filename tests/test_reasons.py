"""Test reason normalisation and mapping. All strings, including corrupted ones, are synthetic."""

import random
import re

from tests.support.compare import collect_as_dict, collect_sorted_rows
from tests.support.rows import answer, make_reason_mapping
from tillvoice.plans.core.reasons import REASON_COLUMNS, standard_reasons
from tillvoice.plans.quality.mapping import (
    reason_normal_forms,
    unmapped_reason_suggestions,
)


def responses_with_reasons(*reasons) -> list[dict]:
    return [answer(id, reason=reason) for id, reason in enumerate(reasons)]


def test_normalisation_ignores_case_whitespace_and_invisible_characters(run_on):
    expected = {
        " low price ": "LOW PRICE",
        "low \t\n price": "LOW PRICE",
        "low \u200b pri\u2060ce\ufe0f": "LOW PRICE",
        "\xa0café\u3000": "CAFÉ",
        "low\xa0price": "LOW\xa0PRICE",
        "low\vprice": "LOW\vPRICE",
        "price\n": "PRICE",
        "a " * 50_000: "A " * 49_999 + "A",
        "": "",
    }
    result = run_on(
        reason_normal_forms, survey_responses=responses_with_reasons(*expected)
    )
    assert collect_as_dict(result, "reason", "normal_text") == expected


def test_normalisation_matches_python_reference_on_random_strings(run_on):
    whitespace = "\t\n\v\f\r" + "".join(
        filter(str.isspace, map(chr, range(0x20, 0x3001)))
    )
    invisible = "\u200b\u200d\u2060\ufe0f"
    rng = random.Random(2)
    alphabets = ["ab  ", f"aé\x1f/   {whitespace}{invisible}"]
    texts = {"".join(rng.choices(rng.choice(alphabets), k=n % 9)) for n in range(3000)}

    def normalise(text: str) -> str:
        visible = "".join(c for c in text if c not in invisible)
        return " ".join(re.split("[ \t\r\n\f]+", visible)).strip(whitespace).upper()

    result = run_on(
        reason_normal_forms, survey_responses=responses_with_reasons(*texts)
    )
    assert collect_as_dict(result, "reason", "normal_text") == {
        text: normalise(text) for text in texts
    }


def test_first_matching_step_takes_precedence(run_on):
    mappings = [
        make_reason_mapping("Wait (long)", "slow TILL"),
        make_reason_mapping("Wait, long", "Long queue"),
        make_reason_mapping("Staff / team", "Kind staff"),
        make_reason_mapping("Kind staff", "Helpful staff"),
    ]
    reasons = [
        "wait (LONG)",
        "Staff , team",
        "long queue",
        "Kind staff",
        "STAFF TEAM",
        None,
        "",
    ]
    result = run_on(
        standard_reasons,
        survey_responses=responses_with_reasons(*reasons),
        reason_mapping=mappings,
    )
    assert collect_sorted_rows(result, "response_id", "match_step", "reason") == [
        (0, "exact", "Slow till"),
        (1, "no_punct", "Kind staff"),
        (2, "already_new", "Long queue"),
        (3, "exact", "Helpful staff"),
        (4, "unmapped", "Staff team"),
        (5, "no_reason", "No response"),
        (6, "unmapped", ""),
    ]


def test_mapping_requires_store_channel_and_matching_classification(run_on):
    mappings = [
        make_reason_mapping("Price", "Online deal", channel="Online"),
        make_reason_mapping("Price", "Lower-case channel", channel="physical store"),
        make_reason_mapping(
            "Price", "Too dear", base_classification="DETRACTOR", score_band=None
        ),
    ]
    rows = [
        answer(1),
        answer(2, classification="detractor"),
        answer(3, classification="Detractor"),
    ]
    result = run_on(standard_reasons, survey_responses=rows, reason_mapping=mappings)
    assert collect_sorted_rows(result, "response_id", *REASON_COLUMNS) == [
        (1, "Price", "9-10", None),
        (2, "Too dear", "0-6", "Pricing"),
        (3, "Price", None, None),
    ]


def test_mapping_keeps_distinct_matches_and_removes_duplicates(run_on):
    mappings = [
        make_reason_mapping("Price", "Good deals"),
        make_reason_mapping("price ", "GOOD DEALS", score_band=None),
        make_reason_mapping("Price", "Good deals", "Offers"),
        make_reason_mapping("Price", None),
        make_reason_mapping("Price", "PRICE"),
    ]
    result = run_on(
        standard_reasons, survey_responses=[answer(1)], reason_mapping=mappings
    )
    assert collect_sorted_rows(result, "reason", "reason_group") == [
        ("Good deals", "Offers"),
        ("Good deals", "Pricing"),
        ("Price", "Pricing"),
    ]


def test_suggests_closest_reason_within_edit_distance_three(run_on):
    rows = responses_with_reasons("Pirce", "Price😀😀😀", "Price!!!!", "Prixe")
    mappings = [make_reason_mapping("Price", "Prize")]
    result = run_on(
        unmapped_reason_suggestions, survey_responses=rows, reason_mapping=mappings
    )
    assert collect_sorted_rows(result, "normal_text", "suggestion", "distance") == [
        ("PIRCE", "PRICE", 2),
        ("PRICE!!!!", None, None),
        ("PRICE😀😀😀", "PRICE", 3),
        ("PRIXE", "PRICE", 1),
    ]
