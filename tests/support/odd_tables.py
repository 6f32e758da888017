"""Generate random raw tables from low-cardinality, dirty values so that ties and edge cases are common.

All values are synthetic, including the corrupted reasons and store references.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support.rows import make_reason_mapping, write_sources

WALK_IN_TAX_ID = "99999999999"
PERSON_TAX_IDS = [f"{number:011d}" for number in range(1, 40)]
COMPANY_TAX_IDS = ["12345678000190", "12345678000271", "55500011000155"]
STORE_REFS = [
    *(
        "1",
        "1",
        "1",
        "2",
        "3",
        "4",
        "5",
        "L2 - MALL",
        "L3+-+MALL+NORTH",
        "+L1",
        "\t4",
        "0005",
    ),
    *(
        "77",
        "l2",
        "\xa05",
        "MALL",
        "",
        "9" * 23,
        "0" * 22 + "3",
        "٣",
        " Delivery\xa0",
        "PHYSICAL",
    ),
]
REASONS = [
    *(
        "Price",
        "price ",
        "PRI\u200bCE\ufe0f",
        "\xa0Price\u3000",
        "Staff / Team",
        "Staff  Team",
    ),
    *(
        "staff\t/\nteam",
        "Staff Team",
        "Queue",
        "Wait (long)",
        "wait long",
        "Good deals",
        "Pirce",
    ),
    *(
        "Gift",
        "gift",
        "Café",
        "CAFE",
        "Qu😀ue",
        "no_reason",
        "",
        "No response",
        "Something else",
    ),
]
COMMENTS = [
    "Great café, great team!",
    "slow, SLOW queue",
    "👍 100",
    "",
    "fine\n'fine'",
    "Não sei",
]
CLASSES = (
    ["promoter"] * 4 + ["neutral"] * 2 + ["detractor"] * 4 + ["Promoter", "unrated"]
)
JOURNEYS = ["physical_store"] * 6 + [
    "post_transactional",
    "Physical",
    "digital",
    "in_store_visit",
]
AMOUNTS = [Decimal(value) for value in ("0", "-5.1", "0.1", "5.1", "80")]
# Dates at the boundaries of date-dependent business rules.
BOUNDARY_DATES = [
    *(
        "2024-12-31",
        "2025-01-01",
        "2025-12-30",
        "2025-12-31",
        "2026-03-08",
        "2026-06-18",
    ),
    *(
        "2026-06-19",
        "2026-07-01",
        "2026-10-01",
        "2026-10-03",
        "2026-12-01",
        "2026-12-31",
    ),
    "2027-01-01",
]
RESPONSE_DELAYS = [
    *(timedelta(days=days) for days in (-1, 0, 0, 1, 2, 7, 8, 30, 37, 38, 90, 365)),
    timedelta(hours=3, microseconds=999_999),
    timedelta(days=30, microseconds=1),
    timedelta(days=38, microseconds=1),
]


class _RandomSampler(random.Random):
    def maybe(self, value, null_rate=0.06):
        return None if self.random() < null_rate else value

    def pick(self, values, null_rate=0.06):
        return self.maybe(self.choice(values), null_rate)

    def hot_or(self, hot_key, values):
        return hot_key if self.random() < 1 / 3 else self.choice(values)

    def moment(self) -> datetime:
        day = datetime.fromisoformat(self.choice(BOUNDARY_DATES))
        offset = timedelta(days=self.choice([0, 0, self.randint(-60, 20)]))
        return day + offset + timedelta(seconds=self.choice([0, 0, 9000, 43200, 86399]))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * 30
        self.shuffle(rows)
        return rows


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = _RandomSampler(seed)
    orders = [
        (
            f"o{number}",
            rng.moment(),
            rng.hot_or(WALK_IN_TAX_ID, PERSON_TAX_IDS + COMPANY_TAX_IDS + [""]),
        )
        for number in range(400)
    ]
    return write_sources(
        folder,
        survey_responses=rng.with_copies(
            [_random_response(rng, response_id, orders) for response_id in range(1500)]
        ),
        order_lines=rng.with_copies(
            [_random_order_line(rng, orders[:-40]) for _ in range(1200)]
        ),
        customer_profiles=rng.with_copies([_random_profile(rng) for _ in range(200)]),
        dim_store=[_store(rng, store_id) for store_id in (1, 2, 3, 4, 5, 6)],
        reason_mapping=_random_reason_mappings(rng),
    )


def _random_response(rng: _RandomSampler, response_id: int, orders: list) -> dict:
    order_id, ordered_at, tax_id = rng.choice(orders)
    return {
        "id": response_id,
        "survey_answered_at": rng.maybe(ordered_at + rng.choice(RESPONSE_DELAYS)),
        "order_created_at": rng.maybe(ordered_at),
        "external_id": rng.maybe(rng.hot_or("o0", [order_id])),
        "journey": rng.pick(JOURNEYS),
        "store_ref": rng.pick(STORE_REFS),
        "customer_ref": rng.pick([tax_id, tax_id.lstrip("0")]),
        "score": rng.pick([-1, *range(12)]),
        "classification": rng.pick(CLASSES),
        "reason": rng.pick(REASONS),
        "comment": rng.pick(COMMENTS, 0.3),
    }


def _random_order_line(rng: _RandomSampler, orders: list) -> dict:
    order_id, ordered_at, tax_id = rng.hot_or(orders[0], orders)
    in_store_fields = {
        "customer_cpf_ame": rng.pick(PERSON_TAX_IDS, 0.8),
        "employee_cpf": rng.pick(PERSON_TAX_IDS[:4], 0.8),
    }
    return {
        "order_id": rng.maybe(order_id),
        "order_date": rng.maybe(
            ordered_at + timedelta(hours=rng.choice([0, 0, 0, 0, 1, 24]))
        ),
        "customer_id": rng.pick(
            range(1, 4) if tax_id == WALK_IN_TAX_ID else range(4, 60), 0.5
        ),
        "customer_cpf": rng.maybe(tax_id, 0.15),
        "customer_cnpj": rng.pick(COMPANY_TAX_IDS + ["12"], 0.9),
        "exclusive_physical": rng.maybe(in_store_fields, 0.5),
        "order_line_total_value": rng.pick(AMOUNTS),
        "department": rng.pick(["toys", "Toys", "food"]),
        "payment_type": rng.pick(["cash", "card"]),
    }


def _random_profile(rng: _RandomSampler) -> dict:
    timestamps = [
        datetime(2025, 1, 1),
        datetime(2025, 1, 1, 8),
        datetime(2025, 1, 2),
        rng.moment(),
    ]
    birth_dates = [
        date(year, 12, 31) for year in (1900, 1961, 1962, 1980, 2001, 2002, 2026, 2030)
    ]
    return {
        "customer_id": rng.hot_or(1, range(2, 40)),
        "brand": rng.pick(["A", "A", "B"]),
        "customer_cpf": rng.maybe(rng.hot_or(WALK_IN_TAX_ID, PERSON_TAX_IDS[:30])),
        "customer_cnpj": rng.pick(
            [*COMPANY_TAX_IDS, WALK_IN_TAX_ID, *PERSON_TAX_IDS[:3]], 0.6
        ),
        "customer_gender": rng.pick(["F", "F", "M", "f", ""]),
        "customer_birth_date": rng.pick(birth_dates),
        "customer_last_modification": rng.pick(timestamps, 0.15),
        "customer_registration_date": rng.pick(timestamps, 0.15),
    }


def _store(rng: _RandomSampler, store_id: int) -> dict:
    return {
        "store_id": store_id,
        "store_name": rng.pick(["Mall", "Square"], 0.2),
        "store_type": rng.pick(["flagship", "express"], 0.2),
        "region_id": None if store_id == 5 else store_id % 2,
        "district_name": rng.pick(["North", "South"], 0.2),
        "state": rng.pick(["XA", "XB"], 0.2),
    }


def _random_reason_mappings(rng: _RandomSampler) -> list[dict]:
    entries = [
        ("Price", "Good deals", "Pricing"),
        ("price\u2060", "good DEALS", "Pricing"),
        ("Staff / Team", "kind team", "Staff"),
        ("Staff / Team", "kind team", "Service"),
        ("Wait (long)", "Queue", "Checkout"),
        ("Wait, long", "Queue", None),
        ("Gift", None, "Extras"),
        ("Gift", "GIFT", "Extras"),
        (None, "Café", "Ambience"),
    ]
    rows = [
        make_reason_mapping(
            *entry,
            base_classification=nps_class,
            score_band=rng.pick(["9-10", "0-6"], 0.5),
        )
        for entry in entries
        for nps_class in ("Promoter", "DETRACTOR", "neutral", "unrated", None)
    ]
    return (
        rows
        + rows[:3]
        + [make_reason_mapping("Something else", "x", channel="physical store")]
    )
