"""Generate small input tables dense with edge cases: ties, boundary values, nulls and malformed records.

All data, including the corrupted messages, is synthetic. Values are drawn from small pools and
timestamps from a ten-minute grid around midnight to force key collisions and timestamp ties.
"""

import json
from datetime import datetime, timedelta, timezone
from random import Random

from tests.builders import (
    ABSENT,
    at,
    make_item,
    lexicon,
    make_message,
    make_order,
    make_review,
)

# The last two ids sort differently by code point and by UTF-16 code unit.
RESTAURANT_IDS = (
    ["R0"] * 12
    + ["R1"] * 4
    + ["R2", "R3", "R4", "r1", " R2 ", "", None, "R\U0001f35b", "RＡ"]
)
CUSTOMER_IDS = ["C0"] * 14 + [f"C{i}" for i in range(1, 25)] + ["c1", "C2 ", "", None]
ITEM_IDS = [
    "I0",
    "I0",
    "I0",
    "I1",
    "I1",
    "I2",
    "I2",
    "I3",
    "I4",
    "I5",
    "i0",
    "",
    "Ié",
    None,
]
STATUSES = [
    "pending",
    "pending",
    "preparing",
    " Ready",
    "ready",
    "delivered",
    "COMPLETED",
    " cancelled ",
    "",
    None,
]
AMOUNTS = [
    2.5,
    5.0,
    5,
    7.25,
    0.1,
    1.005,
    2.675,
    -2.675,
    0.0,
    19.999,
    None,
    "5.0",
    True,
    ABSENT,
]
QUANTITIES = [1, 1, 1, 2, 2, 3, 0, -1, 1.5, "2", 2**31 - 1, 2**31, None, [1], ABSENT]

# Dates on week, month, daylight saving or default query range boundaries.
BOUNDARY_DATES = [
    "2024-02-01",
    "2024-02-12",
    "2024-02-19",
    "2024-02-26",
    "2024-03-01",
    "2024-03-04",
    "2024-03-11",
    "2024-03-11",
    "2024-03-31",
    "2024-04-08",
]
OUTLIER_TIMESTAMPS = ["1969-12-31 23:50", "2000-01-01", "2031-06-01"]
INVALID_TIMESTAMPS = [
    "",
    "soon",
    "05/02/2024",
    "2024-02-30T10:00:00",
    "2024-02-05 25:00:00",
    1707134400,
    None,
    ABSENT,
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"not json",
    b"\xff\xfe\x00",
    b"[]",
    b'[{"order_id": "O1"}]',
    b"{}",
    b"null",
    b"7",
]

WORDS = [
    "good",
    "GREAT",
    "bad",
    "Awful",
    "cold",
    "slow",
    "rude",
    "stale",
    "okay",
    "café",
    "don't",
    "bad2",
    "🍛",
]
LEXICON_WEIGHTS = {
    "good": 1,
    "great": 3,
    "bad": -2,
    "awful": -3,
    "cold": -1,
    "slow": -1,
    "rude": -2,
    "stale": -2,
    "okay": 0,
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Return rows for every input table, keyed by table name. Messages and reviews are unordered."""
    rng = Random(seed)
    order_times = {f"O{i}": _random_timestamp(rng) for i in range(700)}
    orders = [
        _random_order(rng, order_id, event_time)
        for order_id, event_time in order_times.items()
    ]
    reviews = [
        _random_review(rng, order, order_times[order["order_id"]])
        for order in rng.choices(orders, k=400)
    ]
    return {
        "order_messages": _random_messages(rng, orders, order_times),
        "reviews": reviews + rng.sample(reviews, 20),
        "review_labels": [_random_hand_label(rng, i) for i in range(150)],
        "lexicon": lexicon(**LEXICON_WEIGHTS),
        **_random_dimensions(rng),
    }


def _random_timestamp(rng: Random) -> datetime:
    base_time = rng.choice(
        OUTLIER_TIMESTAMPS if rng.random() < 0.02 else BOUNDARY_DATES
    )
    return at(base_time) + timedelta(
        minutes=10 * rng.randint(-6, 6), milliseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _random_timestamp_text(rng: Random, event_time: datetime) -> object:
    if rng.random() < 0.06:
        return rng.choice(INVALID_TIMESTAMPS)
    naive = event_time.replace(tzinfo=None)
    localized = event_time.astimezone(
        timezone(timedelta(minutes=rng.choice([330, -480])))
    )
    variants = [
        naive.isoformat(),
        naive.isoformat(" ", "milliseconds"),
        f"{naive.isoformat()}Z",
        localized.isoformat(),
    ]
    return rng.choice(variants * 5 + [f"{naive:%Y-%m-%d}", f"{naive:%Y-%m-%d}+02:00"])


def _random_items(rng: Random) -> object:
    if rng.random() < 0.08:
        return rng.choice([None, [], "none", {"item_id": "I0"}, 3, ABSENT])
    items = [
        make_item(
            rng.choice(ITEM_IDS),
            name=rng.choice(["Soup", "soup", 'Pie 12"', None]),
            category=rng.choice(["Main", "Side", "Écuelle", None]),
            quantity=rng.choice(QUANTITIES),
            unit_price=rng.choice(AMOUNTS),
            subtotal=rng.choice(AMOUNTS),
        )
        for _ in range(rng.choice([1, 1, 2, 3, 4, 9]))
    ]
    return items + [None] * (rng.random() < 0.05)


def _random_order(rng: Random, order_id: str, event_time: datetime) -> dict:
    return make_order(
        order_id,
        _random_timestamp_text(rng, event_time),
        restaurant_id=rng.choice(RESTAURANT_IDS),
        customer_id=rng.choice(CUSTOMER_IDS),
        order_type=rng.choice(
            ["delivery", " Delivery", "dine_in", " ", None, 3, ABSENT]
        ),
        items=_random_items(rng),
        total_amount=rng.choice(AMOUNTS),
        payment_method=rng.choice(
            ["card", "CARD ", "unknown", "", False, {"kind": "cash"}, None]
        ),
        **rng.choice([{}] * 9 + [{"tip": 1.5}, {"Order_ID": None}, {"a.b": [1, "x"]}]),
    )


def _random_messages(
    rng: Random, orders: list[dict], order_times: dict[str, datetime]
) -> list[dict]:
    events = [(body, order_times[body["order_id"]]) for body in orders]
    for body, event_time in rng.choices(events[:60] + events[:1] * 20, k=250):
        updated_at = event_time + timedelta(minutes=rng.choice([0, 10, 20, 120, 130]))
        update = (
            body
            if rng.random() < 0.7
            else _random_order(rng, body["order_id"], updated_at)
        )
        events.append(
            (
                {
                    **update,
                    "order_status": rng.choice(STATUSES),
                    "created_at": updated_at.isoformat(),
                },
                updated_at,
            )
        )
    events = [
        ({**body, "order_status": rng.choice(STATUSES)}, ts) for body, ts in events
    ]
    events += [
        ({**body, "order_id": rng.choice([None, 17, ""])}, ts)
        for body, ts in rng.sample(events, 12)
    ]
    events += [
        (json.dumps(body).encode()[: rng.randrange(-200, 0)], ts)
        for body, ts in rng.sample(events, 40)
    ]
    events += [(body, _random_timestamp(rng)) for body in MALFORMED_PAYLOADS]
    events += rng.sample(events, 40)

    rows, offsets = [], [2**32 + 99_900] * 3
    for body, event_time in events:
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 30 + [2, 7, 250_000])
        arrival_time = min(max(event_time, at("2024-01-20")), at("2024-04-08"))
        arrival_time += timedelta(
            seconds=rng.choice([0, 0, 1, 600, 601, -5, 7200, 86_400])
        )
        rows.append(
            make_message(
                body,
                partition=partition,
                offset=offsets[partition],
                timestamp=arrival_time,
            )
        )
    rows += rng.sample(rows, 30)
    return rng.sample(rows, len(rows))


def _random_review(rng: Random, order: dict, order_time: datetime) -> dict:
    text = rng.choice([" ", ", ", "!\n"]).join(rng.choices(WORDS, k=rng.randint(0, 6)))
    review_time = order_time + timedelta(
        hours=rng.choice([-1, 0, 0, 1, 72, 73, 24 * 7])
    )
    row = make_review(
        f"V{rng.randrange(300)}",
        text,
        order_id=rng.choice([order["order_id"]] * 8 + ["O0", "unknown"]),
        customer_id=rng.choice([order["customer_id"]] * 9 + ["C3"]),
        restaurant_id=rng.choice([order["restaurant_id"]] * 9 + ["R9"]),
        rating=rng.choice([1, 2, 3, 4, 5] * 3 + [-1, 0, 10]),
        review_timestamp=review_time,
    )
    return {name: None if rng.random() < 0.04 else value for name, value in row.items()}


def _random_hand_label(rng: Random, index: int) -> dict:
    return {
        "review_id": f"V{index}",
        "hand_label": rng.choice(["positive", "negative"]),
        "is_holdout": index < 40,
    }


def _random_dimensions(rng: Random) -> dict[str, list[dict]]:
    def sample_keys(pool: list) -> list:
        distinct_keys = list(dict.fromkeys(pool))
        return distinct_keys[:2] + rng.choices(distinct_keys, k=len(distinct_keys))

    names = ["Ana", "Åsa", "ana", None]
    cities = ["Alder", "ALDER", "Birch", None]
    countries = ["X", "Y", None]
    zones = [
        "America/New_York",
        "Europe/Berlin",
        "Asia/Kathmandu",
        "+05:30",
        "IST",
        "Mars/Base",
        None,
    ]
    join_dates = [at(day).date() for day in ["2022-05-01", *BOUNDARY_DATES[:3]]] + [
        None
    ]
    tables = {
        "dim_customers": [
            {
                "customer_id": key,
                **_random_fields(rng, name=names, city=cities, join_date=join_dates),
            }
            for key in sample_keys(CUSTOMER_IDS)
        ],
        "dim_restaurants": [
            {
                "restaurant_id": key,
                **_random_fields(
                    rng, name=names, city=cities, country=countries, time_zone=zones
                ),
            }
            for key in sample_keys([*RESTAURANT_IDS, "R8"])
        ],
        "dim_menu_items": [
            {"restaurant_id": restaurant_id, "item_id": item_id, "category": "Main"}
            | _random_fields(rng, name=names, price=[2.5, 5.0, 2.675, None])
            | _random_fields(
                rng, is_vegetarian=[True, False, None], spice_level=[0, 3, None]
            )
            for restaurant_id in ["R0", "R1", "R2", "R8", None]
            for item_id in sample_keys([*ITEM_IDS, "I9"])
        ],
    }
    history_tables = {
        f"{name}_history": _history(rng, rows) for name, rows in tables.items()
    }
    return {name: rows + rows[-2:] for name, rows in tables.items()} | history_tables


def _history(rng: Random, rows: list[dict]) -> list[dict]:
    """Generate SCD2 versions with overlaps, gaps, and open-ended or empty intervals, skewed toward the first key."""
    versions = []
    for i, row in enumerate(rng.choices(rows, k=2 * len(rows)) + rows[:2] * 20):
        valid_from = _random_timestamp(rng)
        valid_to = rng.choice(
            [
                None,
                valid_from,
                _random_timestamp(rng),
                valid_from + timedelta(minutes=20),
            ]
        )
        versions.append(
            row
            | {"version_id": 2**40 + i, "valid_from": valid_from, "valid_to": valid_to}
        )
    return versions


def _random_fields(rng: Random, **pools: list) -> dict:
    return {name: rng.choice(pool) for name, pool in pools.items()}
