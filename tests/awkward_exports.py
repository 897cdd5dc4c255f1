"""Generate small exports by sampling pools of edge-case values. All data is synthetic,
including the deliberately malformed JSON.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from tierlake.breweries import BREWERIES, RECORD_FIELDS

START = datetime(2024, 3, 4, tzinfo=UTC)

IDS = [
    None,
    "",
    " ",
    "a",
    " a",
    "A",
    "a\t",
    "é",
    *(f"id{number}" for number in range(24)),
]
TEXTS = [None, "", "  ", "x", " x ", "X", "x\n", "\tx", "Zoë", "Zoë", '"q"', "😀", "￮"]
TYPES = [
    None,
    "",
    " ",
    "micro",
    "micro",
    " micro",
    "MICRO",
    "brewpub",
    "closed",
    "planning",
]
COUNTRIES = [
    None,
    "",
    " ",
    "Norland",
    "Norland",
    " Norland",
    "norland",
    "007",
    "a/b=c%2F",
    "é}*?",
]
NUMERIC_STRINGS = [
    None,
    "",
    " ",
    "0",
    "1.5",
    " -1.5 ",
    "+.5",
    "5.",
    "1e1",
    "95",
    "181",
    "1,5",
    "NaN",
    "1d",
]
VALUE_POOLS = {
    "id": IDS,
    "brewery_type": TYPES,
    "country": COUNTRIES,
    "longitude": NUMERIC_STRINGS,
    "latitude": [*NUMERIC_STRINGS, "1.5\n"],
    "postal_code": [None, "", "A1.B", "Z9.B", "A1xB", "A1.C", "12", "12\n", "١٢"],
    "phone": [None, "", "123456", "123-4567", "1" * 16],
}
DEFAULT_VALUES = [
    "",
    "x",
    "micro",
    "x",
    None,
    None,
    "x",
    "x",
    "A1.B",
    "Norland",
    "1.5",
    "0",
    *["x"] * 4,
]
MALFORMED_BODIES = [
    "",
    " ",
    "[]",
    "[ ]",
    "null",
    "<html>",
    '[{"id": "cut',
    '{"id": "lone", "country": "Norland"}',
    '{"message": "slow down"}',
    "[{'id': 'quoted'}]",
    '[1, null, "text", [], {"id": "among others"}, "{\\"id\\": \\"in a string\\"}"]',
    '[{"id": "beside null"}, null]',
    '[{"id": "sent"}][{"id": "twice"}]',
    '{"id": "head cut off"}, {"id": "rest"}]',
]
# Invalid JSON on its own, but valid when wrapped in the brackets of a larger document.
UNBALANCED_BRACKET_BODY = '[{"id": "z"}]], "x": [1'
TOTALS = [
    '"450"',
    "450",
    "200",
    "201",
    '"1"',
    "0",
    "-1",
    "2.5",
    '"many"',
    "null",
    "[1]",
]


def _random_record(rng: random.Random) -> dict:
    # Most fields use their default, so records are often identical or differ in only one field.
    return {
        name: (
            rng.choice(VALUE_POOLS.get(name, TEXTS))
            if name == "id" or rng.random() < 0.3
            else default
        )
        for name, default in zip(RECORD_FIELDS, DEFAULT_VALUES)
    }


def _random_body(rng: random.Random) -> str:
    if rng.random() < 0.3:
        return rng.choice(MALFORMED_BODIES)
    schema_drift_pools = {
        "tap_count": [3, -1, "3", 2.5, None, True, 10**20],
        "postal_code": [12],
        "longitude": [1.5, 7],
        "hours": [{"id": "inner"}, [1], False],
        "ID": ["upper"],
    }
    records = []
    for _ in range(rng.randint(1, 3)):
        record = {
            name: value
            for name, value in _random_record(rng).items()
            if rng.random() < 0.95
        }
        record |= {
            name: rng.choice(pool)
            for name, pool in schema_drift_pools.items()
            if rng.random() < 0.2
        }
        records += [record] * rng.choice([1, 1, 2])
    return json.dumps(records, ensure_ascii=rng.random() < 0.5)


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Return rows for every export table, with values in schema column order."""
    rng = random.Random(seed)

    def random_timestamp(day_offsets: list[int]) -> datetime:
        return START + timedelta(
            days=rng.choice(day_offsets), minutes=rng.choice([0, 59, 60, 1439])
        )

    def random_delay() -> timedelta:
        return timedelta(
            seconds=rng.choice([-1, 0, 0.5, 60, 60, 3600, 3600.000001, 200_000])
        )

    def random_status() -> int | None:
        return rng.choice([200] * 12 + [429, 500, None])

    raw_rows = []
    for record_id in range(150):
        fetched_at = random_timestamp([0, 1, 1, 3, 4, 6])
        metadata = (
            rng.randint(1, 4),
            fetched_at.date(),
            1,
            fetched_at,
            fetched_at + random_delay(),
        )
        raw_rows.append((record_id, *metadata, *_random_record(rng).values()))
    # Add a batch whose ids are not in the target table yet, so a strict merge also succeeds.
    day_before = START - timedelta(days=1)
    for record_id, (key, name) in enumerate(
        [("id0", "x"), ("id0", "y"), ("id1", "x")], 1000
    ):
        record = _random_record(rng) | {"id": key, "name": name}
        raw_rows.append(
            (
                record_id,
                1,
                day_before.date(),
                1,
                day_before,
                day_before,
                *record.values(),
            )
        )

    runs, pages = [], []
    for run_id in range(24):
        started_at = random_timestamp([9, 11])
        body = rng.choice(
            [f'{{"total": {total}}}' for total in TOTALS] + [None, '{"total"']
        )
        feed_id = rng.randint(1, 6)
        attempt = rng.randint(1, 2)
        runs.append(
            (
                run_id,
                feed_id,
                started_at.date(),
                attempt,
                started_at,
                random_status(),
                body,
            )
        )
        for page in rng.sample(range(5), 4):
            elapsed = rng.choice([None, 5, 7, 4_000_000])
            pages.append(
                (
                    run_id,
                    page,
                    started_at + random_delay(),
                    elapsed,
                    random_status(),
                    _random_body(rng),
                    None,
                )
            )
    pages.append(
        (
            99,
            1,
            random_timestamp([9]),
            1,
            200,
            json.dumps([_random_record(rng)], indent=1),
            None,
        )
    )

    def random_stored_value(name: str):
        if RECORD_FIELDS.get(name) == "double":
            return rng.choice([None, 0.0, 1.5, 1.5, 1.5, -1.5, 40.0, 181.0])
        return _random_record(rng).get(name, "x")

    stored_rows = [
        (*map(random_stored_value, BREWERIES.column_names), random_timestamp([-9, 2]))
        for _ in range(60)
    ]
    quality_log = {
        (
            rng.randint(1, 2),
            random_timestamp(list(range(30))),
            "k",
            rng.choice(["named", "retired"]),
        ): (
            rng.choice([None, 0, 10, 100, 100]),
            rng.choice([None, 0, 5, 10, 30, 50]),
        )
        for _ in range(200)
    }
    return {
        "raw_breweries": _with_duplicates(rng, raw_rows),
        "feed_runs": runs,
        "feed_pages": _with_duplicates(rng, pages),
        "raw_files": [
            *(
                (feed, n, random_timestamp([1, 8, 8]), _random_body(rng))
                for feed in range(5)
                for n in (1, 2, 5)
            ),
            *(
                (7, page, random_timestamp([1, 8]), body)
                for page, body in enumerate(MALFORMED_BODIES)
            ),
            (8, 1, START, UNBALANCED_BRACKET_BODY),
        ],
        "stored_breweries": _with_duplicates(
            rng, [r for r in stored_rows if r[0] not in ("id0", "id1")]
        ),
        "stored_counts": _with_duplicates(
            rng,
            [
                (rng.choice(TYPES), rng.choice(COUNTRIES), rng.randint(0, 3))
                for _ in range(30)
            ],
        ),
        "countries": [
            ("Norland", "Midmere", -1.5, 1.5, 0.0, 10.0, "A9.B"),
            ("007", "Midmere", 0.0, 1.0, 0.0, 1.0, "99"),
            ("é}*?", "Elsewhere", 0.0, 1.0, 0.0, 1.0, "\\E(9"),
        ],
        "quality_rules": [
            ("named", "completeness", "name", "present", [], True, 0.2),
            (
                "Agrees",
                "consistency",
                "state",
                "same_as",
                ["state_province"],
                True,
                0.9,
            ),
            ("ranged", "accuracy", "latitude", "in_range", ["-1.5", "1e1"], True, 0.5),
            ("formed", "accuracy", "city", "matches", ["x|X"], False, 0.1),
            (
                "listed",
                "integrity",
                "brewery_type",
                "one_of",
                ["micro", "closed"],
                False,
                0.0,
            ),
        ],
        "quality_log": _with_duplicates(
            rng, [(*key, *counts) for key, counts in quality_log.items()]
        ),
        "pair_reviews": [
            (
                review_id,
                *rng.choices(IDS[1:], k=2),
                random_timestamp([-40, 0]),
                rng.choice([None, True, False]),
            )
            for review_id in range(30)
        ],
    }
