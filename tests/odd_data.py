"""A small edge-case dataset. All data, including the malformed payloads, is synthetic.

The data is skewed, with one user accounting for a third of the rows. Low-cardinality values force
duplicate keys and timestamp ties, and timestamps cluster around the jobs' time boundaries.
"""

from __future__ import annotations

import hashlib
import json
import random
from datetime import datetime, timedelta
from functools import cache

from tallyhouse.functions.keys import PLACEHOLDER_DEVICE_ID

USERS = ["guest"] * 7 + [
    None,
    "",
    "null",
    "7",
    "07",
    "7 ",
    "Ann",
    "ann",
    "é",
    "é",
    "1",
    "12",
]
ITEMS = [None, "", "a", "b", "B", 'x\t"y",\n\\', "￮", "\U0001f6d2", *map(str, range(8))]
CATEGORIES = [None, "", "toys", "Toys", "food"]
BEHAVIORS = ["view"] * 4 + ["cart"] * 3 + ["buy"] * 3 + ["fav", "Buy", " buy", "", None]
DEVICES = [
    None,
    "",
    PLACEHOLDER_DEVICE_ID,
    "23",
    "3",
    "D|1",
    *(f"d{i}" for i in range(9)),
]
PACKAGES = [None, "", ".", "p", "a.b", "a..b", "a.b.c", "A.b", " a.b", "应用.x"]
TIME_LABELS = [
    None,
    "",
    "2024-11-12",
    "2024/11/12 23:00",
    "2024-11-12 23:00",
    "2024-11-12 23:00 ",
]
TIME_LABELS += ["2024-11-13 00:00", "2024-10-27 01:00", "it's"]
METRIC_VALUES = [None, 0, 1, 100, 200, -5, 2**40]

# Near the DST transitions in Berlin and St. John's, a Monday, and the start of a replay.
BASE_TIMESTAMPS = [
    datetime(2024, 10, 27, 1),
    datetime(2024, 11, 3, 4),
    datetime(2024, 11, 4),
]
BASE_TIMESTAMPS += [
    datetime(2024, 11, 11),
    datetime(2024, 11, 12),
    datetime(2024, 11, 13),
]
MINUTE_OFFSETS = [-61, -60, -30, 0, 0, 1, 10, 30, 60, 61, 70]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"ping",
    b'{"user_id":"cut',
    b"{'user_id':'a'}",
    b"null",
    b"7",
]
MALFORMED_PAYLOADS += [
    b'{"user_id":"a",}',
    b'[{"user_id":"a"}]',
    b'{"user_id":"\xff"}',
    b"{} {}",
]
EDGE_CASE_PAYLOADS = [
    b"{}",
    b'{"user_id":7,"ts":"1999"}',
    b'{"USER_ID":"a","item_id":[1, true]}',
]


@cache
def tables() -> dict[str, list[tuple]]:
    """Return all input tables, generated deterministically from a fixed seed."""
    rng = random.Random(7)
    installs = [_install(rng) for _ in range(300)]
    installs += [
        (seq, "guest", "d0", "p", rng.choice([None, 5, 6])) for seq in range(150)
    ]
    events = [_random_event(rng) for _ in range(600)]
    events += events[:60]
    rng.shuffle(events)
    rng.shuffle(installs)
    writes = [
        (
            seq,
            rng.choice(TIME_LABELS),
            _random_column_family(rng),
            _random_column_family(rng),
        )
        for seq in range(60)
    ]
    return {
        "user_log": events,
        "behavior_topic": _messages(rng),
        "app_installs": installs,
        "install_ids": [_with_ids(rng, _install(rng)) for _ in range(200)],
        "install_cells": _random_cells(rng, installs),
        "pvuv_rows": [
            (rng.randrange(9), rng.choice(TIME_LABELS), *_random_metrics(rng))
            for _ in range(120)
        ],
        "pvuv_sink": [
            (label, *_random_metrics(rng))
            for label in [*TIME_LABELS[1:6], "2020-01-01 00:00"]
        ],
        "family_writes": [*writes, *writes[:9], (99, "only one family", (3,), None)],
        "text_lines": [
            ("",),
            (" ",),
            ("To be, or NOT to be",),
            ("café_au-lait 007 null",),
        ],
    }


def _random_timestamp(rng: random.Random, base_timestamps=BASE_TIMESTAMPS) -> datetime:
    offset = timedelta(
        minutes=rng.choice(MINUTE_OFFSETS), milliseconds=rng.choice([-1, 0, 0, 0, 1])
    )
    return rng.choice(base_timestamps) + offset


def _random_event(rng: random.Random) -> tuple:
    return *map(rng.choice, (USERS, ITEMS, CATEGORIES, BEHAVIORS)), _random_timestamp(
        rng
    )


def _messages(rng: random.Random) -> list[tuple]:
    """Generate messages in arrival order, with some late events and gaps in the offsets."""
    timestamps = [_random_timestamp(rng, BASE_TIMESTAMPS[-2:]) for _ in range(400)]
    timestamps.sort(
        key=lambda ts: ts + timedelta(minutes=rng.choice([0, 0, 0, 5, 90, 1500]))
    )
    offsets, rows = {0: -1, 1: 60, 5: 2**33 - 70}, []
    for ts in timestamps:
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([1, 1, 1, 1, 2, 200])
        fields = dict(
            zip(("user_id", "item_id", "category_id", "behavior"), _random_event(rng))
        )
        payload = json.dumps(
            fields, separators=rng.choice([(",", ":"), (", ", ": ")])
        ).encode()
        if rng.random() < 0.2:
            payload = rng.choice(MALFORMED_PAYLOADS + EDGE_CASE_PAYLOADS)
        key = rng.choice([None, b"k"])
        rows.append((offsets[partition], partition, "shop", key, payload, ts, 0))
    return rows


def _install(rng: random.Random) -> tuple:
    epoch_ms = (_random_timestamp(rng) - datetime(1970, 1, 1)) // timedelta(
        milliseconds=1
    )
    edge_cases = [None, 0, -1, 10**12 - 1, 10**12, 2 * 10**12, 2**63 - 1, -(2**63)]
    key_parts = map(rng.choice, (USERS[:-3] + ["1", "12", "loner"], DEVICES, PACKAGES))
    return (
        rng.randrange(20),
        *key_parts,
        rng.choice(edge_cases) if rng.random() < 0.3 else epoch_ms,
    )


def _make_row_key(install: tuple) -> str:
    return hashlib.md5("".join(filter(None, install[1:4])).encode()).hexdigest()


def _with_ids(rng: random.Random, install: tuple) -> tuple:
    digest = rng.choice(
        [_make_row_key(install)] * 3 + [_make_row_key(install).upper(), "abc", "", None]
    )
    return (
        *install,
        digest,
        rng.choice(["".join(filter(None, install[1:4])), "null", "", None]),
    )


def _random_cells(rng: random.Random, installs: list[tuple]) -> list[tuple]:
    row_keys = [_make_row_key(install) for install in installs[:40]] + [
        "0" * 32,
        "f" * 32,
    ]
    encoded_longs = [
        n.to_bytes(8, "big", signed=True) for n in (0, 5, -1, 2**63 - 1, -(2**63))
    ]
    values = encoded_longs + [
        b"",
        b"null",
        b"1730000000000",
        b"\xff\xfe",
        "应".encode(),
    ]
    qualifiers = ["first_install_time"] * 2 + [
        "unique_id_md5",
        "unique_id",
        "Unique_id",
    ]
    versions = {}
    for _ in range(250):
        cell = (
            rng.choice(row_keys),
            rng.choice(["family1"] * 4 + ["other"]),
            rng.choice(qualifiers),
        )
        versions[cell, _random_timestamp(rng)] = rng.choice(values)
    return [
        (*cell, value, written_at) for (cell, written_at), value in versions.items()
    ]


def _random_metrics(rng: random.Random) -> tuple:
    return rng.choice(METRIC_VALUES), rng.choice(METRIC_VALUES)


def _random_column_family(rng: random.Random) -> tuple | None:
    return None if rng.random() < 0.4 else (rng.choice(METRIC_VALUES),)
