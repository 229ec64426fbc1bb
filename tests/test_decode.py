"""Tests for message decoding. The malformed payloads are synthetic."""

import json
import random

import pytest
from pyspark.errors import SparkRuntimeException

from tallyhouse import schemas
from tallyhouse.operators.decode import (
    EVENT_FIELDS,
    decode_events,
    get_rejected_messages,
)
from tallyhouse.operators.repair import repair_events
from tests.support import assert_rows, at, make_message, collect_rows

VALID_PAYLOAD = '{"user_id":"u","item_id":"i","category_id":"c","behavior":"view"}'

USER_ID_BY_PAYLOAD = {
    VALID_PAYLOAD: "u",
    VALID_PAYLOAD.replace('"u"', "null"): None,
    VALID_PAYLOAD.replace('"u"', '""'): "",
    VALID_PAYLOAD.replace('"u"', '"null"'): "null",
    VALID_PAYLOAD.replace('"u"', ' "a, b:{c} "'): "a, b:{c} ",
    VALID_PAYLOAD.replace('"i"', '"user_id"'): "u",
    VALID_PAYLOAD.replace('"u"', '"\\u0033\\n\\"\\ud83d\\uded2"'): '3\n"\U0001f6d2',
    "{}": None,
    ' \r\n\t{ "user_id" : "u" }\n': "u",
    '{"USER_ID":"u"}': None,
    '{"ext":{"user_id":"inner"}}': None,
    '{"user_id":"first","user_id":"last"}': "last",
    '{"user_id":"first","user_id":null}': None,
    '{"user_id":7}': "7",
    '{"user_id":true}': "true",
    '{"user_id":-0}': "-0",
    '{"user_id":1.50}': "1.50",
    '{"user_id":1E+999}': "1E+999",
    '{"user_id":12345678901234567890.25}': "12345678901234567890.25",
    '{"user_id":"v1.5 \\" 2.0","n":3.0}': 'v1.5 " 2.0',
    '{"user_id":[1, 2e3, {"a b": "3.0"}]}': '[1,2e3,{"a b":"3.0"}]',
    '{"damage":"none","user_id":"u"}': "u",
    json.dumps({"note": "x\\" * 20_000, "list": [0.5] * 5_000, "user_id": 2.5}): "2.5",
}

REJECT_REASON_BY_PAYLOAD = {
    None: "no_payload",
    b"": "no_payload",
    VALID_PAYLOAD.encode().replace(b"view", b"\xff"): "bad_encoding",
    b"\xed\xa0\x80": "bad_encoding",
    " ": "bad_json",
    VALID_PAYLOAD[:-1]: "bad_json",
    VALID_PAYLOAD + " x": "bad_json",
    VALID_PAYLOAD + VALID_PAYLOAD: "bad_json",
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}": "bad_json",
    VALID_PAYLOAD + "]}": "bad_json",
    "﻿" + VALID_PAYLOAD: "bad_json",
    VALID_PAYLOAD.replace('"', "'"): "bad_json",
    '{"user_id":"u",}': "bad_json",
    '{"user_id":NaN}': "bad_json",
    '{"user_id":07}': "bad_json",
    '{"user_id":"tab\t"}': "bad_json",
    '{"user_id":"\\q,"item_id":1}': "bad_json",
    '{"note":"\\q"}': "bad_json",
    "1 2": "bad_json",
    "null": "not_object",
    " 235 ": "not_object",
    "false": "not_object",
    '""': "not_object",
    "[]": "not_object",
    f"[{VALID_PAYLOAD}]": "not_object",
    json.dumps(VALID_PAYLOAD): "not_object",
}


@pytest.fixture
def topic(frame):
    return lambda payloads: frame(
        [make_message(*pair) for pair in enumerate(payloads)], schemas.MESSAGE
    )


def test_decoding_preserves_value_text(topic):
    events = decode_events(topic(USER_ID_BY_PAYLOAD), strict=True)
    assert_rows(
        events.select("msg_offset", "user_id"), enumerate(USER_ID_BY_PAYLOAD.values())
    )
    assert get_rejected_messages(topic(USER_ID_BY_PAYLOAD)).isEmpty()


def test_invalid_messages_are_rejected_with_raw_payload(topic):
    rejects = get_rejected_messages(topic(REJECT_REASON_BY_PAYLOAD))
    assert_rows(
        rejects.select("msg_offset", "reason"),
        enumerate(REJECT_REASON_BY_PAYLOAD.values()),
    )
    assert_rows(
        rejects.select("payload"),
        collect_rows(topic(REJECT_REASON_BY_PAYLOAD).select("payload")),
    )
    assert decode_events(topic(REJECT_REASON_BY_PAYLOAD)).isEmpty()


def test_only_lossless_repairs_are_applied(topic):
    repairable = [
        f" [{VALID_PAYLOAD}]\n",
        VALID_PAYLOAD[:-1] + ", }",
        VALID_PAYLOAD.replace('"', "'"),
        json.dumps(VALID_PAYLOAD),
    ]
    unrepairable = [
        None,
        "[]",
        f"[{VALID_PAYLOAD},{VALID_PAYLOAD}]",
        VALID_PAYLOAD[:-1],
        r"{'user_id':'it\'s'}",
        b"['\xff']",
    ]
    unrepairable += ["{,}", "{ , }"]
    events = repair_events(
        get_rejected_messages(topic([*repairable, *unrepairable, VALID_PAYLOAD]))
    )
    assert_rows(
        events, [(0, offset, "u", "i", "c", "view", at("10:00")) for offset in range(4)]
    )


def test_json_parser_limits(topic):
    def make_boundary_payloads(digits, depth):
        return [f'{{"x":{"9" * digits}}}', f'{{"x":{"[" * depth}{"]" * depth}}}']

    assert decode_events(topic(make_boundary_payloads(1000, 997))).count() == 2
    assert_rows(
        get_rejected_messages(topic(make_boundary_payloads(1001, 998))).select(
            "reason"
        ),
        [("bad_json",)] * 2,
    )
    assert decode_events(topic([r'{"user_id":"\ud800"}'])).first().user_id == "?"


def test_event_time_is_record_timestamp_truncated_to_milliseconds(frame):
    timestamps = ["2024-03-01 10:59:59.999999", "1969-12-31 23:59:59.9995"]
    messages = frame(
        [make_message(0, {"ts": "1999-01-01"}, ts) for ts in timestamps],
        schemas.MESSAGE,
    )
    expected = [(at("10:59:59.999"),), (at("1969-12-31 23:59:59.999"),)]
    assert_rows(decode_events(messages).select("ts"), expected)


def test_strict_decoding_skips_missing_payloads_and_fails_on_malformed_ones(topic):
    assert decode_events(topic([None, b"", VALID_PAYLOAD]), strict=True).count() == 1
    with pytest.raises(
        SparkRuntimeException, match=r"\(not_object\) at offset 1 of partition 0"
    ):
        decode_events(topic([VALID_PAYLOAD, "[]"]), strict=True).count()


def test_decoding_supports_custom_fields(topic):
    events = decode_events(topic(['{"sku":"a"}', '{"x":1,"sku":2}']), ["sku"])
    assert_rows(events.select("sku"), [("a",), ("2",)])


def test_decoding_matches_stdlib_json_on_fuzzed_payloads(topic):
    rng = random.Random(1)
    seed_payloads = [
        VALID_PAYLOAD,
        '{"item_id":null, "x":[1.5e3,{"y":"\\n"}],"user_id":"\\u00e9","behavior":-12}',
    ]
    payloads = []
    for _ in range(3000):
        chars = list(rng.choice(seed_payloads))
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 2)] = rng.choice(
                ['"', *"{}[],:\\ 0e.-u\t", ""]
            )
        payloads.append("".join(chars))

    expected = {}
    for offset, payload in enumerate(payloads):
        try:
            parsed = json.loads(payload, parse_int=str, parse_float=str)
        except ValueError:
            continue
        if isinstance(parsed, dict):
            expected[offset] = tuple(parsed.get(name) for name in EVENT_FIELDS)

    events = collect_rows(
        decode_events(topic(payloads)).select("msg_offset", *EVENT_FIELDS)
    )
    assert 200 < len(expected) < 2800
    assert {offset: tuple(fields) for offset, *fields in events} == expected
    rejected_offsets = {
        offset
        for (offset,) in collect_rows(
            get_rejected_messages(topic(payloads))[["msg_offset"]]
        )
    }
    assert rejected_offsets == set(range(len(payloads))) - set(expected)
