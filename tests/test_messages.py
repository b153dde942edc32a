"""Tests for message encoding and decoding. The corrupted payloads are synthetic."""

import json

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from atalaya.operators.messages import decode_messages, may_contain_any
from atalaya.plans.monitoring.events import decode_alerts, validate_messages
from atalaya.plans.monitoring.queries import sensor_event_publish
from atalaya.schemas import MESSAGE_SCHEMA, SENSOR_PAYLOAD_SCHEMA
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_message,
    get_physical_plan,
    collect_rows,
)

MALFORMED_ROW = (None, None, None, False)


def decode_values(spark, values):
    messages = make_dataframe(spark, "msg_value binary", [(value,) for value in values])
    schema = StructType.fromDDL("n int, x float, s string")
    return collect_rows(decode_messages(messages, schema).drop("msg_value"))


def test_decode_rejects_anything_but_a_single_valid_json_object(spark):
    values = [
        None,
        b"",
        b" ",
        b"42",
        b"null",
        b'[{"n": 1}]',
        b'{"n": 1',
        b'{"n": 1, "s": "a',
    ]
    values += [
        b'{"n": 1} x',
        b'{"n": 1}]',
        b'{"n": 1}, {}',
        b"{'n': 1}",
        b'{"n": 1, "x": NaN}',
    ]
    values += [b'{"n": 1, "s": "\xff"}']
    values += [b'{"s": "\\u00c", "n": 1}', b'{"n": 1, "s": "a\n}']
    assert decode_values(spark, values) == [MALFORMED_ROW] * len(values)


def test_decode_rejects_payload_with_injected_closing_bracket(spark):
    alert = (
        b'{"sensor_id":1,"departamento":"D","tipo_evento":"T","nivel_riesgo":"ALTO"}'
    )
    suffixes = [
        b',{"sensor_id":2}]',
        b",null] junk",
        b',{"_seal":0}]',
        b',{"_seal":null}]',
    ]
    rows = [
        make_message(0, 0, alert + suffix) | {"msg_key": b"T"} for suffix in suffixes
    ]
    messages = make_dataframe(spark, MESSAGE_SCHEMA, rows)
    validated_df = validate_messages(messages).select(
        *SENSOR_PAYLOAD_SCHEMA.names, "verdict"
    )
    assert collect_rows(validated_df) == [(*[None] * 12, "unreadable")] * len(suffixes)
    assert decode_alerts(messages).isEmpty()
    assert decode_values(spark, [b'{"_seal": "x", "n": 1}']) == [(1, None, None, True)]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    expected = {
        b" {}\n": (None, None, None),
        b'{"n": "1", "x": 2, "s": 3}': (None, 2.0, "3"),
        b'{"n": 1.0, "x": "NaN", "s": true}': (None, None, "true"),
        b'{"n": 2147483648, "x": 1e50, "s": ""}': (None, None, ""),
        b'{"x": {"n": [2]}, "N": 3, "n": 4, "s": "\\u00f1"}': (4, None, "ñ"),
    }
    assert decode_values(spark, expected) == [
        (*fields, True) for fields in expected.values()
    ]


NUMBER_STRATEGY = st.integers(-(2**32), 2**32) | st.floats(-1e30, 1e30)
JSON_SCALAR_STRATEGY = st.none() | st.booleans() | NUMBER_STRATEGY | st.text()
JSON_OBJECT_STRATEGY = st.fixed_dictionaries(
    {},
    optional={
        "n": JSON_SCALAR_STRATEGY,
        "x": JSON_SCALAR_STRATEGY | st.lists(JSON_SCALAR_STRATEGY),
        "s": st.text(),
        "other": JSON_SCALAR_STRATEGY,
    },
)


@examples(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(JSON_OBJECT_STRATEGY, min_size=5), st.booleans())
def test_decodes_complete_objects_and_rejects_truncated_ones(
    spark, payloads, ensure_ascii
):
    def get_expected_row(payload):
        n, x = payload.get("n"), payload.get("x")
        return (
            n if type(n) is int and -(2**31) <= n < 2**31 else None,
            float(np.float32(x)) if type(x) in (int, float) else None,
            payload.get("s"),
            True,
        )

    complete = [
        json.dumps(payload, ensure_ascii=ensure_ascii).encode() for payload in payloads
    ]
    truncated = [value[:end] for value in complete for end in range(len(value))]
    actual = decode_values(spark, complete + truncated)
    assert actual == [
        *map(get_expected_row, payloads),
        *[MALFORMED_ROW] * len(truncated),
    ]


def test_prefilter_keeps_alerts_with_unicode_escapes(spark):
    def make_escaped_payload(letter, level):
        escape = "\\u" + format(ord(letter), "04X")
        return json.dumps({"nivel_riesgo": level}).replace(letter, escape).encode()

    values = [make_escaped_payload("L", "ALTO"), make_escaped_payload("T", "CRITICO")]
    values += [b'{"municipio": "ALTO", "nivel_riesgo": "BAJO"}']
    messages = make_dataframe(
        spark, MESSAGE_SCHEMA, [make_message(0, 0, value) for value in values]
    )
    assert collect_rows(decode_alerts(messages).select("nivel_riesgo")) == [
        ("ALTO",),
        ("CRITICO",),
    ]
    with pytest.raises(ValueError):
        may_contain_any(["CRÍTICO"])


def test_filters_do_not_duplicate_json_parsing(spark):
    alerts = decode_alerts(
        make_dataframe(spark, MESSAGE_SCHEMA, [make_message(0, 0, nivel_riesgo="ALTO")])
    )
    assert (
        get_physical_plan(alerts.filter("sensor_id > 0 AND zona = 'RURAL'")).count(
            "from_json"
        )
        == 1
    )


def test_published_messages_round_trip_all_readings(spark, odd_folder):
    published = sensor_event_publish(spark, odd_folder)
    assert published.dtypes == [("msg_key", "string"), ("msg_value", "string")]
    payloads = [(key, json.loads(value)) for key, value in published.collect()]
    for key, payload in payloads:
        assert list(payload) == SENSOR_PAYLOAD_SCHEMA.names
        assert key == (payload["tipo_evento"] or None)
    assert_same_rows(
        [(repr(tuple(payload.values())),) for _, payload in payloads],
        [(repr(reading),) for reading in odd_tables.sensor_readings()],
    )
