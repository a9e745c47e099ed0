"""Tests for payload encoding and decoding. All payloads are synthetic, and many are intentionally malformed."""

import json
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake.feeds import GPS, VEHICLE
from fleetlake.functions.payloads import decode, encode
from tests.building import messages, records, make_tick
from tests.comparing import collect_dicts, plan_of, collect_rows

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"junk",
    b"7",
    b"null",
    b'[{"id": "a"}]',
    b'{"id": "a"',
    b'{"id": "a"} x',
    b'{"id": "\xff"}',
]
_VALID_PAYLOAD = b'{"id": "a", "deviceId": "b", "timestamp": 1}'
_PAYLOAD_SUFFIXES = [
    b',"x":1',
    b',"intact":true} junk',
    b',"payload":' + _VALID_PAYLOAD,
    b"," + _VALID_PAYLOAD,
    b",{}]",
    b"]",
    b",",
    _VALID_PAYLOAD,
]
MALFORMED_PAYLOADS += [_VALID_PAYLOAD + suffix for suffix in _PAYLOAD_SUFFIXES]


def sent(spark, feed, *json_objects):
    return messages(
        spark, feed, [json.dumps(fields).encode() for fields in json_objects]
    )


def test_malformed_payloads_decode_to_null_rows(spark):
    assert collect_rows(
        decode(messages(spark, GPS, MALFORMED_PAYLOADS), GPS.schema)
    ) == [(None,) * 6] * len(MALFORMED_PAYLOADS)


def test_type_mismatch_does_not_affect_other_fields(spark):
    fields = {
        "id": 7,
        "speed": "31",
        "year": 2020.5,
        "MAKE": "x",
        "location": [33.50, -117.0],
        "model": {"a": [1]},
    }
    (row,) = collect_dicts(
        decode(
            sent(spark, VEHICLE, fields | {"fuelType": " Électrique "}), VEHICLE.schema
        )
    )
    assert {name: value for name, value in row.items() if value is not None} == {
        "id": "7",
        "location": "[33.5,-117.0]",
        "model": '{"a":[1]}',
        "fuelType": " Électrique ",
    }


@pytest.mark.parametrize(
    ("as_sent", "instant"),
    [
        ("2024-03-10T02:30:00.000001", datetime(2024, 3, 10, 2, 30, 0, 1)),
        ("2024-03-10T02:30:00", datetime(2024, 3, 10, 2, 30)),
        ("2024-03-10T02:30:00.5Z", datetime(2024, 3, 10, 2, 30, 0, 500_000)),
        ("2024-03-10T02:30:00-08:00", datetime(2024, 3, 10, 10, 30)),
        (1_710_037_800, datetime(2024, 3, 10, 2, 30)),
        (1_710_037_800_000, None),
        ("2024-02-30T00:00:00", None),
        ("10:00", None),
        ("now", None),
        ("20240314T100000Z", datetime(2024, 3, 14, 10)),
        ("2024-03-14T10", datetime(2024, 3, 14, 10)),
        ("2024-03-14T10:00:00,5", datetime(2024, 3, 14, 10, 0, 0, 500_000)),
        ("2024-03-14 10:30+0130", datetime(2024, 3, 14, 9)),
        ("2024-03-14", datetime(2024, 3, 14)),
        (0, datetime(1970, 1, 1)),
        ("2024-03-1410:00", None),
        ("2024-03-14T", None),
        ("2024-03-14T 10:00", None),
        ("2024-03-14T10:00:00ZZ", None),
        ("1710037800", None),
        ("20240314", None),
    ],
)
def test_parses_timestamps_as_iso_8601_or_epoch_seconds(spark, as_sent, instant):
    decoded_df = decode(sent(spark, GPS, {"id": "a", "timestamp": as_sent}), GPS.schema)
    assert collect_rows(decoded_df.select("id", "timestamp")) == [("a", instant)]


def test_filter_does_not_duplicate_json_parsing(spark, awkward_dir):
    decoded_df = decode(
        spark.read.parquet(f"{awkward_dir}/gps_messages.parquet"), GPS.schema
    )
    plan = plan_of(decoded_df.filter("speed > 0 AND id IS NOT NULL"))
    assert plan.count("from_json") == 1 and "Exchange" not in plan


GPS_RECORDS = st.fixed_dictionaries(
    {
        "id": st.text(min_size=1),
        "deviceId": st.none() | st.text(),
        "timestamp": st.none()
        | st.datetimes(
            datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)
        ),
        "speed": st.none() | st.floats(allow_nan=False, allow_infinity=False),
    }
)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(GPS_RECORDS, min_size=20, max_size=40))
def test_encode_decode_round_trip(spark, rows):
    original_df = records(spark, GPS, rows)
    assert collect_rows(decode(encode(original_df), GPS.schema)) == collect_rows(
        original_df
    )


def test_encode_sets_message_key_and_preserves_microseconds(spark):
    ((key, value),) = collect_rows(
        encode(records(spark, GPS, [make_tick("täxi", 0.25)]), key="deviceId")
    )
    assert key == "täxi".encode()
    assert json.loads(value)["timestamp"] == "2024-03-10T22:00:00.250000"
