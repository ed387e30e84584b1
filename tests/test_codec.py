"""Test message decoding and encoding. All corrupt payloads are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from rigwatch.operators.codec import decode_events, decode_events_of_type, encode_events
from rigwatch.plans.messages.drift import detect_schema_drift
from rigwatch.plans.messages.replay import publish_event_messages, publish_events
from rigwatch.schema import BUILD, EVENT_COLUMNS, MESSAGE_SCHEMA
from rigwatch.sources.dataset import fleet_events
from rigwatch.sources.messages import (
    KafkaTopics,
    MessageFolder,
    from_kafka_records,
    to_kafka_records,
)
from tests.builders import at, build, make_df, message, make_payload, run
from tests.comparison import assert_rows_equal, collect_rows


def make_messages_df(spark, *payloads):
    return make_df(spark, map(message, payloads), MESSAGE_SCHEMA)


def test_truncated_payloads_decode_to_all_nulls(spark):
    payload = make_payload(
        build(
            "12:00:00",
            duration_seconds=12.5,
            rig={"slots": [1, 2]},
            branch='a "quoted" }',
        )
    )
    decoded_df = decode_events(
        make_messages_df(spark, *(payload[:length] for length in range(len(payload))))
    )
    assert set(collect_rows(decoded_df)) == {(None,) * len(EVENT_COLUMNS)}


def test_payload_must_be_a_single_json_object(spark):
    payload = b'{"event_id": "e1"}'
    invalid_payloads = [
        b"[" + payload + b"]",
        payload + payload,
        payload + b"," + payload,
        payload + b" more",
        payload.replace(b"1", b"\xff"),
    ]
    invalid_payloads += [
        payload + suffix for suffix in (b"]", b"] junk", b",null] junk", b",{}]")
    ]
    assert detect_schema_drift(make_messages_df(spark, *invalid_payloads)).isEmpty()
    assert collect_rows(
        decode_events(
            make_messages_df(spark, b" \n" + payload + b"\t", *invalid_payloads),
            ["event_id"],
        )
    ) == [
        ("e1",),
        *[(None,)] * len(invalid_payloads),
    ]


@pytest.mark.parametrize(
    ("field", "values"),
    [
        (
            "duration_seconds",
            {
                "7": 7.0,
                "1e2": 100.0,
                '"7"': None,
                '"NaN"': None,
                "true": None,
                "[7]": None,
            },
        ),
        (
            "success",
            {
                "true": True,
                "false": False,
                '"true"': None,
                "1": None,
                "{}": None,
                "null": None,
            },
        ),
        (
            "suite",
            {'"a\\nb"': "a\nb", '" "': " ", "12": "12", "1.5": "1.5", "true": "true"},
        ),
        (
            "timestamp",
            {
                '"2026-03-18T10:00:00.123456+00:00"': at("10:00:00.123456"),
                '"2026-03-17T23:30:00-02:00"': at("01:30:00"),
                '"2026-03-18T10:00:00Z"': at("10:00:00"),
                "86400": at("1970-01-02 00:00:00"),
                '"86400"': None,
                "86400.5": None,
                "9000000000000000000": None,
                '"2026-03-18T10:00:00"': None,
                '"2026-13-18T10:00:00Z"': None,
            },
        ),
    ],
)
def test_invalid_field_decodes_to_null_without_affecting_other_fields(
    spark, field, values
):
    payloads = [
        f'{{"event_id": "e1", "{field}": {text}, "branch": "b"}}'.encode()
        for text in values
    ]
    decoded_df = decode_events(
        make_messages_df(spark, *payloads), ["event_id", field, "branch"]
    )
    assert collect_rows(decoded_df) == [("e1", value, "b") for value in values.values()]


def test_numeric_literal_in_string_field_is_preserved_verbatim(spark):
    numbers = [
        "25.10",
        "1234567e12",
        "12345e6789",
        "-1E+999",
        "1e-999",
        "-0",
        "0",
        "0.10000000000000000001",
        "1" * 30,
    ]
    values = {number: number for number in numbers} | {
        '"2.50"': "2.50",
        '"\\"Infinity\\""': '"Infinity"',
    }
    payloads = [
        f'{{"branch": "a \\" 1.50", "commit_sh\\u0061":{text},"queue_seconds":1.50}}'
        for text in values
    ]
    decoded_df = decode_events(
        make_messages_df(spark, *map(str.encode, payloads)),
        ["branch", "commit_sha", "queue_seconds"],
    )
    assert collect_rows(decoded_df) == [
        ('a " 1.50', value, 1.5) for value in values.values()
    ]


def test_event_type_filter_handles_json_escapes_and_ignores_other_fields(spark):
    messages_df = make_messages_df(
        spark,
        b'{"event_type":"build","event_id":"plain"}',
        b'{"event_type": "b\\u0075ild", "event_id": "escaped"}',
        run("12:00:00", event_id="suite named so", suite="build"),
    )
    assert collect_rows(decode_events_of_type(messages_df, BUILD, ["event_id"])) == [
        ("plain",),
        ("escaped",),
    ]


def test_schema_drift_uses_last_value_of_duplicate_json_key(spark):
    messages_df = make_messages_df(
        spark,
        b'{"flaky": true, "rig": {"a": 1, "a": 2}, "flaky": "true", "\\"odd\\\\": "[1]"}',
    )
    assert_rows_equal(
        detect_schema_drift(messages_df).select(
            "field_name", "json_type", "message_count", "status"
        ),
        [
            ("flaky", "string", 1, "mistyped"),
            ("rig", "object", 1, "unknown"),
            ('"odd\\', "string", 1, "unknown"),
        ],
    )


def test_very_long_fields_are_not_truncated(spark):
    text = 'line "quoted"\n' * 100_000
    messages_df = make_messages_df(spark, {"branch": text})
    assert collect_rows(decode_events(messages_df, ["branch"])) == [(text,)]
    assert collect_rows(detect_schema_drift(messages_df), "field_name", "status") == [
        ("branch", "expected")
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "hostile_dir"])
def test_events_round_trip_through_publish_and_decode(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    published_df = publish_event_messages(spark, data_dir)
    decoded_df = decode_events(published_df.select(F.col("msg_value").cast("binary")))
    assert_rows_equal(
        decoded_df, fleet_events(spark, data_dir).where(F.isnotnull("platform"))
    )

    for topic, key, value, event_id, field_names, timestamp_text in collect_rows(
        published_df
    ):
        event = json.loads(value)
        assert None not in event.values()
        assert (topic, key) == (
            f"fleet.events.{event['platform'].lower()}",
            event["platform"] or None,
        )
        assert (
            field_names.split(",")
            == list(event)
            == [name for name in EVENT_COLUMNS if name in event]
        )
        assert (event_id, timestamp_text) == (
            event.get("event_id"),
            event.get("timestamp"),
        )


def test_timestamps_are_encoded_in_utc_with_microsecond_precision(spark):
    ((value,),) = collect_rows(
        encode_events(make_df(spark, [build("2026-03-01 08:05:09.12")])), "msg_value"
    )
    assert json.loads(value)["timestamp"] == "2026-03-01T08:05:09.120000+00:00"


def test_publishing_reports_events_without_a_platform(spark, tmp_path):
    sink = MessageFolder(str(tmp_path / "outbox"))
    assert (
        publish_events(
            make_df(spark, [build("12:00:00"), build("12:00:00", platform=None), {}]),
            sink,
        )
        == 2
    )
    assert sink.read(spark).count() == 1


def test_kafka_records_map_to_and_from_the_message_log(spark):
    records_df = spark.sql(
        "SELECT X'6B' AS key, X'76' AS value, 't' AS topic, 3 AS partition, 9L AS offset, now() AS timestamp"
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert_rows_equal(
        to_kafka_records(messages_df), records_df.select("topic", "key", "value")
    )
    options = KafkaTopics(
        "broker:9092", options={"minPartitions": "64"}
    ).reader_options(spark)
    assert options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribePattern": "fleet.events.*",
        "startingOffsets": "latest",
        "minPartitions": "64",
    }
