"""Synthetic tables with frequent edge cases: nulls, ties, duplicates, window boundaries and corrupt payloads."""

import json
import random
from datetime import datetime, timedelta

from tests.builders import at, build, message, make_payload, run

_PLATFORMS = ["alpha"] * 12 + ["Beta"] * 4 + ["alpha ", "", "None", "Éos", "a:b", None]
_HARDWARE = ["A1"] * 10 + ["B2"] * 3 + ["b:A1", "", "😀", "￮", None]
_BRANCHES = ["trunk"] * 6 + ["stable/1", "work/größe", "work/" + "x" * 2000, "", None]
_SUITES = (
    ["Smoke"] * 5 + ["Logic"] * 3 + ["Café", "Café", 'quote"\\\n', "😀", "￮", "", None]
)
_DURATIONS_SECONDS = [
    60.0,
    60.0,
    61.5,
    120.0,
    299.9,
    300.0,
    300.0,
    3600.0,
    90000.0,
    0.0004,
    0.0,
    -5.0,
    None,
]
_TIME_JITTERS = [timedelta()] * 4 + [
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
    timedelta(seconds=17.25),
]

_LAKE_TIMESTAMPS = [
    *(
        "2026-02-02 00:00",
        "2026-02-15 00:00",
        "2026-03-02 00:00",
        "2026-03-08 05:30",
        "2026-03-10 00:00",
    ),
    *(
        "2026-03-11 00:00",
        "2026-03-17 11:00",
        "2026-03-17 12:00",
        "2026-03-18 00:00",
        "1970-01-01 00:00",
    ),
]
_CORRUPT_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"17",
    b'[{"event_type": "build"}]',
    b'{"event_type": "build", "event_id": "cut',
    b'{"event_type": "build"} and more',
    b'{"event_type": "build"}{"event_type": "build"}',
    b"{'event_type': 'build'}",
    b'{"event_type": "build", "branch": "\xff"}',
]
_MISTYPED_FIELDS = [
    {"success": "true", "passed": 1, "flaky": "no"},
    {"duration_seconds": "12.5", "queue_seconds": True},
    {"duration_seconds": "NaN"},
    {"duration_seconds": 42, "commit_sha": 1234, "suite": False},
    {"timestamp": "2026-03-18"},
    {"timestamp": "2026-02-30T10:00:00Z"},
    {"timestamp": "1773831600"},
    {"timestamp": 1773831600},
    {"timestamp": "2026-03-17T23:30:00.5-11:00"},
    {
        "Platform": "other",
        "rig": {"platform": "bench", "slot": [1, {"event_type": "build"}]},
        "tags": ["a"],
    },
    {"note": '{"looks": "like an object"}', "count": "7", "": 1.5},
]


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    lake_events = _with_duplicates(
        rng,
        [
            _generate_event(
                rng, _jitter_timestamp(rng, at(rng.choice(_LAKE_TIMESTAMPS)))
            )
            for _ in range(1500)
        ],
    )
    landed_events = [
        _generate_event(
            rng, _jitter_timestamp(rng, at(rng.choice(_LAKE_TIMESTAMPS[4:])))
        )
        for _ in range(200)
    ]
    devices = [
        ("alpha", "A1"),
        ("alpha", "B2"),
        ("Beta", "A1"),
        ("alpha", "b:A1"),
        ("alpha", "edge"),
        ("quiet", "Q1"),
    ]
    tables = {
        "fleet_events": [*lake_events, *_make_edge_case_events(), {}, {}],
        "landed_events": _with_duplicates(
            rng, landed_events + rng.sample(lake_events, 100)
        )
        + _make_edge_case_corrections(),
        "fleet_messages": _generate_messages(rng, lake_events)
        + _make_edge_case_messages(),
        "live_hashes": _generate_hashes(rng),
        "device_types": [
            {"platform": platform, "hardware": hardware}
            for platform, hardware in devices
        ],
    }
    return {
        **tables,
        "live_receipts": _generate_receipts(rng, tables["fleet_messages"]),
    }


def generate_on_time_messages(seed: int) -> list[dict]:
    """Generate messages whose events arrive out of order but less than ten minutes late."""
    rng = random.Random(seed)
    arrival_times = [_jitter_timestamp(rng, at("11:00"), steps=11) for _ in range(900)]
    return [
        message(
            _generate_event(
                rng, received_at - timedelta(minutes=rng.choice([0, 0, 1, 5, 9]))
            ),
            received_at=received_at,
        )
        for received_at in arrival_times
    ]


def _make_edge_case_events() -> list[dict]:
    """Build events that hit exact boundaries and tie-breaks, which random data rarely covers."""
    hour_apart = [
        build(f"2026-02-20 {time}", hardware="edge")
        for time in ("10:30", "11:30", "12:30:00.000001")
    ]
    tied_failures = [
        build("2026-02-21 10:00", hardware=hardware, success=False)
        for hardware in ("A1", "B2", "B2")
    ]
    tied_commits = [
        build("2026-02-22 10:00", branch="tied", commit_sha=sha) for sha in ("g2", "g1")
    ]
    tied_commits.append(
        build("2026-02-25 10:00", branch="tied", commit_sha="g1", success=False)
    )
    queue_time_outlier = build("2026-02-26 10:00", queue_seconds=1e30)
    near_expiry = [
        build(f"2026-03-17 {time}", hardware=f"last at {time}")
        for time in ("10:59:59.999999", "11:00", "12:00")
    ]
    null_timestamps = [
        build(None, event_id=event_id) for event_id in ("gets a time", "stays undated")
    ]
    # The suites fail together on only 2 of the 200 builds where either fails.
    rare_cofailures = [
        run(None, build_event_id=f"failed {i}", suite=suite, passed=False)
        for suite, num_builds in (("Often", 200), ("Seldom", 2))
        for i in range(num_builds)
    ]
    return [
        *hour_apart,
        *tied_failures,
        *tied_commits,
        queue_time_outlier,
        *near_expiry,
        *null_timestamps,
        *rare_cofailures,
    ]


def _make_edge_case_corrections() -> list[dict]:
    return [
        build("2026-03-18 01:00", event_id="gets a time"),
        build(None, event_id="stays undated", success=False),
    ]


def _make_edge_case_messages() -> list[dict]:
    hour_apart = [
        message(build(time, hardware="edge"), time, msg_partition=7)
        for time in ("10:00", "11:00")
    ]
    epoch_boundary_events = [
        build("1969-12-31 23:30", event_id="early"),
        run("1970-01-01 00:30", build_event_id="early"),
    ]
    epoch_boundary_events += [
        run(time)
        for time in ("1969-12-31 23:48", "1969-12-31 23:58", "1970-01-01 00:02")
    ]
    return hour_apart + [
        message(event, "10:05", msg_partition=7) for event in epoch_boundary_events
    ]


def _jitter_timestamp(
    rng: random.Random, timestamp: datetime, steps: int = 13
) -> datetime:
    return (
        timestamp
        + timedelta(minutes=5 * rng.randint(-steps, steps))
        + rng.choice(_TIME_JITTERS)
    )


def _generate_event(rng: random.Random, timestamp: datetime) -> dict:
    def maybe_null(value):
        return value if rng.random() > 0.04 else None

    return {
        "event_type": rng.choice(
            ["build"] * 10 + ["test_run"] * 14 + ["Build", "test_run ", None]
        ),
        "event_id": maybe_null(f"e{rng.randrange(500)}"),
        "build_event_id": maybe_null(
            f"e{rng.choice([0, rng.randrange(60), rng.randrange(520)])}"
        ),
        "timestamp": maybe_null(timestamp),
        "platform": rng.choice(_PLATFORMS),
        "hardware": rng.choice(_HARDWARE),
        "branch": rng.choice(_BRANCHES),
        "commit_sha": maybe_null(
            rng.choice(
                [
                    "",
                    f"c{rng.randrange(5)}",
                    f"c{rng.randrange(80)}",
                    f"c{rng.randrange(80)}",
                ]
            )
        ),
        "suite": rng.choice(_SUITES),
        "duration_seconds": rng.choice(
            [rng.choice(_DURATIONS_SECONDS), round(rng.gauss(200, 30), 1)]
        ),
        "queue_seconds": rng.choice(
            [rng.choice(_DURATIONS_SECONDS), round(rng.gauss(40, 25), 1)]
        ),
        "success": maybe_null(rng.random() < 0.6),
        "passed": maybe_null(rng.random() < 0.7),
        "flaky": maybe_null(rng.random() < 0.3),
        "signing_ok": maybe_null(rng.random() < 0.9),
        "crash_on_test": maybe_null(rng.random() < 0.1),
    }


def _with_duplicates(rng: random.Random, events: list[dict]) -> list[dict]:
    conflicting_duplicates = [
        {**event, "flaky": not event["flaky"]}
        for event in rng.sample(events, len(events) // 20)
    ]
    return events + conflicting_duplicates + rng.choices(events, k=len(events) // 10)


def _generate_messages(rng: random.Random, lake_events: list[dict]) -> list[dict]:
    deliveries = []
    for _ in range(1200):
        received_at = _jitter_timestamp(rng, at("11:00"), steps=11)
        event = _generate_event(
            rng, _jitter_timestamp(rng, received_at - timedelta(minutes=10), steps=3)
        )
        deliveries.append(
            (
                received_at,
                (
                    {**event, **rng.choice(_MISTYPED_FIELDS)}
                    if rng.random() < 0.1
                    else event
                ),
            )
        )
    replayed_events = rng.sample(lake_events, 120) + [
        event for _, event in rng.sample(deliveries, 80)
    ]
    deliveries += [
        (_jitter_timestamp(rng, at("11:00"), steps=11), event)
        for event in replayed_events
    ]
    deliveries.append(
        (
            at("11:56"),
            {**_generate_event(rng, at("2027-03-18 00:00")), "event_type": "build"},
        )
    )

    payloads = [
        (received_at, _generate_payload_variant(rng, event))
        for received_at, event in deliveries
    ]
    payloads += [
        (_jitter_timestamp(rng, at("11:00"), steps=11), payload)
        for payload in _CORRUPT_PAYLOADS
    ]
    topics = ["fleet.events.alpha"] * 8 + [
        "fleet.events.beta",
        "fleet-events",
        "trial.fleet.events.alpha",
    ]
    messages, offset = [], 0
    for received_at, payload in sorted(payloads, key=lambda pair: pair[0]):
        offset += rng.choice([1, 1, 1, 2, 30_000])
        metadata = {
            "topic": rng.choice(topics),
            "msg_partition": rng.choice([0, 0, 0, 1]),
            "msg_offset": offset,
        }
        messages.append(message(payload, received_at=received_at, **metadata))
    return messages


def _generate_receipts(rng: random.Random, messages: list[dict]) -> list[dict]:
    """Generate zero or more processing attempts per message. Some fail, stall or predate the message's arrival."""
    receipts = []
    for msg in rng.choices(messages, k=2 * len(messages)):
        picked_up_at = msg["received_at"] + timedelta(
            seconds=rng.choice([-30, 0, 5, 5, 300, 1800])
        )
        visible_at = rng.choice(
            [picked_up_at, picked_up_at + timedelta(seconds=2.5), None]
        )
        outcome = {
            "picked_up_at": picked_up_at,
            "visible_at": visible_at,
            "too_late": rng.choice([True, False, False, None]),
        }
        receipts.append(
            {**msg, "msg_offset": msg["msg_offset"] + (rng.random() < 0.02), **outcome}
        )
    return receipts


def _generate_payload_variant(rng: random.Random, event: dict) -> bytes:
    """Serialise an event using one of several equivalent JSON encodings, chosen at random."""
    plain = make_payload(event)
    escaped = plain.replace(b'"build"', b'"\\u0062uild"').replace(
        b'"test_run"', b'"test\\u005Frun"'
    )
    with_nulls = {**dict.fromkeys(event), **json.loads(plain)}
    indented = json.dumps(
        with_nulls, indent=1, sort_keys=True, ensure_ascii=False
    ).encode()
    return rng.choice([plain, plain, plain, escaped, b"\n " + indented + b" \n"])


def _generate_hashes(rng: random.Random) -> list[dict]:
    values_by_field = {
        "window_end": [
            "2026-03-18 09:59:00",
            "2026-03-18 11:51:00",
            "2026-03-18 11:56:00",
            "2030-01-01 00:00:00",
            "",
        ],
        "build_count": [
            "1",
            "2",
            "20",
            "0",
            "-1",
            "2.0",
            "many",
            "99999999999999999999",
        ],
        "success_rate": [
            "1.0",
            "0.95",
            "0.85",
            "0.9499999999999",
            "0.0625",
            "0.9995",
            "5e-1",
            "NaN",
            "1d",
        ],
        "avg_duration_seconds": [
            "420.5",
            "1234.4999999999",
            "-0.2",
            "2.5",
            ".5",
            "None",
            "Infinity",
            "1e999",
        ],
        "note": ["set by hand"],
    }
    devices = sorted(
        {f"{platform}:{hardware}" for platform in _PLATFORMS for hardware in _HARDWARE}
    )
    keys = [f"live:build_health:{device}" for device in devices if rng.random() < 0.85]
    keys += [
        "live:build_health:alpha",
        "Live:Build_Health:alpha:A1",
        "live:build_health_old:alpha:A1",
        "lease:rig:1",
    ]
    hashes = []
    for key in keys:
        field_names = rng.choices(list(values_by_field), k=rng.choice([0, 4, 8, 8, 8]))
        entries = [
            {
                "field_name": name,
                "field_text": rng.choice([*values_by_field[name], None]),
            }
            for name in field_names
        ]
        written_at = rng.choice(
            ["09:30"] * 8 + ["09:00", "09:00:00.000001", "08:00", None]
        )
        hashes.append(
            {"store_key": key, "entries": entries, "written_at": at(written_at)}
        )
    return hashes
