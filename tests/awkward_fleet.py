"""A small synthetic fleet dataset that covers the jobs' edge cases.

Gaps between ticks match the thresholds exactly or differ by a microsecond. Ticks fall on midnight
and on window and slice boundaries. Vehicles cross the pole and the antimeridian, several vehicles
share one id, clocks reset to the epoch, and rows are deliberately duplicated, given conflicting
values, nulled and corrupted.
"""

import random
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from itertools import product

from fleetlake.feeds import (
    COMPASS_POINTS,
    FEEDS,
    INCIDENT_TYPES,
    WEATHER_CONDITIONS,
    Feed,
)
from fleetlake.functions.geo import DESTINATION, ORIGIN
from tests.building import START, payload

_TICK_INTERVALS_S = [30] * 8 + [60] * 4 + [0, 120, 180, 180, 300, 900]
_BAD_LOCATIONS = [
    "no fix",
    "[]",
    "[null,null]",
    "[33.1]",
    "[33.1,-117.2,4]",
    "[-117.2,33.1]",
    '["33","-117"]',
    None,
]
_BAD_MESSAGES = [
    None,
    b"",
    b"junk",
    b"{}",
    b"null",
    b'[{"id": "a"}]',
    b'{"id": "a", "deviceId": "cut',
    b'{"id": "a", "deviceId": "b"} and more',
    b'{"id": "a", "deviceId": "b", "timestamp": 1710108000},"x":1',
    b'{"id": "\xff", "deviceId": "b"}',
    b'{"ID": "a", "extra": {"id": "inner"}}',
    b'{"id": "", "deviceId": "b"}',
    b'{"id": 7, "deviceId": ""}',
    b'{"id": "a", "deviceId": "b", "timestamp": "2024-02-30T10:00:00", "speed": "3", "year": 2020.5}',
    b'{"id": "a", "deviceId": "b", "timestamp": 1710108000, "cameraId": "12", "humidity": "40"}',
    b'{"id": "a", "deviceId": "b", "timestamp": "2024-03-10T14:00:00-08:00", "temperation": 4}',
]


def _generate_trip_ticks(
    rng: random.Random, device: str, start: tuple, end: tuple, num_ticks: int
) -> Iterator[dict]:
    event_time, state = START + timedelta(seconds=30 * rng.randrange(8)), {}
    choices = {
        "speed": [
            0.0,
            0.0,
            0.0,
            0.0,
            12.5,
            32.3,
            52.3,
            110.0,
            130.0,
            250.0,
            -1.0,
            655.35,
        ],
        "direction": [*COMPASS_POINTS, "north", ""],
        "make": ["Quillön", " QUILLÖN", "Acme", "Acme", " "],
        "model": ["Hatch", "hatch ", "Ærby"],
        "year": [2020, 2020, 0],
        "fuelType": ["Electric", "electric", "Diesel", "unknown", ""],
        "vehicleType": ["taxi", "bus"],
        "cameraId": [7],
        "snapshot": ["frame-a", "frame-b", "frame-😀", "", "x" * 5_000],
        "temperature": [-50.0, 3.5, 18.0, 60.0, -99.9],
        "weatherCondition": [*WEATHER_CONDITIONS, "rain"],
        "precipitation": [0.0, 4.2, 25.0, -1.0],
        "windSpeed": [0.0, 30.0, 100.0, 999.9],
        "humidity": [40, 255],
        "airQualityIndex": [0.0, 80.5, 150.0, 151.0, 500.0, 999.0],
        "type": ["None", "None", *INCIDENT_TYPES, "Accident", "fire"],
        "status": ["Active", "Active", "Resolved", "active"],
        "description": ["", " padded ", 'a,"b"\\', "two\r\nlines\n", "渋滞", "null"],
    }
    for step in range(num_ticks):
        event_time += timedelta(seconds=rng.choice(_TICK_INTERVALS_S))
        # Usually carry the previous value forward to produce runs of equal values.
        state = {
            name: state[name] if state and rng.random() < 0.75 else rng.choice(values)
            for name, values in choices.items()
        }
        lat, lon = (
            a + (b - a) * step / (num_ticks - 1) + rng.uniform(-7e-4, 7e-4)
            for a, b in zip(start, end)
        )
        location = f"[{round(min(lat, 90.0), 6)},{round((lon + 180) % 360 - 180, 6)}]"
        yield state | {
            "deviceId": device,
            "timestamp": event_time
            + timedelta(microseconds=rng.choice([0] * 6 + [1, -1])),
            "location": rng.choice(
                [location] * 60
                + ["[0.0,0.0]", "[90.0,180.0]"]
                + rng.sample(_BAD_LOCATIONS, 2)
            ),
        }


def _generate_fleet_ticks(rng: random.Random) -> list[dict]:
    depot = (33.0005, -117.5)
    suburb = (32.80, -117.22)
    trips = [
        *((f"coach-{n}", ORIGIN, DESTINATION, 130) for n in range(3)),
        ("coach-back", DESTINATION, ORIGIN, 100),
        *(
            (device, suburb, DESTINATION, 60)
            for device in ("taxi", "Taxi", "taxi ", "", "täxi")
        ),
        *((f"parked-{n}", depot, depot, 80) for n in range(4)),
        *((f"polar-{n}", (89.999, -170), (89.999, 170), 40) for n in range(2)),
        *((f"islander-{n}", (-16.8, 179.99), (-16.8, 180.01), 40) for n in range(2)),
        *(
            ("shared", start, DESTINATION, 100)
            for start in (ORIGIN, depot, suburb, DESTINATION)
        ),
    ]
    ticks = [tick for trip in trips for tick in _generate_trip_ticks(rng, *trip)]
    ticks.append(ticks[0] | {"timestamp": datetime(1980, 1, 6, tzinfo=UTC)})
    ticks.append(ticks[0] | {"deviceId": "seen-once"})
    accident = {
        "type": "Accident",
        "status": "Active",
        "speed": 12.5,
        "location": "[{},{}]".format(*DESTINATION),
    }
    for device, seconds in product(("reset", "also-reset"), (-86_400, -30, 0)):
        ticks.append(
            ticks[0]
            | accident
            | {"deviceId": device, "timestamp": datetime.fromtimestamp(seconds, UTC)}
        )
    return ticks


def _generate_feed_records(
    rng: random.Random, feed: Feed, ticks: list[dict]
) -> Iterator[dict]:
    for index, tick in enumerate(ticks):
        record = tick | {
            "id": f"{feed.name}-{index}",
            "incidentId": f"incident-{rng.randrange(20_000)}",
        }
        if rng.random() < 0.2:
            record["speed"] = rng.choice([12.3, 32.3, 52.3, 72.3])
        record = {
            name: None if rng.random() < 0.015 else record[name]
            for name in feed.columns
        }
        other_tick = rng.choice(ticks)
        changed_column = rng.choice(feed.columns[2:])
        variants = [[record]] * 25 + [
            [],
            [record, record],
            [record, record | {changed_column: other_tick.get(changed_column)}],
            [record, record | {changed_column: None}],
            [record, record | {"id": f"again-{index}"}],
        ]
        yield from rng.choice(variants)
    yield dict.fromkeys(feed.columns)


def build_fleet_data(
    seed: int = 1,
) -> tuple[dict[Feed, list[dict]], dict[Feed, list[bytes | None]]]:
    """Generate landed rows and message payloads for each feed. Most records appear in both."""
    rng = random.Random(seed)
    ticks = _generate_fleet_ticks(rng)
    landed_rows = {}
    payloads = {}
    for feed in FEEDS:
        rows = list(_generate_feed_records(rng, feed, ticks))
        rng.shuffle(rows)
        landed_rows[feed] = [row for row in rows[30:] if row["deviceId"] != "parked-3"]
        payloads[feed] = [
            payload(feed, row) for row in rows if row["deviceId"] != "coach-2"
        ] + _BAD_MESSAGES
    return landed_rows, payloads
