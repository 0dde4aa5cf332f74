"""Synthetic edge-case test data for a small road network.

The data is skewed: one location has a third of the rows. Dates span a leap day and a DST change.
"""

import math
import random
from datetime import date, datetime, timedelta

from roadgauge.sources.csv_exchange import HEADER
from tests.tables import make_reading

HUB = "HUB"
WEATHER_CONDITIONS = [
    "Clear",
    "Clear",
    "Clear",
    "Cloudy",
    "Rainy",
    "Foggy",
    "clear",
    "Rainy ",
    "",
    None,
]

LOCATIONS = [
    (HUB, 'Central, "Old" Cross', 10.0, 20.0, 800, "x" * 12_000),
    ("twin-a", "Shared Name", 10.0, 20.0, 300, None),
    ("twin-b", "Shared Name", 10.0, 20.0, 0, ""),
    ("east", "East of the date line", -16.5, -179.9991, 500, "east"),
    ("west", "West of the date line", -16.5, 179.9987, 500, "west"),
    ("pole-a", "Pole A", 89.9985, 0.0, -5, None),
    ("pole-b", "Pole B", 89.9987, 179.0, None, None),
    ("nowhere", "No Position", None, 20.0, 450, None),
    ("nan", "Not a Number", math.nan, math.inf, 450, None),
    ("", "", 10.0003, 20.0001, 100, None),
    ("～", " padded ", 10.0011, 19.9993, 650, "high in the basic plane"),
    ("\U0001f697", "Allée 東口", 9.9991, 20.0017, 650, "beyond the basic plane"),
    ("silent", "Never Reports", 10.0007, 20.0009, 200, None),
    *[
        (
            f"chain-{n * 7 % 12:02d}",
            f"Chain {n}",
            10.004 + n * 0.004 + n * n * 1e-5,
            20.0,
            700,
            "",
        )
        for n in range(12)
    ],
]

# Valid lines, plus malformed lines covering every error type the loader distinguishes.
CSV_BODY = [
    "2024-03-10 02:00:00,A,Plain,1.5,-2.5,2,6,3,Clear,1,0,412",
    "2024-03-10 02:00:00,A,Plain,1.5,-2.5,2,6,3,Clear,1,0,412",
    '2024-02-29 23:59:59, B ,"Comma, and ""quotes""",,,23,3,2,,0,1,412.0',
    '"2024-01-01 00:00:00","C","","1e1",".5","-1","0","1","Rainy ","0","0","NaN"',
    "2024-01-01 00:00:00,東,Allée,1,2,2147483647,0,1,NaN,0,0,",
    "2024-01-01 00:00:00,D,Large,1,2,0,0,1,Clear,0,0,9007199254740993",
    "2024-01-01 00:00:00,D,Negative,1,2,0,0,1,Clear,0,0,-1",
    '2024-01-01 00:00:00,E,"' + 'long ""name"", ' * 3_000 + '",1,2,0,0,1,Clear,0,0,7',
    "",
    "#" + "junk," * 5_000,
    HEADER,
    '2024-01-01 00:00:00,A,"Unclosed,1,2,0,0,1,Clear,0,0,1',
    "2024-01-01 00:00:00,A,Short,1,2,0,0,1,Clear,0,0",
    "2024-01-01 00:00:00,A,Long,1,2,0,0,1,Clear,0,0,1,",
    "2023-02-29 00:00:00,A,No leap year,1,2,0,0,1,Clear,0,0,1",
    "2024-1-1 00:00:00,A,Short date,1,2,0,0,1,Clear,0,0,1",
    "2024-01-01 24:00:00,,Late and nameless,1,2,0,0,1,Clear,0,0,1",
    '2024-01-01 00:00:00,"",No id,1,2,0,0,1,Clear,0,0,x',
    "2024-01-01 00:00:00,A,Wide hour,1,2,2147483648,0,1,Clear,0,0,1",
    "2024-01-01 00:00:00,A,No hour,1,2,,0,1,Clear,0,0,1",
    "2024-01-01 00:00:00,A,Padded,1,2, 0,0,1,Clear,0,0,1",
    "2024-01-01 00:00:00,A,Word,1,2,0,0,1,Clear,no,0,1",
    "2024-01-01 00:00:00,A,Compass,1d,2,0,0,1,Clear,0,0,1",
    "2024-01-01 00:00:00,A,Fraction,1,2,0,0,1,Clear,0,0,41.5",
]


def build_edge_case_tables() -> dict[str, list]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    hours = [datetime(2024, 2, 28) + timedelta(hours=n) for n in range(16 * 24)]
    tables = {
        "locations": LOCATIONS,
        "readings": _generate_readings(rng),
        "sensor_feed": _generate_reports(rng),
        "scenarios": _generate_requests(rng),
        "csv_lines": _generate_csv_lines(),
        "hourly_weather": [
            (ts, rng.choice(WEATHER_CONDITIONS)) for ts in hours if rng.random() < 0.9
        ],
        "holidays": [(date(2024, 3, 11), "One"), (date(2024, 3, 11), "Two")] * 2,
        "event_days": [
            (date(2024, 3, 9), "Match"),
            (date(2024, 3, 9), None),
            (None, "Undated"),
        ],
    }
    return {
        **tables,
        "request_deliveries": _generate_deliveries(tables["scenarios"], rng),
    }


def _random_location_id(rng: random.Random) -> str:
    active_ids = [location[0] for location in LOCATIONS if location[0] != "silent"]
    return (
        HUB
        if rng.random() < 1 / 3
        else rng.choice([*active_ids, "hub", "HUB ", "stranger"])
    )


def _random_timestamp(rng: random.Random, days: list[datetime]) -> datetime:
    offset_seconds = rng.choice([0, 0, 0, 0, 1799.25, 3599])
    return rng.choice(days) + timedelta(
        hours=rng.randrange(1, 23), seconds=offset_seconds
    )


def _generate_readings(rng: random.Random) -> list[dict]:
    days = [datetime(2024, 2, 29), datetime(2024, 3, 9), *[datetime(2024, 3, 10)] * 4]
    names_by_id = {location[0]: location[1] for location in LOCATIONS}
    edge_cases = [
        {"hour_of_day": 930},
        {"month_of_year": 12},
        {"day_of_week": -1},
        {"is_holiday": 2},
        {"is_major_event": 5},
        {"location_name": None},
        {"location_name": 'two\nlines, "quoted"\r\nand \\ more\r'},
        {"latitude": math.nan, "longitude": -math.inf},
        {"latitude": 1e-7, "longitude": 0.1 + 0.2},
    ]
    rows = []
    for reading_id in rng.sample(range(-500, 10**12, 10**8), 2_400):
        location_id = _random_location_id(rng)
        volume = rng.choice(
            [None, None, -1, 0, 299, 300, 600, *rng.sample(range(2_000), 9)]
        )
        if rng.random() < 0.04:
            location_id = f"dead-{rng.randrange(40):02d}"
            volume = None
        overrides = {
            "location_name": names_by_id.get(location_id),
            "weather_condition": rng.choice(WEATHER_CONDITIONS),
            "is_major_event": int(rng.random() < 0.3),
            **(rng.choice(edge_cases) if rng.random() < 0.05 else {}),
        }
        rows.append(
            make_reading(
                reading_id,
                location_id,
                _random_timestamp(rng, days),
                volume,
                **overrides,
            )
        )
    for hour in (21, 22, 23, 24, 25, 26, 28, 29, 30):
        rows.append(make_reading(hour, "stuck", days[1] + timedelta(hours=hour), 77))
    return rows


def _generate_reports(rng: random.Random) -> list[tuple]:
    days = [datetime(2024, 3, day) for day in (9, 10, 10, 11, 13)]
    volumes = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -12.5,
        -0.0,
        0.9,
        299.9,
        300.0,
        599.99,
        600.0,
    ]
    rows = []
    for report_id in range(900):
        ts = _random_timestamp(rng, days) + timedelta(hours=rng.choice([-1, 0, 0, 1]))
        received_at = ts.replace(minute=0, second=0, microsecond=0)
        received_at += timedelta(hours=rng.choice([-1, 1, 1, 2, 3, 70, 150]))
        report = (
            report_id,
            _random_location_id(rng) if rng.random() < 0.97 else None,
            ts if rng.random() < 0.97 else None,
            rng.choice(volumes) if rng.random() < 0.4 else rng.uniform(0, 1_500),
            received_at,
        )
        rows += [report] * rng.choice([1, 1, 1, 2, 3])
    rows += [rows[0]] * 600
    rng.shuffle(rows)
    return rows


def _generate_requests(rng: random.Random) -> list[tuple]:
    names = [location[1] for location in LOCATIONS] + [LOCATIONS[0][1]] * 12
    days = [date(2024, 3, 10)] * 4 + [
        date(2024, 3, 9),
        date(2024, 3, 13),
        date(2024, 12, 5),
        None,
    ]
    rows = []
    for request_id in range(400):
        request = (
            request_id,
            datetime(2024, 3, 5) + timedelta(hours=rng.randrange(400)),
            rng.choice(days),
            rng.choice([None, -1, 24, 2**31 - 1, *range(24)]),
            rng.choice([*names, None, "padded", "Allée 東口", "?" * 5_000]),
            rng.choice([*WEATHER_CONDITIONS, "Snow"]),
            rng.choice([True, True, False, None]),
            rng.choice([True, False, None]),
        )
        rows += [request] * rng.choice([1, 1, 2])
    return rows


def _generate_deliveries(requests: list[tuple], rng: random.Random) -> list[tuple]:
    """Generate at-least-once deliveries up to a year late, with a hot key in a third of the rows."""
    delays = [timedelta(hours=hours) for hours in (0, 0, 1, 24, 25, 200, 9_000)]
    sent_requests = requests + requests[::3] + requests[:1] * 350
    return [
        (n, request[1] + rng.choice(delays), *request)
        for n, request in enumerate(sent_requests)
    ]


def _generate_csv_lines() -> list[tuple]:
    files = {
        "good.csv": (1, [HEADER, *CSV_BODY]),
        "_odd name/ü+%20=.csv": (1, [HEADER, *CSV_BODY[:3], ""]),
        "header-only.csv": (1, [HEADER]),
        "swapped.csv": (
            1,
            [HEADER.replace("Latitude,Longitude", "Longitude,Latitude"), *CSV_BODY],
        ),
        "padded-header.csv": (1, [HEADER + " ", CSV_BODY[0]]),
        "no-first-line.csv": (2, [HEADER, CSV_BODY[0]]),
        "": (1, [""]),
    }
    lines = [
        (file_name, line_no, text)
        for file_name, (first_line_no, file_lines) in files.items()
        for line_no, text in enumerate(file_lines, first_line_no)
    ]
    return [(line_id, *line) for line_id, line in enumerate(reversed(lines))]
