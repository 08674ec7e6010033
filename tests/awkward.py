"""Small input tables covering edge cases. All rows, including corrupted text, are synthetic test data."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wattmill.sources.tables import SCHEMAS

HEADER = "date,Usage_kWh,Lagging_Current_Power_Factor,CO2(tCO2),WeekStatus,Day_of_week,Load_Type"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Meter ID, start timestamp and number of 15-minute intervals. The ranges span year and month boundaries, the epoch,
# and the DST transitions of the test session's time zone (back on 17 February, forward on 4 November).
_READING_RANGES = [
    (1, datetime(2017, 12, 29, 20), 1000),
    (1, datetime(2018, 1, 31, 20), 150),
    (1, datetime(2018, 2, 17, 21), 24),
    (1, datetime(2018, 3, 22), 420),
    (2, datetime(2018, 1, 1), 96),
    (2, datetime(2018, 2, 28, 12), 100),
    (3, datetime(2018, 11, 3, 22), 20),
    (3, datetime(2018, 12, 31, 23), 10),
    (-4, datetime(1969, 12, 31, 22), 20),
    (5, datetime(2018, 1, 1), 1),
]
_VALID_TIMESTAMPS = [
    "1/1/2018 0:0",
    "01/01/2018 00:15",
    "2/1/2018 6:00",
    "4/11/2018 0:15",
    "29/02/2020 23:59",
    "1/1/0001 0:00",
    "10/10/1582 12:00",
    "31/12/9999 23:59",
    "",
    "NA",
]
_INVALID_TIMESTAMPS = [
    "30/02/2018 1:00",
    "1/1/2018 24:00",
    "1/1/18 0:00",
    " 1/1/2018 0:00",
    "1/1/2018 0:00:00",
    "1/1/2018 0:60",
    "\N{ARABIC-INDIC DIGIT ONE}/1/2018 0:00",
]
_VALID_NUMBERS = [
    "480",
    "480.0000005",
    "35",
    " 91.5 ",
    "+1e2",
    ".5",
    "5.",
    "-0",
    "",
    "n/a",
    "-1.#IND",
]
_INVALID_NUMBERS = ["3,5", "Infinity", "1e999", "5d", "0x10", " NA", " ", "\t5", "."]
_LABELS = [
    "Monday",
    " LIGHT_load",
    "\xa0medium_LOAD\N{EM SPACE}",
    "MANUTENÇÃO",
    "o'clock 2nd-x",
    'a,"b"',
    " \t",
    " NA",
    "NULL",
    "",
]
_EXTRA_COLUMNS = [
    ("Tensão (%)", _VALID_NUMBERS),
    ("Pulse.Count", ["1", " -7", "+9223372036854775807"]),
    ("Big", ["1", "9223372036854775808"]),
    ('Note, "free"', _LABELS),
    ("Meter ID", ["77"]),
]
_INVALID_HEADERS = [
    f"{HEADER},",
    f"{HEADER},%,§",
    f"{HEADER},Week Status",
    HEADER[5:],
    HEADER.replace(",", ";"),
]

# The last two values sort in opposite order by code point and by UTF-16 code unit.
_EDGE_CASE_LOAD_TYPES = [
    None,
    "Light_Load ",
    "\N{FULLWIDTH TILDE}",
    "\N{ELECTRIC PLUG}",
]
_ARRIVAL_DELAYS = [timedelta(hours=2)] * 6 + [
    timedelta(hours=24),
    timedelta(hours=24, microseconds=1),
    timedelta(days=20),
]


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    timestamps = [row[3] for row in readings]
    return {
        "energy_readings": readings,
        "csv_exports": _generate_exports(rng),
        "meter_feed": _generate_feed(rng),
        "meters": [
            (meter_id, 1, center_id, area, None, None)
            for meter_id, center_id, area in [
                (1, 12, "Melt"),
                (2, 21, None),
                (3, 999, "melt"),
                (5, 31, ""),
                (8, 1, "Roll"),
            ]
        ],
        "plants": [
            (1, "North", "Coast", 0.5, 400.0),
            (2, "South", None, None, None),
            (7, "Idle", "Coast", 0.0, 0.0),
        ],
        "cost_centers": [
            (center_id, parent_id, "Center")
            for center_id, parent_id in _build_cost_center_parents().items()
        ],
        "shift_targets": _generate_targets(rng),
        "shift_output": _generate_production_reports(rng),
        "fault_log": [
            (
                fault_id,
                rng.choice([1, 1, 2, 3, 9]),
                rng.choice(timestamps),
                "trip",
                None,
            )
            for fault_id in range(60)
        ]
        + [
            (60, 1, None, None, None),
            (61, 3, datetime(2018, 11, 5), "a", ""),
            (62, 3, datetime(2018, 11, 5), "b", ""),
        ],
        "tariff_periods": _generate_tariffs(rng),
        "dashboard_values": _generate_dashboard_values(rng),
    }


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows: list[tuple] = []

    def add_reading(
        meter_id: int,
        ts: datetime | None,
        usage: float | None,
        plant_id: int | None = None,
    ) -> None:
        co2 = rng.choice([None, 0.0, 0.02, 0.31])
        power_factor = rng.choice(
            [None, 92.0, 127.5, 97.25, *[round(rng.uniform(70, 92), 2)] * 8]
        )
        labels = (
            rng.choice(["Weekday", "Weekend", "weekend", "", None]),
            rng.choice([f"{ts:%A}" if ts else "Monday"] * 4 + ["monday", None]),
            rng.choice(
                ["Light_Load", "Medium_Load", "Maximum_Load"] * 3
                + _EDGE_CASE_LOAD_TYPES
            ),
        )
        plant_id = plant_id or rng.choice([1, 1, 1, 2, 3])
        received_at = (ts or datetime(2018, 1, 5)) + rng.choice(_ARRIVAL_DELAYS)
        rows.append(
            (
                len(rows) - 5,
                meter_id,
                plant_id,
                ts,
                usage,
                power_factor,
                co2,
                *labels,
                received_at,
            )
        )

    def sample_usage() -> float | None:
        typical_values = [round(rng.gauss(40, 4), 2)] * 14
        return rng.choice(
            [*typical_values, None, 0.0, -700.25, 35.0, 480.0, 480.5, 600.0, 600.0]
        )

    for meter_id, start, num_intervals in _READING_RANGES:
        for step in range(num_intervals):
            ts = start + timedelta(minutes=15 * step)
            if step % 150 in range(50, 50 + step // 150):
                continue
            add_reading(meter_id, ts, sample_usage())
            if rng.random() < 0.12:
                add_reading(
                    meter_id,
                    ts + timedelta(seconds=rng.choice([0, 0, 0.25, 30, 420])),
                    sample_usage(),
                )
    for step in range(12):
        add_reading(
            6,
            datetime(2018, 1, 31, 23) + timedelta(minutes=15 * step),
            500.0,
            plant_id=4,
        )
        add_reading(rng.choice([1, 2]), None, sample_usage())
    for hour, tied_usage in [(7, 35.0), (15, 38.0), (23, 25.0)]:
        add_reading(10, datetime(2018, 1, 1, hour), tied_usage)
        add_reading(11, datetime(2018, 1, 1, hour), None, plant_id=5)
    for day, offsetting_usage in [(1, 0.1), (2, 0.2), (3, -0.3), (32, 5.0)]:
        add_reading(
            12,
            datetime(2018, 1, 31) + timedelta(days=day),
            offsetting_usage,
            plant_id=6,
        )
    add_reading(13, None, 1.0, plant_id=8)
    add_reading(14, datetime(2018, 1, 1, 6, 0, 30), 9.0)
    rows += rng.choices(rows, k=150)
    rng.shuffle(rows)
    return rows


def _generate_exports(rng: random.Random) -> list[tuple]:
    def quote_field(field: str) -> str:
        return (
            '"' + field.replace('"', '""') + '"'
            if "," in field or '"' in field or rng.random() < 0.2
            else field
        )

    def generate_valid_csv() -> str:
        columns = list(
            zip(
                HEADER.split(","),
                [_VALID_TIMESTAMPS, *[_VALID_NUMBERS] * 3, *[_LABELS] * 3],
            )
        )
        columns += rng.sample(_EXTRA_COLUMNS, rng.randrange(4))
        rng.shuffle(columns)
        lines = [",".join(quote_field(name) for name, _ in columns)]
        for _ in range(rng.randrange(1, 15)):
            line = ",".join(
                [quote_field(rng.choice(values)) for _, values in columns][
                    : rng.choice([3, 99, 99, 99, 99])
                ]
            )
            lines += rng.choice([[line], [line], [line, line], ["", line]])
        newline = rng.choice(["\n", "\r\n"])
        return (
            rng.choice(["", "\N{BOM}", newline, "\N{BOM}" + newline])
            + newline.join(lines)
            + rng.choice(["", newline, newline * 2])
        )

    line = "1/1/2018 0:00,1,2,3,a,b,c"
    texts = [generate_valid_csv() for _ in range(25)]
    texts += [None, "", "\n\r\n", "\N{BOM}", HEADER]
    texts += [f"{HEADER}\n,,,,,,\n", f"{HEADER}\n{line},", f"{HEADER}\n \n{line}"]
    texts += [f"{header}\n{line}" for header in _INVALID_HEADERS]
    texts += [f"{HEADER}\n{line}\n{timestamp},1" for timestamp in _INVALID_TIMESTAMPS]
    texts += [
        f"{HEADER}\n{line}\n1/1/2018 0:00,1,2,{quote_field(number)}"
        for number in _INVALID_NUMBERS
    ]
    files = [(rng.choice([1, 2, 3, 99]), text) for text in texts]
    files += [
        *files[:4],
        files[0],
        files[-1],
        (files[1][0], files[1][1] + "\n"),
        (98, files[2][1]),
    ]
    rng.shuffle(files)
    arrival_times = [
        datetime(2018, 11, day, 0, 30, 0, microsecond)
        for day in (3, 4)
        for microsecond in (0, 500)
    ]
    return [
        (
            file_id,
            meter_id,
            meter_id % 2,
            "same name.csv",
            rng.choice(arrival_times),
            text,
        )
        for file_id, (meter_id, text) in enumerate(files, start=-2)
    ]


def _generate_feed(rng: random.Random) -> list[tuple]:
    def sample_field(valid_values: list[str], invalid_values: list[str]) -> str | None:
        return rng.choice(
            [*invalid_values, f"{valid_values[0]}\n", None]
            if rng.random() < 0.12
            else valid_values
        )

    rows = [
        (
            record_id,
            rng.choice([1, 2, 3, 99]),
            rng.choice([1, 2]),
            datetime(2018, 1, rng.randint(1, 3)),
            sample_field(_VALID_TIMESTAMPS, _INVALID_TIMESTAMPS),
            *[sample_field(_VALID_NUMBERS, _INVALID_NUMBERS) for _ in range(3)],
            *[sample_field(_LABELS, ["light_load " * 500]) for _ in range(3)],
        )
        for record_id in range(300)
    ]
    return rows + rng.choices(rows, k=40)


def _build_cost_center_parents() -> dict[int, int | None]:
    chain = {center_id: center_id - 1 for center_id in range(2, 13)} | {1: None}
    cycle_with_descendants = {20: 21, 21: 22, 22: 20, 30: 22, 31: 30}
    return chain | cycle_with_descendants | {40: 40, 50: 404, 51: 50}


def _generate_targets(rng: random.Random) -> list[tuple]:
    return [
        (
            revision_id,
            rng.choice([1, 2, 9]),
            rng.choice(
                [
                    "Turno A",
                    " TURNO b\N{EM SPACE}",
                    "turno c",
                    "\tTurno C",
                    "Turno D",
                    "",
                    None,
                ]
            ),
            rng.choice(
                [
                    None,
                    date(2017, 12, 31),
                    date(2018, 1, 1),
                    date(2018, 1, 4),
                    date(2018, 3, 1),
                ]
            ),
            rng.choice([None, 0.0, 900.0, 1500.5]),
            datetime(2018, 1, rng.randint(1, 2)),
        )
        for revision_id in rng.sample(range(500), 120)
    ]


def _generate_production_reports(rng: random.Random) -> list[tuple]:
    dates = [
        date(2017, 12, 30) + timedelta(days=offset)
        for offset in [*range(10), 32, 33, 82, 83, 84]
    ]
    return [
        (
            report_id,
            rng.choice([1, 1, 1, 2]),
            rng.choice([*dates, None]),
            rng.choice(["Turno A", "Turno B", "Turno C"] * 3 + ["turno a", None]),
            *[rng.choice([None, 0, 300, 420, 480, 480, 480]) for _ in range(2)],
            *[
                rng.choice([None, 0.0, *[round(rng.uniform(5, 90), 1)] * 8])
                for _ in range(3)
            ],
        )
        for report_id in rng.sample(range(1000), 200)
    ]


def _generate_tariffs(rng: random.Random) -> list[tuple]:
    return [
        (
            period_id,
            rng.choice([1, 1, 1, 2, 3, 9]),
            rng.choice(
                [
                    None,
                    date(1960, 1, 1),
                    *[date(2018, 1, 1)] * 3,
                    date(2018, 1, 4),
                    date(2030, 1, 1),
                ]
            ),
            rng.choice(["Weekday", "Weekend"] * 4 + ["weekday", None]),
            *[rng.choice([None, 0, 0, 6, 7, 17, 18, 21, 23, 24]) for _ in range(2)],
            rng.choice([None, *[True, False] * 5]),
            rng.choice([None, 0.0, -0.1, 0.3, 0.45, 0.9, 1.2, 2.5]),
        )
        for period_id in rng.sample(range(500), 70)
    ] + [(500, 4, date(2018, 1, 1), "Weekday", 5, 5, True, 3.0)]


def _generate_dashboard_values(rng: random.Random) -> list[tuple]:
    measures = [
        "monitored_hours",
        "total_kwh",
        "peak_kwh",
        "performance_index",
        "weekly_trend",
        "financial_deviation",
    ]
    return [
        (
            value_id,
            rng.choice([1, 2, 10, 10, 11, 14, 99]),
            rng.choice(
                [None, *[date(2018, 1, 1)] * 5, date(2018, 1, 7), date(2018, 1, 8)]
            ),
            rng.choice([None, "Turno A", "Turno B", "Turno C"] * 3 + ["turno a ", ""]),
            rng.choice([*measures, *measures, "Total_kWh", "", None]),
            rng.choice([None, 0.0, 0.2, 0.8, 1.0, 35.0, 38.4, 98.0]),
            rng.choice([None, 0, 1, 3]),
        )
        for value_id in range(600)
    ]
