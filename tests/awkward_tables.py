"""Generate a small test dataset in which nearly every row is an edge case.

All names, references and tickets are synthetic, and much of the text is deliberately malformed.
The data is skewed: a third of the rows belong to one passenger.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from legwork.layout import AGENT_EXPORT, AGENT_TICKET, BOOKING, Layout

BLANKS = [None, "", " "]
NAMES = [
    *BLANKS,
    "DOE/ALEX MR",
    "doe/alex",
    "ALEX DOE",
    "DOE, ALEX MRS.",
    "MR",
    "ROE/SAM",
    "ROE/SAM ",
    "TBA/TBA",
    "MU\N{COMBINING DIAERESIS}LLER/KIM",
    "MÜLLER/KIM MS",
    "Straße/Jo",
    "STRASSE/JO",
    "ИВАНОВ/LEV",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    "\N{GRINNING FACE}",
]
REFERENCES = [
    *BLANKS,
    "N/A",
    "aaa111",
    "AAA111 ",
    *(f"AAA{number}" for number in range(100, 130)),
]
TICKETS = [
    *BLANKS,
    "N/A",
    "123",
    "001-0000000001",
    "0010000000001\n",
    *(f"{10**10 + n:013}" for n in range(400)),
]
LABELS = ["OneWay", "Return", "MultiStop"]
ODD_LABELS = [*BLANKS, " return", "N/A"]
FLIGHTS = ["QX1", "QX2", "QX3", "ZT77", "XBG5", "7Q12"]
ODD_FLIGHTS = [
    *BLANKS,
    "\t",
    " qx001",
    "QX01 ",
    "QX 001",
    "QX\t2",
    "QX2\n",
    "\N{NO-BREAK SPACE}QX02",
    "QX000",
    "QX0",
    "qx1000",
    "QX1000 ",
    "QX1000\t",
    "QX 000",
    "7Q000",
    "7Q012",
    "RNK000",
    "VO",
    " vo ",
    "X",
    "VOID",
    "VO\t",
    "QX007A",
    "12345",
    "QX" + "0" * 30 + "9" * 30,
    "QX\N{ARABIC-INDIC DIGIT ONE}",
    "ABCD1",
    "ß1",
]
AIRPORTS = ["AAA", "AAB", "AAZ", "BBB", "CCC", "DDD", "ZZZ"]
ODD_AIRPORTS = [*BLANKS, "???", "aaa", " BBB", "CCC\n", "AAAA"]
ODD_TIMESTAMPS = [
    *BLANKS,
    "soon",
    "2024",
    "2024-03",
    "2024-03-10 02",
    "2024-02-30",
    "2024-03-10 24:00:00",
    "2024-03-10 02:30:60",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "1989-12-31 23:59:59.999999",
    "1990-01-01",
    "2027-12-31 23:59:59",
    "2028-01-01",
    "2100-12-31 23:59:59.999999",
    "2101-01-01",
    "9999-12-31",
    " 2024-03-10",
    "2024-03-10\n",
    "2024-03-10T02:30:00Z",
    "2024-03-10 02:30+03:00",
    "2024-03-10Z",
    "2024-03-10 02:30:00.1234567-05:00",
    "20240310",
    "20241310",
    "03/10/2024",
    "3.3.2024 7:05",
    "25/03/2024",
    "03/10.2024",
    "13/13/2024",
    "03/10/1889",
    "45361.5",
    "2024-03-10T",
    "2024-3/10 2:3:4.5",
]
TIME_FORMATS = ["%Y-%m-%d %H:%M:%S"] * 3 + [
    "%Y/%m/%d %H:%M",
    "%Y-%m-%dT%H:%M:%S.%f",
    "%Y-%m-%d %H:%M:%S.%f",
]
STEP_HOURS = [0, 1, 2, 2, 3, 6, 6, 12, 24, 36, 48, 72, 200, -1, -24, -25]

# Falls in New York's daylight saving gap: clocks skip from 02:00 to 03:00 on this day.
START_TIME = datetime(2024, 3, 10, 2, 30)
ONE_MICROSECOND = timedelta(microseconds=1)

ARCHIVE_LAYOUT = Layout(
    BOOKING.header,
    BOOKING.passenger,
    BOOKING.flights[:5],
    BOOKING.departures[:5],
    BOOKING.airports[:6],
)


def _string_fields(columns) -> list[tuple]:
    return [(name, pa.string()) for name in columns]


TIMESTAMP_TYPE = pa.timestamp("us")
SCHEMAS = {
    "bookings": [("src_row", pa.int64()), *_string_fields(BOOKING.columns)],
    "agent_tickets": [
        ("src_row", pa.int64()),
        *_string_fields([*AGENT_TICKET.columns, "source_file"]),
    ],
    "booking_archive": [
        (name, TIMESTAMP_TYPE if name in ARCHIVE_LAYOUT.departures else pa.string())
        for name in ARCHIVE_LAYOUT.columns
    ],
    "booking_feed": [
        ("src_row", pa.int64()),
        ("sent_at", TIMESTAMP_TYPE),
        *_string_fields(BOOKING.columns),
    ],
    "drop_files": _string_fields(["file_name", "header_line"]),
    "drop_lines": [
        ("line_id", pa.int64()),
        *_string_fields(["file_name", "line_text"]),
    ],
    "events": [
        ("event_id", pa.int64()),
        ("ts", TIMESTAMP_TYPE),
        ("user_id", pa.int64()),
    ],
}


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir``; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    """Write a dataset that is empty except for one header-only export."""
    return write_tables(
        data_dir,
        drop_files=[{"file_name": "new.csv", "header_line": "Pax Name,PNR CRS"}],
    )


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    bookings = _with_row_ids(rng, _generate_wide_rows(rng, BOOKING, 400))
    feed = _with_row_ids(rng, _generate_wide_rows(rng, BOOKING, 120) + bookings[:30])
    feed = [
        row | {"sent_at": START_TIME + timedelta(minutes=rng.randrange(-5, 5) * 25)}
        for row in feed
    ]
    feed += rng.choices(feed, k=40)
    rng.shuffle(feed)
    tickets = _with_row_ids(rng, _generate_wide_rows(rng, AGENT_TICKET, 250))
    tickets = [
        row | {"source_file": rng.choice(["a.xlsx", "A.xlsx", ""])} for row in tickets
    ]
    files, lines = _generate_exports(rng)
    event_times = [
        START_TIME + timedelta(hours=18 * step) + micros * ONE_MICROSECOND
        for step in range(40)
        for micros in (0, 1)
    ]
    events = [
        {
            "event_id": rng.randrange(150),
            "user_id": rng.choice([None, 1, 1, 1, *range(2, 12)]),
            "ts": _sample_value(rng, event_times, [None]),
        }
        for _ in range(300)
    ]
    return write_tables(
        data_dir,
        bookings=bookings,
        booking_feed=feed,
        agent_tickets=[*tickets, {"src_row": 0, "source_file": "no legs.xlsx"}],
        booking_archive=_generate_wide_rows(rng, ARCHIVE_LAYOUT, 200, typed=True),
        drop_files=files,
        drop_lines=lines,
        events=events + events[:20],
    )


def _sample_value(rng: random.Random, typical_values: list, edge_cases: list):
    return rng.choice(edge_cases if rng.random() < 0.2 else typical_values)


def _generate_wide_rows(
    rng: random.Random, layout: Layout, num_rows: int, typed: bool = False
) -> list[dict]:
    rows = [_generate_wide_row(rng, layout, typed) for _ in range(num_rows)]
    return [
        *rows,
        *rng.sample(rows, num_rows // 10),
        *_build_long_trip_rows(layout, typed),
        {},
        {},
    ]


def _generate_wide_row(rng: random.Random, layout: Layout, typed: bool) -> dict:
    row = {name: _sample_value(rng, LABELS, ODD_LABELS) for name in layout.header}
    row["eticket_no" if "eticket_no" in row else "ticket_number"] = _sample_value(
        rng, TICKETS, TICKETS[:9]
    )
    passenger = (
        ("GRP001", "TBA/TBA")
        if rng.random() < 1 / 3
        else (rng.choice(REFERENCES), rng.choice(NAMES))
    )
    row.update(zip(layout.passenger, passenger))

    timestamp = START_TIME + timedelta(hours=6 * rng.randrange(-20, 20))
    for flight, departure in list(zip(layout.flights, layout.departures))[
        : rng.randint(0, layout.slots)
    ]:
        row[flight] = _sample_value(rng, FLIGHTS, ODD_FLIGHTS)
        if typed:
            row[departure] = _sample_value(
                rng,
                [timestamp],
                [None, datetime(1, 1, 1), datetime(2101, 1, 1, 0, 0, 0, 500)],
            )
        else:
            row[departure] = _sample_value(
                rng, [timestamp.strftime(rng.choice(TIME_FORMATS))], ODD_TIMESTAMPS
            )
        timestamp += (
            timedelta(hours=rng.choice(STEP_HOURS))
            + _sample_value(rng, [0], [1, -1]) * ONE_MICROSECOND
        )
    row.update(
        {name: _sample_value(rng, AIRPORTS, ODD_AIRPORTS) for name in layout.airports}
    )
    return row


def _build_long_trip_rows(layout: Layout, typed: bool) -> list[dict]:
    """Build three full rows for one passenger whose legs, interleaved by slot, form a single trip."""
    rows = [
        dict(zip(layout.passenger, ("LONG01", "FAR/TRAVELLER")), src_row=row_id)
        for row_id in (1, 2, 3)
    ]
    for leg_index in range(3 * layout.slots):
        slot = leg_index // 3
        timestamp = START_TIME + timedelta(hours=5 * leg_index)
        rows[leg_index % 3][layout.flights[slot]] = f"QX{leg_index + 1}"
        rows[leg_index % 3][layout.departures[slot]] = (
            timestamp if typed else str(timestamp)
        )
    return rows


def _with_row_ids(rng: random.Random, rows: list[dict]) -> list[dict]:
    return [{"src_row": rng.randrange(-(2**63), 2**63)} | row for row in rows]


def _generate_exports(rng: random.Random) -> tuple[list[dict], list[dict]]:
    column_map = dict(zip(AGENT_EXPORT.columns, AGENT_TICKET.columns))
    extra_columns = {
        "Fare": ["1.50", "-3", "0", ""],
        "Bags": ["0", "12", "-1", "9" * 18],
        "Branch": ["7", "007"],
        "Refunded": ["true", "FALSE", ""],
        "Issue Date": ["2024-03-10", "0001/1/1"],
        "Issued.At": ["2024-03-10", "2024-03-10T02:30"],
        "Serial": ["1", "9" * 19],
        "pax name": ['say "hi", twice; or|not', " "],
        "Unused": [""],
    }
    shuffled_columns = rng.sample(
        [*column_map, *extra_columns], len(column_map) + len(extra_columns)
    )
    layouts = {
        "main.csv": (",", list(column_map)),
        "1st desk (a+b) 50%.csv": (";", shuffled_columns),
        "tabs [v2]*.csv": ("\t", shuffled_columns[:20]),
        "_bars.csv": ("|", [*column_map, "Pax Name", "", "source_file"]),
        "Twin-Desk.csv": (",", ["Pax Name", "Fare"]),
        "twin desk.csv": (",", ["Pax Name", "Bags"]),
        "twin_desk.csv": (";", list(column_map)),
        "büro.csv": (",", ["Pax Name"]),
        "upper.CSV": (",", list(column_map)),
    }
    files = [{"file_name": "empty.csv"}, {"file_name": "blank.csv", "header_line": ""}]
    files.append({"file_name": "header only.csv", "header_line": '"a,b";c;"d ""e"""'})
    lines = [
        ("blank.csv", "a,b"),
        ("unlisted.csv", "a,b"),
        ("main.csv", ""),
        ("büro.csv", " "),
    ]
    lines += [
        ("tabs [v2]*.csv", "\t" * 19),
        ("Twin-Desk.csv", "Pax Name,Fare"),
        ("Twin-Desk.csv", "short"),
    ]
    for name, (delimiter, header) in layouts.items():
        files.append({"file_name": name, "header_line": delimiter.join(header)})
        for row in _generate_wide_rows(rng, AGENT_TICKET, 30):
            record = {
                field: (row.get(column) or "").replace("\n", "")
                for field, column in column_map.items()
            }
            record |= {
                field: rng.choice(values) for field, values in extra_columns.items()
            }
            lines.append(
                (
                    name,
                    _format_csv_line(
                        [record.get(field, "x") for field in header], delimiter
                    ),
                )
            )
    line_ids = rng.sample(range(-(10**12), 10**12), len(lines))
    return files, [
        {"line_id": n, "file_name": name, "line_text": text}
        for n, (name, text) in zip(line_ids, lines)
    ]


def _format_csv_line(fields: list[str], delimiter: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter, lineterminator="").writerow(fields)
    return buffer.getvalue()
