"""Small edge-case tables. All names, URLs and corrupted text are synthetic test data."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lossledger.schema import (
    RAW_COLUMNS,
    INBOX_LINES,
    LOSS_ITEM,
    NAME_RULES,
    PROOFS,
    SNAPSHOT_ROWS,
    SUMMARY,
    TableSpec,
)

SPECS = {
    "snapshot_rows": SNAPSHOT_ROWS,
    "inbox_lines": INBOX_LINES,
    "name_rules": NAME_RULES,
    "stored_proofs": PROOFS,
    "stored_losses": LOSS_ITEM,
    "stored_summary": SUMMARY,
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
MAX_INT = 2**31 - 1
NOON = datetime(2024, 3, 4, 12, tzinfo=timezone.utc)

RULES = [
    ("conflict", "north", "North_War"),
    ("conflict", "n.rth", "North_War"),
    ("conflict", "south", "South/War: 'ä' 100%+"),
    ("party", "red", "Red"),
    ("party", "blue", "Blue"),
    ("party", "blueish", "Blue"),
    ("party", "(green)", "Green"),
]
LISTS = [
    ("North_War", "Red"),
    ("North_War", "Blue"),
    ("South/War: 'ä' 100%+", "Red"),
    ("", ""),
]
STORED_DATES = [
    *(
        "",
        "2023-10-31",
        "2024-01-02",
        "2024-1-5",
        "2024-02-30",
        "2024-03-01 ",
        "latest",
    ),
    *(f"2024-02-{day}" for day in range(17, 30)),
    *("2024-03-01", "2024-03-04"),
]
CATEGORIES = [
    "Troop Carriers",
    " Troop Carriers ",
    "troop carriers\t",
    "Lorries, Vans",
    "",
    None,
]
TYPES = [
    *(
        "Unidentified tank",
        "unidentified-tank",
        "Unidentified tanks",
        "Unidentified tänk",
    ),
    *(
        'T-72 "Owl"',
        "T72\xa0'Owl'",
        "T-27 Owl",
        "T-72 Ow😀",
        "T-72 Ow\uffee",
        "\u212a9",
        "k9",
    ),
    *("-", "a", "", " ", None),
]
FATE_TEXTS = [
    *(
        "destroyed",
        "captured",
        "damaged and captured",
        "Abandoned\t",
        "desroyed",
        "DAMAGEDx",
    ),
    *("undamaged", "captüred", "sunk", "", " destroyed", "\xa0destroyed"),
]
DESCRIPTIONS = [
    *(
        "(1, destroyed)",
        "(1, 2 and 3, captured)",
        "12 destroyed",
        "(4 'Osprey', sunk)",
        "(7)",
    ),
    *(
        "(8, 9 and 10, ' Gull II ', damaged by 2 mines)",
        "(12345 destroyed)",
        "(3-5, destroyed)",
    ),
    *(
        "(1, 1, crew's cab and gunner's seat)",
        "(+3, -4, 1.5, .5, 1e2, 7., sunk,)",
        "1and2band3",
    ),
    *(
        "\t5\t",
        "( 6)",
        "(2,\xa0destroyed)",
        "(2,\x0b3\x0b,\n4\n,\n lost\n)",
        "é1 x_2 K3 4 y",
    ),
    *(
        "(2147483647, 2147483648, -2147483648, 0000000000002, x)",
        "(99999999999, x)",
        "٣, ３, x",
    ),
    *("(1(2)3 x)", "5, 'a, b' '' c'", "(no digits)", "5 , x", "", "  ", "\t", None),
    *("(1 & 2&3, 2-4, 9-7 and 2024-03-04, T-72-1 sunk)", "(6, -1-2, 7-7., burnt-out)"),
    "(" + ", ".join(map(str, range(300))) + " and 300, " + "long note " * 300 + ")",
]
CATEGORY_SUMMARIES = [
    *(
        "Tanks (30, of which destroyed: 20, damaged:3, captured:\t7)",
        " 1,234, of destroyed: 5 ",
    ),
    *(
        "Destroyed: 4",
        "undamaged: 2, destroyed: x destroyed: 6",
        "99999999999, abandoned: 007",
    ),
    *("destroyed: 99999999999, destroyed: 1", "captured:\xa01", "", None),
]
COUNTS = [
    "3",
    "003",
    " 7.0 ",
    "12+",
    "-1.9",
    "7\t",
    "7\n",
    ".5",
    "1e2",
    "3000000000",
    " ",
    None,
]
LINKS = [
    *(
        "https://pics.example/a",
        "HTTP://WWW.Pics.Example/a/#top",
        "\thttps://pics.example/a//",
    ),
    *(
        "https://pics.example/A",
        "https://www.www.pics.example:80?Q=1",
        "https://",
        "http://www./",
    ),
    *(
        "https://İ.example#x/y",
        'https://pics.example/"a",b\\',
        "line\nbreak",
        "n/a",
        "\t",
        "",
    ),
    *(f"https://clips.example/{number}" for number in range(40)),
]
FILE_NAMES = [
    *(
        "2024-03-01_north-red.csv",
        "2024-03-04_north-red.csv",
        "2024-03-05_north-red.csv",
    ),
    *("2024-02-30_n.rth-blue.csv", "12024-03-061_north-blue_2024-01-01.csv"),
    *(
        "2024-03-05_south-red.csv",
        "2020-01-01_south-(green).csv",
        "2024-03-05_nörth-red.csv",
    ),
    *(
        "2024-03-05_north-n.rth-red.csv",
        "2024-03-05_north-blueish.csv",
        "latest_north-red.csv",
    ),
    *("2024-03-05_north-RED.csv", " 2024-03-07_north-red-red.csv ", ""),
]


def create_arrow_table(spec: TableSpec, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in spec.columns.items()]
    )
    records = [dict(zip(spec.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema)


def create_dataframe(
    spark: SparkSession, schema: TableSpec | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame using a ``TableSpec`` or a DDL string such as ``"a int, b string"``."""
    if isinstance(schema, str):
        schema = TableSpec("rows", dict(column.split() for column in schema.split(",")))
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, spec in SPECS.items():
        pq.write_table(
            create_arrow_table(spec, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_inbox(folder: Path, files: dict[str, list[str]]) -> str:
    """Write CSV files from a mapping of file name to lines."""
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("".join(f"{line}\n" for line in lines), "utf-8")
    return str(folder)


def build_snapshot_lines(*entries: tuple[str, str | None]) -> list[str]:
    """Build snapshot CSV lines for one category and type from (description, link) entries."""
    shared_cells = (
        "1",
        "Guns",
        f"Guns ({len(entries)}, of which destroyed: 1)",
        "XG-12",
        "3",
    )
    return [
        ",".join(RAW_COLUMNS),
        *(format_csv_line([*shared_cells, *entry]) for entry in entries),
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    proofs = [*LINKS[:35], None, None, LINKS[0]]
    unreferenced = [(7, None), (8, "https://pics.example/unused"), (-9, LINKS[1] + "2")]
    return {
        "name_rules": RULES,
        "snapshot_rows": _generate_snapshot_rows(rng),
        "inbox_lines": _generate_inbox_lines(rng),
        "stored_proofs": [(2**33 - 3 * i, proof) for i, proof in enumerate(proofs)]
        + unreferenced,
        "stored_losses": generate_changing_losses(rng, STORED_DATES),
        "stored_summary": _generate_stored_summary(rng),
    }


def _generate_cells(rng: random.Random) -> tuple:
    choice = rng.choice
    link = choice([None, LINKS[0], f" {choice(LINKS)}  ", choice(LINKS)])
    category_cells = (
        choice(COUNTS[:2] + COUNTS),
        choice(CATEGORIES),
        choice(CATEGORY_SUMMARIES),
    )
    return (*category_cells, choice(TYPES), choice(COUNTS), choice(DESCRIPTIONS), link)


def _generate_snapshot_rows(rng: random.Random) -> list[tuple]:
    cells_by_path = {}
    for name in FILE_NAMES:
        cells = [_generate_cells(rng) for _ in range(14)]
        cells_by_path[f"in/{name}"] = [*cells, cells[0], ("9", *cells[1][1:])]
        cells_by_path[f"2019-09-09/blue/{name}"] = rng.choice(
            [
                cells[:3],
                cells_by_path[f"in/{name}"][::-1],
                [*cells, cells[1], ("9", *cells[1][1:])],
            ]
        )
    cells_by_path["in/2024-03-08_north-blue.csv"] = [(None, "", *[None] * 5)]
    cells_by_path["in/2024-03-09_north-blue.csv"] = [("", None, *[None] * 5)]
    cells_by_path["in/wide.csv"] = [
        ("9" * 19, "+1", "1.", "-2147483648", "2147483648", "7", None)
    ]

    rows = []
    for path, cells in cells_by_path.items():
        arrival_time = NOON + timedelta(hours=6 * rng.randrange(12))
        for line_no, line in enumerate(cells, 2):
            jitter = timedelta(microseconds=rng.random() < 0.1)
            rows.append((path, line_no, arrival_time - jitter, *line))
    rng.shuffle(rows)
    return rows


def format_csv_line(cells: Iterable[str | None], quote_all: bool = False) -> str:
    def quote_cell(cell: str) -> str:
        needs_quotes = quote_all or "," in cell or '"' in cell
        return '"' + cell.replace('"', '\\"') + '"' if needs_quotes else cell

    return ",".join(
        quote_cell((cell or "").replace("\n", " ").replace("\\", "/")) for cell in cells
    )


def _generate_inbox_lines(rng: random.Random) -> list[tuple]:
    header = ",".join(RAW_COLUMNS)
    files = {
        "bad/2024-04-01_north-red.csv": ["<html>", '<a href="x">gone, sorry</a>'],
        "bad/2024-04-02_north-red.csv": [header.replace(",", ";"), "1;2"],
        "bad/2024-04-03_north-red.csv": [header + ",TYPE_NAME", "1,2"],
        "bad/2024-04-04_north-red.csv": [
            header.replace("loss_item", " loss_item"),
            "1,2",
        ],
        "bad/2024-04-05_north-red.csv": ["", "  "],
        "bad/2024-04-06_north-red.csv": ["\ufeff", header],
        "in/2024-04-07_north-red.csv": [header],
    }
    for name in FILE_NAMES:
        columns = rng.sample([*RAW_COLUMNS, "", "note, free"], k=9)
        quote_all = rng.random() < 0.3
        file_header = rng.choice(["", "\ufeff"]) + format_csv_line(columns, quote_all)
        lines = [" ", rng.choice([file_header, file_header.upper()])]
        for _ in range(10):
            cells = dict(zip(RAW_COLUMNS, _generate_cells(rng)))
            lines.append(format_csv_line(map(cells.get, columns), quote_all))
        bad_lines = [
            '1,"(4, \\"5\\",',
            'sunk)",x',
            lines[2] + ",,",
            "",
            "\t",
            ",",
            '"',
            lines[3],
        ]
        files[f"in/{name}"] = lines + bad_lines
    return [
        (path, 2 * line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def generate_changing_losses(rng: random.Random, all_dates: list[str]) -> list[tuple]:
    """Generate snapshots where entries are added, updated, deleted or moved, and types renamed."""
    choice = rng.choice
    proof_ids = [None, 2**33, 2**33, 5, *(2**33 - 3 * i for i in range(45))]
    loss_ids = [
        1,
        1,
        2,
        2,
        3,
        4,
        5,
        10,
        0,
        -5,
        65535,
        65536,
        70000,
        MAX_INT,
        -MAX_INT - 1,
    ]

    def generate_entry() -> list:
        category = choice([*CATEGORIES[::2], None])
        return [
            category,
            choice(TYPES),
            choice(loss_ids),
            choice(FATE_TEXTS),
            choice(proof_ids),
        ]

    rows = []
    for conflict, party in LISTS:
        entries = [generate_entry() for _ in range(25)]
        dates = [date for date in all_dates if date != "latest" or not conflict]
        for as_of in sorted(rng.sample(dates, k=len(dates) - 4)):
            entries[rng.randrange(len(entries))] = generate_entry()
            for field in (1, 3, 3, 4):
                choice(entries)[field] = generate_entry()[field]
            type_renames = {choice(TYPES): choice(TYPES) for _ in range(4)}
            for entry in entries:
                entry[1] = type_renames.get(entry[1], entry[1])
            snapshot = choice([entries, entries, entries, entries * 2, entries[:8]])
            rows += [(as_of, conflict, party, *values) for values in snapshot]
            rows.append(
                (
                    as_of,
                    conflict,
                    party,
                    *snapshot[0][:3],
                    *choice([generate_entry(), snapshot[0]])[3:],
                )
            )
    rng.shuffle(rows)
    return rows


def _generate_stored_summary(rng: random.Random) -> list[tuple]:
    rows = []
    for conflict, party in [*LISTS[:3], ("North_War", "Green")]:
        dates = sorted(rng.sample(STORED_DATES, k=len(STORED_DATES) - 2))
        for category in CATEGORIES:
            total = 0
            for as_of in dates:
                total += rng.choice([0, 1, 2, 30]) * (category != "")
                stated_total = (
                    rng.choice([total] * 12 + [None, 1, MAX_INT]) if category else total
                )
                destroyed = rng.choice([total] * 5 + [MAX_INT])
                row = (
                    as_of,
                    conflict,
                    party,
                    category,
                    destroyed,
                    0,
                    total % 2,
                    0,
                    stated_total,
                )
                rows += rng.choice([[row], [row], [row, row], [row, (*row[:-1], None)]])
    return rows
