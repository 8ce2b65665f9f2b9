"""Small synthetic test datasets. All text and IDs are made up, and many are intentionally malformed."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyweave.sources.dataset import BASIC_PATTERNS, EXTENDED_PATTERNS, SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# The last two words sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
WORDS = [
    "The",
    "THE",
    "cat,",
    "cat",
    "other",
    "a.b",
    "Été",
    "été",
    "x\x0by",
    "p\xa0q",
    "\\N",
    '"q"',
    "\uff21",
    "𝐚",
]
IDS = [
    "9",
    "10",
    "010",
    " 10",
    "D7",
    "d7",
    "",
    None,
    '"cited"',
    "a\tb",
    "\\N",
    "\uff21",
    "𝐚",
    "7" * 1200,
]
CITATION_LINES = [
    "",
    ",",
    ",,",
    "1",
    "1,",
    "1,,",
    ",2",
    "1,,3",
    "7, 8",
    "3,\\N",
    "\\N,3",
    "4;5",
    "4,5\t6",
    "4,5,6,",
]
COUNTS = [
    "+5",
    "007",
    "-3",
    "0",
    "5.0",
    " 5",
    "5 ",
    "",
    "n/a",
    "\\N",
    "2\tx",
    "٣",
    str(2**63 - 1),
    str(2**63),
]
DISTANCES = [
    "+7",
    "007",
    "7.",
    "7.9",
    "-7.9",
    "-0.5",
    ".5",
    "4e2",
    " 7",
    "",
    "\\N",
    "7\x01x",
    -(2**63),
    2**63,
]
NAMES = [
    "ABCDEFGHIJ012345678901",
    "abcdefghij012345678901",
    "",
    " A",
    "\\N",
    '"A,B"',
    "\uff21",
    "𝐚",
]


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in the dataset as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(","))
            ]
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, ties, boundary values and a hot key on a third of the rows."""
    rng = random.Random(seed)

    def skewed_choice(hot_value, other_values):
        return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)

    def make_timestamp():
        return datetime(2025, 3, 1) + timedelta(
            days=rng.choice([-40, -1, 0, 1, 2, 9]), seconds=rng.choice([-1, 0])
        )

    def make_text():
        return "".join(
            skewed_choice("the", WORDS) + rng.choice("  \t\f")
            for _ in range(rng.randrange(7))
        )

    def make_line_rows(make_line, num_rows, with_mtime=False):
        mtimes = {
            name: make_timestamp()
            for name in ["big file.txt", "B.txt", "b.txt", "10.txt", "9.txt", ""]
        }
        file_names = [
            skewed_choice("big file.txt", list(mtimes)) for _ in range(num_rows)
        ]
        return [
            (name, i, make_line(), *([mtimes[name]] if with_mtime else []))
            for i, name in enumerate(file_names, 1)
        ]

    patent_ids = IDS + [str(number) for number in range(100, 130)]
    non_null_ids = [patent_id for patent_id in patent_ids if patent_id is not None]

    def make_citation_line():
        return rng.choice(
            [
                rng.choice(CITATION_LINES),
                f"{rng.choice(non_null_ids)},{skewed_choice('9', non_null_ids)}",
            ]
        )

    def make_star_line():
        distance = skewed_choice("7", DISTANCES + [str(rng.getrandbits(63))] * 9)
        return rng.choice(
            ["", "A"] + [f"{skewed_choice('A', NAMES)}\x01{distance}"] * 20
        )

    def make_event(event_id):
        event_time = make_timestamp()
        arrival_time = event_time + timedelta(
            hours=168, microseconds=rng.choice([-(10**12), -1, 0, 1])
        )
        return (
            event_id,
            rng.choice(patent_ids),
            skewed_choice("9", patent_ids + ["new"]),
            rng.choice([event_time] * 5 + [None]),
            arrival_time,
        )

    events = [make_event(event_id) for event_id in range(400)]
    basic_patterns = ["^the ", r"\.", "", '[,"]', "ot", "her", "ot", "The", "t$", "𝐚"]
    extended_patterns = (
        basic_patterns + [f"unused{number}+" for number in range(60)] + ["a[tb] ", "É"]
    )
    boundary_values = [None, 0, -1, -(2**63), 2**63 - 1, 2**63 - 2, 2**55, 2**55 - 1]
    return {
        "corpus_lines": make_line_rows(make_text, 300, with_mtime=True)
        + [("wordless.txt", 1, " \t", datetime(2024, 6, 30, 23, 59))],
        "skip_patterns": [
            (BASIC_PATTERNS, i, pattern) for i, pattern in enumerate(basic_patterns, 1)
        ][::-1]
        + [
            (EXTENDED_PATTERNS, i, pattern)
            for i, pattern in enumerate(extended_patterns, 1)
        ],
        "file_topics": [
            ("B.txt", "x", False),
            ("b.txt", "y", False),
            ("9.txt", None, False),
            ("10.txt", "x", True),
        ],
        "documents": [
            (
                doc_id,
                rng.choice(
                    [None, "", f"{make_text()}\r\n{make_text()}\r{make_text()}\n"]
                ),
                rng.choice(["en", "", None]),
            )
            for doc_id in range(60)
        ],
        "patent_citations": [
            (skewed_choice("10", patent_ids), skewed_choice("9", patent_ids))
            for _ in range(500)
        ],
        "citation_lines": make_line_rows(make_citation_line, 400),
        "citation_feed": events + rng.choices(events, k=60) + [events[0]] * 150,
        "patent_fields": [
            (patent_id, rng.choice(["a", "b", "", None]), rng.random() < 0.3)
            for patent_id in non_null_ids[::2]
        ],
        "count_lines": make_line_rows(
            lambda: rng.choice(["", "a"] + [f"a\t{skewed_choice('1', COUNTS)}"] * 9),
            200,
        ),
        "star_lines": make_line_rows(make_star_line, 600, with_mtime=True),
        "star_catalog": [
            (
                skewed_choice("A", NAMES[3:] + [None, "x\ny", "x\ry", "x\x01y"]),
                skewed_choice(7, boundary_values + [rng.getrandbits(63)] * 8),
            )
            for _ in range(400)
        ],
    }
