"""Builders for small test datasets. All rows, including the malformed text, are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tastemill.sources.tables import SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)
LARGEST, SMALLEST = 2**63 - 1, -(2**63)
GUEST_USER_ID = 7
USERS = [*range(1, 41), 0, -3, 327, 864, 886, 2**31 + 5, LARGEST, SMALLEST]
ITEMS = [*range(1, 46), 0, -8, 2**40, LARGEST, SMALLEST]
VALID_RATINGS = [1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
INVALID_RATINGS = [None, float("nan"), float("inf"), 0.0, 0.5, 5.5, -1.0]

EDGE_CASE_RATING_LINES = [
    None,
    "",
    "user\tmovie\tstars",
    "# a comment",
    "5",
    "5\t6",
    "5\t6\t",
    "5\t\t3",
    "\t6\t3",
    " +05 \t006\t 3.50 \t1600000000\r",
    "5\xa0\t6\t3",
    "5 6 3 1600000000",
    "5.0\t6\t3",
    "5\tm6\t3",
    "5\t6\t3.",
    "5\t6\t.5",
    "5\t6\t3e0",
    "5\t6\tNaN",
    "5\t6\t٣",
    "5\t6\t5.01",
    "5\t6\t-2",
    "5\t8\t+2\t-1",
    "5\t9\t2\t16000000000000",
    "5\t10\t2\t9999999999\textra\t" + "long review " * 2000,
    "0\t6\t3",
    "-4\t6\t3",
    "10000000000\t6\t3",
    "10000000001\t6\t3",
    f"{LARGEST}\t{SMALLEST}\t3",
    f"{LARGEST + 1}\t6\t3",
]
EDGE_CASE_SHEET_LINES = [
    None,
    "",
    "id,title,rating",
    "50",
    "51,,4",
    '52,"Left open,3',
    '53,Stray " quote,3',
    '54, "Padded quote",3',
    '55,"Comma, and ""quotes""",4.5',
    '"56"," Quoted all over ","2"',
    "57,Unquoted, comma,3",
    '58,Fine so far,3,"but not here',
    "59,Worded,seen",
    "60,Too good,6",
    '61,"""",1,extra',
    '62,"' + 'very ""long"" ' * 2000 + '",5',
    "2,A later title,1",
    "2,,2",
]


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, ARROW_TYPES[sql_type])
                for column, sql_type in map(str.split, ddl.split(","))
            ]
        )
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all tables with extreme IDs, nulls, ties, duplicate accounts, and hot user and item keys."""
    rng = random.Random(seed)

    def sample_user() -> int | None:
        return GUEST_USER_ID if rng.random() < 0.3 else rng.choice([*USERS, None])

    def sample_item() -> int | None:
        return 1 if rng.random() < 0.3 else rng.choice([*ITEMS, None])

    def sample_requester() -> int | None:
        return (
            sample_user()
            if rng.random() < 0.7
            else rng.choice([100, 113, 200, 201, 202, 203, 300, 9999])
        )

    def make_ratings(n: int, first_day: int, last_day: int) -> list[tuple]:
        rows = [
            (
                sample_user(),
                sample_item(),
                rng.choice(VALID_RATINGS if rng.random() < 0.93 else INVALID_RATINGS),
                (
                    NEW_YEAR + timedelta(days=rng.randint(first_day, last_day))
                    if rng.random() < 0.93
                    else None
                ),
            )
            for _ in range(n)
        ]
        return rows + rng.sample(rows, n // 10)

    def make_lines(n: int, separator: str) -> list[str | None]:
        fields = (
            (*row[:3], int(row[3].timestamp()) if row[3] else "")
            for row in make_ratings(n, -40, -1)
        )
        edge_case_lines = [
            line and line.replace("\t", separator) for line in EDGE_CASE_RATING_LINES
        ]
        return [separator.join(map(str, values)) for values in fields] + edge_case_lines

    duplicate_users = [
        (user, movie, rating, None)
        for user in range(100, 114)
        for movie, rating in ((1, 5), (2, 1), (3, 4), (4, 2), (5, 3))
    ]
    constant_raters = [
        (user, movie, rating, None)
        for user, rating in ((200, 5), (201, 1), (202, 3.3))
        for movie in (1, 2, 9)
    ]
    sparse_users = [
        (203, 1, 4, None),
        (300, 70, 5, None),
        (300, 71, 1, None),
        (301, 70, 1, None),
        (301, 71, 4, None),
    ]
    pre_epoch_ratings = [(3, 4, 2.0, datetime(1969, 12, 31, 23, 59, 59, 5, UTC))]
    arrival_delays = [
        timedelta(0),
        timedelta(days=1),
        timedelta(days=7),
        timedelta(days=7, microseconds=1),
        timedelta(days=-30),
    ]
    new_ratings = [
        (*row, (row[3] or NEW_YEAR) + rng.choice(arrival_delays))
        for row in make_ratings(400, -5, 60) + [(500, 80, 4.0, NEW_YEAR)]
    ]
    sheet_lines = [
        f"{movie},Film {movie},{rng.choice(['', '0', '1', '3.5', '5'])}"
        for movie in range(1, 30)
    ] + EDGE_CASE_SHEET_LINES
    dump_separators = {
        "a.csv": ",",
        "b c%20=.dat": "::",
        "B.tsv": "\t",
        "b.tsv": "|",
        "déjà/vu": ".*",
        "": "",
    }
    dataset_sizes = {"train": 700, "test": 150, "extra": 30}

    def add_ids_and_shuffle(rows: list[tuple]) -> list[tuple]:
        return rng.sample(
            [(3 * idx - 9, *row) for idx, row in enumerate(rows)], len(rows)
        )

    recommend_requests = add_ids_and_shuffle(
        [
            (sample_requester(), rng.choice([None, -1, 0, 1, 3, 10, 2**31 - 1]))
            for _ in range(50)
        ]
    )
    return {
        "ratings": make_ratings(900, -500, -1)
        + duplicate_users
        + constant_raters
        + sparse_users
        + pre_epoch_ratings,
        "test_ratings": make_ratings(250, -500, -1)
        + [
            (sample_requester(), rng.choice([1, 2, 70, 80]), 4.0, None)
            for _ in range(60)
        ],
        "new_ratings": new_ratings,
        "personal_ratings": [
            (rng.choice([2, GUEST_USER_ID, 600, 601, 602, None]), *row[1:3])
            for row in make_ratings(70, 0, 0)
        ]
        + [(603, 1, 3.0), (604, 80, 5.0), (605, 2, 0.0)]
        + [(606, movie, rng.choice(VALID_RATINGS)) for movie in (*ITEMS, 70, 90, 91)],
        "movies": [
            (movie, None if movie % 11 == 3 else f"Film {movie % 20}")
            for movie in (*ITEMS[:-8], *ITEMS[-4:], 70, 90, 91)
        ],
        "score_requests": add_ids_and_shuffle(
            [
                (
                    sample_requester(),
                    sample_item(),
                    NEW_YEAR + timedelta(hours=12 * rng.randint(0, 100)),
                )
                for _ in range(400)
            ]
        ),
        "pair_requests": add_ids_and_shuffle(
            [(sample_requester(), sample_requester()) for _ in range(200)]
            + [(200, 200), (100, 101)]
        ),
        "recommend_requests": recommend_requests + recommend_requests[:5],
        "rating_lines": add_ids_and_shuffle(
            [
                (name, line)
                for name, n in dataset_sizes.items()
                for line in make_lines(n, "\t")
            ]
        ),
        "dump_lines": add_ids_and_shuffle(
            [
                (name, separator, line)
                for name, separator in dump_separators.items()
                for line in make_lines(20, separator)
            ]
        ),
        "personal_lines": add_ids_and_shuffle([(line,) for line in sheet_lines]),
    }


def corrupt_unmatched_buckets(folder: Path, column: str, values: set) -> int:
    """Corrupt the bucket files under ``folder`` whose ``column`` has none of ``values``, and return the file count."""
    files = [
        file
        for file in folder.rglob("bucket=*/*.parquet")
        if column in pq.read_schema(file).names
    ]
    unmatched_files = [
        file
        for file in files
        if values.isdisjoint(pq.ParquetFile(file).read()[column].to_pylist())
    ]
    for file in unmatched_files:
        file.write_text("deliberately spoiled for a test")
    return len(unmatched_files)
