"""Fuzzed and empty copies of a data folder, covering the edge cases the sources can contain.

All values here are synthetic, including the corrupted text and malformed JSON.
"""

import json
import random
from collections.abc import Callable
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.sources.datasets import DATASETS, dataset_path
from starloom.sources.schemas import SALE_ID

TEXTS = [
    None,
    "",
    " ",
    " padded\t",
    'say "hi"',
    '"',
    "back\\slash\\",
    "a,b",
    "two\nlines",
    "#1",
]
TEXTS += ["NULL", "Zoë", "ZoÃ«", "カナ", "🎵", "～", "x" * 300]
INTEGERS = [
    None,
    "",
    " ",
    " 7 ",
    "\t10\n",
    "+7",
    "-3",
    "007",
    "0",
    "7.0",
    "1e3",
    "1,000",
    "guest",
]
INTEGERS += ["2147483647", "2147483648", "9223372036854775808", "٧", "7\x01"]
DATES = [
    None,
    "",
    " 2004-02-29 00:00",
    "2003-02-29",
    "2004-2-9",
    "09/02/2004",
    "2010-06-155",
]
DATES += ["1899-12-31 00:00", "2018-12-31T10:00", "2004"]
POSTCODES = [None, "", " ", "\tzz1 1zz ", "ZZ1 1ZZ", "ZZ1\t1ZZ", "ZZ11 11ZZZ"]
CODES = [None, "", "a", " A", "A", "B", "C", "D", "F", "Y"]
# Epoch milliseconds for a year boundary, a DST transition, and both ends of the timestamp range.
TIMES = [None, 0, 1546300799999, 1546300800000, 1552185000123, 4102444799999]

VALUES_BY_COLUMN = {
    "user_id": INTEGERS,
    "price": INTEGERS,
    "eastings": [*INTEGERS, "1", "700000", "700001", "99999", "100000", "999999"],
    "northings": [*INTEGERS, "1", "1300000", "1300001", "9000000"],
    "date_of_transfer": DATES,
    "postcode": POSTCODES,
    "page": [
        None,
        "",
        "nextsong",
        "NextSong ",
        "NextSong",
        "Upgrade",
        "Submit Upgrade",
    ],
    "level": [None, "", "free", "paid", "Paid"],
    "country_code": [None, "", "e1", "L9", "N", "S1"],
    "file_date": [date(2018, 10, 31), date(2018, 11, 1)],
    **dict.fromkeys(
        ["record_status", "ppd_category_type", "property_type", "old_new"], CODES
    ),
}
VALUES_BY_TABLE = {
    "activity_log": {"ts": TIMES, "item_in_session": [None, -2, 0, 1, 2147483647]},
    "event_export": {
        "session_id": [*INTEGERS, " 338", "182"],
        "item_in_session": [*INTEGERS, "+4"],
        "length": [
            None,
            "",
            "?",
            " 12.5 ",
            "1e2",
            ".5",
            "5.",
            "NaN",
            "inf",
            "1e999",
            "1d",
        ],
    },
}
VALUES_BY_TYPE = {
    "string": TEXTS,
    "int": [None, -1, 0],
    "bigint": [None, -1, 0, 2**63 - 1],
    "double": [None, 0.0, 200.5, 200.49999, 201.5, -200.5, 1e-7],
}
PRESERVED_COLUMNS = {"record_no", "line_no", "release_date", SALE_ID}
NON_NULL_COLUMNS = {"region_name", "region_code"}

JSON_VALUES = [
    None,
    "",
    " ",
    " 12 ",
    "+5",
    "1e3",
    1.5,
    -1,
    True,
    "null",
    "NaN",
    "3:41",
    2**31,
]
JSON_VALUES += [
    2**63,
    [],
    [1, "a"],
    {"page": "NextSong"},
    '{"a":1}',
    "[1]",
    'q"\\',
    "é🎵",
]
MALFORMED_LINES = [
    "",
    " \t",
    "[]",
    "null",
    "7",
    '"text"',
    "{",
    "{}",
    "{'ts':1}",
    '[{"ts":1}]',
]
MALFORMED_LINES += [
    '{"ts":1} x',
    '{"ts":1}{"ts":2}',
    '{"ts":1},{"end":"1"}]',
    '{"ts":1}]',
]
MALFORMED_LINES += [
    '{"ts":01}',
    ' {"ts":1} ',
    '{"ts":1,"ts":1}',
    '{"TS":"x","":1,"a.b":2}',
]
MALFORMED_LINES += [
    '{"t\\u0073":5}',
    '{"x":{"a":1,"a":2}}',
    '{"length":1e999,"duration":1e999}',
]
FILE_PATHS = [
    "log_data/2019/a.json",
    "log_data/2019/02/x/a.json",
    "song_data/a.JSON",
    "b.json",
]

MUTATION_RATE = 0.04

Rows = list[dict]


def write_fuzzed_copy(source: str, target: Path, seed: int = 1) -> str:
    """Copy a data folder, injecting edge-case values and duplicates and shuffling the rows."""
    rng = random.Random(seed)

    def fuzz_dataset(name: str, rows: Rows) -> Rows:
        if name in ("log_lines", "song_files"):
            rows = _fuzz_lines(rows, rng)
        elif name != "price_paid_headers":
            rows = [_fuzz_values(name, row, rng) for row in rows]
            rows = _with_duplicates(name, rows, rng)
        rng.shuffle(rows)
        return rows

    return _copy(source, target, fuzz_dataset)


def write_empty_copy(source: str, target: Path) -> str:
    """Copy a data folder, emptying every dataset except the data dictionary."""
    return _copy(
        source, target, lambda name, rows: rows if name == "price_paid_headers" else []
    )


def _copy(source: str, target: Path, transform: Callable[[str, Rows], Rows]) -> str:
    for name in DATASETS:
        table = pq.read_table(dataset_path(source, name))
        transformed = pa.Table.from_pylist(
            transform(name, table.to_pylist()), table.schema
        )
        pq.write_table(transformed, dataset_path(str(target), name))
    return str(target)


def _fuzz_values(name: str, row: dict, rng: random.Random) -> dict:
    row = dict(row)
    for column, data_type in DATASETS[name].items():
        if column in PRESERVED_COLUMNS or rng.random() > MUTATION_RATE:
            continue
        choices = (
            VALUES_BY_TABLE.get(name, {}).get(column)
            or VALUES_BY_COLUMN.get(column)
            or VALUES_BY_TYPE[data_type]
        )
        value = rng.choice(choices)
        is_required = column in NON_NULL_COLUMNS or (
            column == "postcode" and "grid" in name
        )
        row[column] = "" if value is None and is_required else value
    return row


def _with_duplicates(name: str, rows: Rows, rng: random.Random) -> Rows:
    if name == "price_paid":
        rows = list({row[SALE_ID]: row for row in rows}.values())
    duplicates = rng.choices(rows, k=len(rows) // 10) + [rows[len(rows) // 2]] * 12
    if name == "price_paid":
        # IDs that collide with other sales once braces are stripped, empty IDs, and an overlong ID.
        ids = [row[SALE_ID] + "}" for row in rows[:6]] + [
            "",
            "{}",
            "{" + "9" * 37 + "}",
        ]
        return (
            rows
            + duplicates
            + [row | {SALE_ID: id_} for row, id_ in zip(rows, ids, strict=False)]
        )
    duplicates += [
        _fuzz_values(name, row, rng) for row in rng.choices(rows, k=len(rows) // 3)
    ]
    return _renumber(rows + duplicates)


def _fuzz_lines(rows: Rows, rng: random.Random) -> Rows:
    fuzzed_rows = [rng.choice(rows) | {"line": line} for line in MALFORMED_LINES * 2]
    fuzzed_rows += [rng.choice(rows) | {"file_path": path} for path in FILE_PATHS]
    complete_rows = [row for row in rows if row["line"].endswith("}")]
    for row in rng.choices(complete_rows, k=300):
        record = json.loads(row["line"])
        record[rng.choice(list(record))] = rng.choice(JSON_VALUES)
        fuzzed_rows.append(row | {"line": json.dumps(record)})
    return _renumber(rows + fuzzed_rows)


def _renumber(rows: Rows) -> Rows:
    sequence_cols = [name for name in ("record_no", "line_no") if name in rows[0]]
    return [
        row | dict.fromkeys(sequence_cols, 3 * index) for index, row in enumerate(rows)
    ]
