"""Small edge-case versions of all input tables, each skewed so one key has a third of the rows.

All names, records and source texts are synthetic test data, and many are deliberately corrupted.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from statframe.sources.local import as_struct
from statframe.sources.tables import SCHEMAS

LEAST, GREATEST = -(2**63), 2**63 - 1
UTF8_BOM = "\N{BYTE ORDER MARK}"

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "  padded  ",
    "\\N",
    "\\\\N",
    "NULL",
    '""',
    '"',
    "a;b",
    'say "hi"; ok',
    "\\",
    "\\134",
    "\\n",
    "tab\t",
    "lf\n",
    "\r",
    "cr\r\nlf",
    "\0",
    "#hash",
    f"{UTF8_BOM}mark",
    "'",
    ",x,",
    "e\N{COMBINING ACUTE ACCENT}",
    "👩\N{ZERO WIDTH JOINER}🔬",
    "𝟟⁄𝟠",
    "1∕2",
    "⅐ ⅑⅒ ½⅐",
    "12+(3)",
    "x2",
    "7𝟟",
    "\N{LINE SEPARATOR}",
    "\x85",
    "¹⁄₇ é" * 9000,
]

UPLOAD_LINES = [
    "Ann;F;12;57.5;99",
    "Ann;F;12;57.5;99\r",
    "Ann;F;12;57.5;99\r\r",
    '"A;""n";"F";"12";"";',
    ";;;;",
    '"";"";"";"";""',
    " Bo ;M;-1;-0.5;007",
    "Bo;M;1.;2;3",
    "Bo;M;.5;2;3",
    "Bo;M;1e3;2;3",
    "Bo;M; 1;2;3",
    "Bo;M;1,5;2;3",
    "Bo;M;+1;2;3",
    "Bo;M;٣;2;3",
    "Bo;M;NaN;2;3",
    "Bo;M;1;2;3\n",
    'B"o;M;1;2;3',
    '"Bo"x;M;1;2;3',
    '"Bo;M;1;2;3',
    ' "Bo";M;1;2;3',
    '"B\no";M;1;2;3',
    "Bo;M;1;2",
    "Bo;M;1;2;3;",
    '"""";""";""";1;2;3',
    "name;sex;age;height;weight",
    f"{UTF8_BOM}Bo;M;1;2;3",
    "",
    "\r",
    " ",
    None,
    '"' + 'x"";' * 5000 + '";M;1;2;3',
]

CODE_LINES = [
    "ssh_a = {",
    "ssh_b = { }",
    " ssh_c = {",
    "SSH_d = {",
    "}",
    "  'x': {'y': 1},",
    "plain",
    "",
    None,
    "superscript",
    "subscripts = {\r",
    "fractions after subscript",
    "Superscript",
    "''''",
    "'1': '¹', '2': '²'",
    "'1': 'a;\"b\"',",
    "'': '',",
    "'cut': 'off",
    "x = displayHTML(y)",
    "subscript = { '1': '₁' }",
    "' 1 ': '\\N',",
    "a\nssh_inner",
]


def write_edge_case_tables(folder: Path) -> None:
    rng = random.Random(7)
    cars = [
        (car_id, *_generate_car_row(rng))
        for car_id in [LEAST, GREATEST, *range(-20, 400)]
    ]
    tables = {
        "cars": cars + _generate_degenerate_makes(rng),
        "car_feed": _with_duplicates(
            rng, [_generate_car_test_row(rng, index, cars) for index in range(240)]
        ),
        "pupils": _with_duplicates(rng, _generate_pupils(rng)),
        "score_code": _generate_score_code(),
        "upload_lines": _with_duplicates(rng, _generate_upload_lines(rng)),
        "script_files": _generate_script_files(rng),
        "script_lines": _generate_script_lines(rng),
        "glyphs": _generate_glyphs(),
        "fraction_pairs": _generate_fraction_pairs(),
        "fraction_requests": _generate_fraction_requests(),
        "captions": list(
            enumerate(EDGE_CASE_STRINGS + EDGE_CASE_STRINGS[20:], start=-3)
        ),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(folder, name, rows)


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(as_struct(SCHEMAS[name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / f"{name}.parquet")


def _maybe_corrupt(rng: random.Random, value: float) -> float | None:
    return (
        rng.choice([None, nan, inf, -inf, 0.0]) if rng.random() < 0.03 else float(value)
    )


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, 20) + [rows[30]] * (len(rows) // 2)


def _generate_car_measures(rng: random.Random) -> list[float]:
    wt = rng.uniform(1.5, 5.5)
    am = rng.randrange(2)
    cyl = rng.choice([4, 4, 6, 8])
    hp = int(rng.gauss(40 * wt, 20))
    mpg = 37 - 3.5 * wt - 0.03 * hp + am + rng.gauss(0, 1) + 30 * (rng.random() < 0.02)
    other_measures = [rng.gauss(3.6, 0.4), wt, rng.gauss(18, 2), rng.randrange(2), am]
    disp = 35 * cyl + rng.random()
    gear = 3 + am * (hp % 3)
    return [mpg, cyl, disp, hp, *other_measures, gear, rng.randrange(5)]


def _generate_car_row(rng: random.Random) -> tuple:
    make = rng.choice(
        ["Hot"] * 4 + ["hot", "Hot ", "", None, "Émile", "𝒵ed", "ｚed", "B"]
    )
    model = rng.choice(["one", "two", "", None])
    return (
        make,
        model,
        *(_maybe_corrupt(rng, value) for value in _generate_car_measures(rng)),
    )


def _generate_degenerate_makes(rng: random.Random) -> list[tuple]:
    overrides_by_make = {
        "no_manuals": lambda values: {8: 0.1},
        "one_mpg": lambda values: {0: 21.7},
        "hp_follows_wt": lambda values: {3: 41.3 * values[5] + 2},
        "never_measured": lambda values: {0: None},
    }
    rows = [("rare", "one", *map(float, _generate_car_measures(rng))) for _ in range(4)]
    for make, get_overrides in overrides_by_make.items():
        for _ in range(9):
            values = [float(value) for value in _generate_car_measures(rng)]
            rows.append(
                (
                    make,
                    "one",
                    *(dict(enumerate(values)) | get_overrides(values)).values(),
                )
            )
    return [(car_id, *row) for car_id, row in enumerate(rows, start=1000)]


def _generate_car_test_row(rng: random.Random, index: int, cars: list[tuple]) -> tuple:
    car_id, *existing_values = rng.choice(cars)
    car_id = rng.choice([car_id, car_id, 7, 7, None, 5000 + index % 9])
    start = datetime(2024, 2, 27, 23, 59)
    tested_at = rng.choice(
        [None, *(start + timedelta(minutes=m) for m in (0, 1, 1500, 4000))]
    )
    values = existing_values if rng.random() < 0.3 else _generate_car_row(rng)
    received_at = start + timedelta(hours=rng.randrange(-50, 900), microseconds=index)
    return index * 7 % 241 - 100, car_id, *values, tested_at, received_at


def _generate_pupils(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(300):
        school_id = rng.choice(
            [1, 1, 1, None, GREATEST, 2, 3, *(rng.sample(range(9, 60), 2))]
        )
        sex = rng.choice(["F"] * 5 + ["M"] * 5 + ["M ", "f", "", None])
        height = rng.gauss(60, 5)
        measures = (rng.randrange(9, 18), height, 3.6 * height - 120 + rng.gauss(0, 9))
        name = rng.choice(EDGE_CASE_STRINGS[:-1])
        rows.append(
            (school_id, name, sex, *(_maybe_corrupt(rng, value) for value in measures))
        )
    rows += [
        (4, EDGE_CASE_STRINGS[-1], "U", 11.0, 55.0, None),
        (5, "alone", "one", 11.0, 55.0, 80.0),
    ]
    rows += [(6, "pair", "two", 11.0, height, height + 30) for height in (50.1, 61.7)]
    rows += [
        (7, "one height", "flat", 11.0, 57.3, 70.0 + offset) for offset in range(7)
    ]
    rows += [(8, "one weight", "F", 11.0, 50.0 + offset, 88.1) for offset in range(7)]
    return [(GREATEST - index, *row) for index, row in enumerate(rows)]


def _generate_score_code() -> list[tuple]:
    models = [
        ["+ 1 * WT"],
        ["-- only a comment", None, "   "],
        [
            "  + 30 ",
            "+ -2.5E0 * wt",
            "-- + 9 * qsec",
            "+ 1e-02 * hp",
            "+ -0.04 * hp",
            "+ 1",
            "",
        ],
        ["+ 21.5"],
        ["+ 1 * mpg"],
        ["+ 2 * qsec", "+ -2 * qsec"],
        [
            "+ 1",
            "+ 1 * car_id",
            "+ 1 * make",
            "+  1",
            "+ .5",
            "+ 1.",
            "+ 1,5",
            "+ 1 *",
            "\t+ 1",
        ],
        [
            "+ 1\n",
            "+ 1 * wt\r",
            f"{UTF8_BOM}-- é ½",
            '+ 1 * (make = "Hot")',
            "+ 1; DROP TABLE cars",
        ],
        [None],
    ]
    return [
        (model_id, 3 * index + 1, code)
        for model_id, lines in enumerate(models, start=-3)
        for index, code in enumerate(lines)
    ]


def _generate_upload_lines(rng: random.Random) -> list[tuple]:
    header = "name;sex;age;height;weight"
    files = [
        [f'{UTF8_BOM}"na;me";sex;age;;weight\r', *UPLOAD_LINES],
        [header],
        [header, "1;;2;3.5;4", "-7;;2;3;4"],
        ["too;short", "Ann;F;12;57.5;99"],
        [None, "Ann;F;12;57.5;99"],
        *([header, *rng.sample(UPLOAD_LINES, 4)] for _ in range(10)),
    ]
    rows = [
        (upload_id, line_no, text)
        for upload_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, start=1)
    ]
    return [*rows, (-1, 5, "no;header;1;2;3")]


def _build_glyph_map_source(without: str = "", newline: str = "\n") -> str:
    sections = {
        "superscript": dict(zip("0123456789", "⁰¹²³⁴⁵⁶⁷⁸⁹")),
        "subscript": dict(zip("0123456789", "₀₁₂₃₄₅₆₇₈₉")),
        "fractions": {
            "1/2": "½",
            "1/3": "⅓",
            "2/3": "⅔",
            "1/4": "",
            "2/4": "no",
            "01/5": "no",
        },
    }
    lines = []
    for section_name, entries in sections.items():
        entry_lines = [
            f"  '{key}': '{glyph}',"
            for key, glyph in entries.items()
            if glyph != without
        ]
        lines += [f"var {section_name} = {{", *entry_lines, "}"]
    return newline.join(lines)


def _generate_script_files(rng: random.Random) -> list[tuple]:
    lines = [line for line in CODE_LINES if line is not None]
    bodies = [
        None,
        "",
        "\n",
        "\n\n",
        UTF8_BOM,
        f"{UTF8_BOM}\n",
        f"{UTF8_BOM}{UTF8_BOM}a\r\n\r\nb",
        "a\rb\n\n",
        "dbDISPLAY",
        _build_glyph_map_source(without="none"),
        _build_glyph_map_source(newline="\r\n"),
        _build_glyph_map_source(without="₃"),
        _build_glyph_map_source(without="₇"),
        _build_glyph_map_source(without="⁰"),
        "'1/7': ' x;\"⁄'\n" + _build_glyph_map_source(),
        _build_glyph_map_source() + "\nsuperscript\n'1': 'late'\n'1/2': 'late'",
        *("\n".join(rng.choices(lines, k=num_lines)) for num_lines in (5, 20, 300)),
    ]
    return [
        (script_id, f"src/é {script_id % 3}.js", body)
        for script_id, body in enumerate(bodies, -2)
    ]


def _generate_script_lines(rng: random.Random) -> list[tuple]:
    return [
        (script_id, line_no, rng.choice(CODE_LINES + ["plain"] * filler_weight))
        for script_id, (num_lines, filler_weight) in enumerate(
            [(300, 0), (200, 400), (1, 0), *[(12, 0)] * 20]
        )
        for line_no in rng.sample(range(1, 3 * num_lines), num_lines)
    ] + [(-1, 1, None), (-1, 2, None), (-2, 9, "")]


def _generate_glyphs() -> list[tuple]:
    entries = [
        ("1/2", "½", None),
        ("1/2", "later", "F"),
        ("1/3", None, "F"),
        ("1/3", "⅓", "F"),
        ("2/3 ", "padded", "F"),
        ("-1/2", "minus half", "P"),
        (None, "?", "F"),
        ("", "?", "P"),
        ("7", None, "B"),
        ("2", "^2", "P"),
        (",", "", "P"),
        ("x", None, "P"),
        ("x", "ˣ", "P"),
        ("𝟟", "7", "P"),
        ("+", "🔬", "P"),
        ("(", "\0", "P"),
        ("-", "⁻", "P"),
        ("\\", "/", "P"),
        *((digit, glyph, "P") for digit, glyph in zip("0123456789", "⁰¹²³⁴⁵⁶⁷⁸⁹")),
        *((digit, glyph, "B") for digit, glyph in zip("0123456789", "₀₁₂₃₄₅₆₇₈₉")),
    ]
    return [(entry_id, *entry) for entry_id, entry in enumerate(entries, start=-5)]


def _generate_fraction_pairs() -> list[tuple]:
    fibonacci = [4660046610375530309, 7540113804746346429]
    values = [
        None,
        LEAST,
        LEAST + 1,
        -6,
        -1,
        0,
        1,
        2,
        3,
        4,
        7,
        12,
        *fibonacci,
        GREATEST,
    ]
    pairs = [(n, d) for n in values for d in values] + [(1, 2)] * 110
    return [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]


def _generate_fraction_requests() -> list[tuple]:
    ranges = [
        (2, 12),
        (2, 12),
        (None, 5),
        (3, None),
        (5, 5),
        (6, 2),
        (-3, 1),
        (-40, 4),
        (290, 293),
    ]
    return [(request_id, *bounds) for request_id, bounds in enumerate(ranges)]
