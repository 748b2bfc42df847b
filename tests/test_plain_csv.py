"""Plain CSV files preserve arbitrary strings when exchanged with other tools."""

from __future__ import annotations

from itertools import product

import pytest

from statframe.sources.csv import read_csv, read_records, write_csv
from statframe.sources.local import from_local
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.comparing import assert_rows_equal

SCHEMA = "n bigint, note string"
# Synthetic test data: all short strings built from characters that CSV parsers treat specially.
SHORT_STRINGS = [
    "".join(chars)
    for size in range(1, 5)
    for chars in product('";\r\n\\ \0a', repeat=size)
]
ROWS = list(enumerate(EDGE_CASE_STRINGS + SHORT_STRINGS))


def in_quotes(value: object) -> str:
    return "" if value is None else '"' + str(value).replace('"', '""') + '"'


def test_csv_round_trip_preserves_values(spark, tmp_path):
    write_csv(from_local(spark, ROWS, SCHEMA).repartition(3), f"{tmp_path}/out")
    assert_rows_equal(
        read_records(spark, f"{tmp_path}/out", SCHEMA).select("n", "note"), ROWS
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_read_csv_preserves_quoted_newlines_and_empty_strings(
    spark, tmp_path, line_end
):
    records = ["n;note", *(";".join(map(in_quotes, row)) for row in ROWS), ""]
    (tmp_path / "in.csv").write_bytes(line_end.join(records).encode())
    options = {"multi_line": True, "line_end": line_end, "empty_text": True}
    assert_rows_equal(read_csv(spark, f"{tmp_path}/in.csv", SCHEMA, **options), ROWS)


def test_records_can_span_file_splits(spark, tmp_path, any_limits):
    notes = ["one", 'a "long"\r\nnote\n' * 40, None, "\n", "n;note", "", "last\r"]
    records = [f"{n};{in_quotes(note)}" for n, note in enumerate(notes)]
    (tmp_path / "in.csv").write_bytes("\r\n".join(['"n";note', *records]).encode())
    df = read_records(spark, f"{tmp_path}/in.csv", SCHEMA).drop("path")
    assert_rows_equal(
        df, zip([2, 3, 84, 85, 87, 88, 89], records, range(7), notes, strict=True)
    )


@pytest.mark.parametrize(
    "content",
    ["n;other\n1;a\n", "n;note\n1;a;b\n", 'n;note\n1;"open\n2;b\n', 'n;note\n1;a"b"\n'],
)
def test_malformed_record_error_reports_file_and_line(spark, tmp_path, content):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(Exception, match=r"in.csv, line [12]"):
        read_records(spark, f"{tmp_path}/in.csv", SCHEMA).count()
