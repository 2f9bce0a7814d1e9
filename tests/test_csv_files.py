"""Tests for reading Latin-1 CSV files. The data is synthetic, and some of it is deliberately malformed."""

from __future__ import annotations

import csv
import re
from itertools import product
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import (
    collect_rows,
    get_query_plan,
    make_flat_record,
    settings,
    write_csv,
)
from tillbook.schema import FLAT_FIELDS
from tillbook.sources.csv_files import (
    _has_unclosed_quote,
    read_csv_extract,
    read_records,
    parse_records,
)

FIELD_NAMES = [field.name for field in FLAT_FIELDS.values()]
EDGE_CASE_STRINGS = [
    "",
    " x ",
    "Zoë",
    '"',
    '14", black',
    "a\nb",
    "\r\n",
    '"\n"',
    "\n\n",
    ",",
    "back\\",
    '\\"',
    "ÿ\x85",
]


@pytest.mark.usefixtures("any_size")
def test_files_round_trip_regardless_of_split_boundaries(spark, tmp_path):
    rng, expected = Random(5), []
    for file_name, line_ending in {
        "a b+c.csv": "\n",
        "b%20.csv": "\r\n",
        "c.csv": "\r\n",
    }.items():
        rows = [
            {column: rng.choice(EDGE_CASE_STRINGS) for column in FIELD_NAMES}
            for _ in range(25)
        ]
        write_csv(
            tmp_path / file_name,
            rows,
            rng.sample([*FLAT_FIELDS, "Notes"], 21),
            line_ending,
        )
        expected += [(file_name, False, *row.values()) for row in rows]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        extract_df = read_csv_extract(spark, str(tmp_path))
    assert (
        collect_rows(
            extract_df.orderBy("record_no"), "file_name", "malformed", *FIELD_NAMES
        )
        == expected
    )


def test_generated_files_are_split_into_original_records(spark, data_dir, tmp_path):
    records = pq.read_table(data_dir / "sf0.01" / "csv_records.parquet").to_pylist()
    records.sort(key=lambda row: (row["file_name"], row["record_no"]))
    for row in records:
        with open(tmp_path / row["file_name"], "ab") as file:
            file.write(row["raw_bytes"] + b"\r\n")
    actual = collect_rows(
        read_records(spark, str(tmp_path)).orderBy("record_no"),
        "file_name",
        "raw_bytes",
    )
    assert actual == [(row["file_name"], row["raw_bytes"]) for row in records]


def test_materialized_lines_are_scanned_twice_and_never_sorted(
    spark, tmp_path, monkeypatch
):
    write_csv(
        tmp_path / "a.csv", [make_flat_record(record_no) for record_no in range(5000)]
    )
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(self, path):
        plans.append(get_query_plan(self._df))
        original_write(self, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        extract_df = read_csv_extract(spark, str(tmp_path))
        plans.append(get_query_plan(extract_df))
    scans = [
        plan for plan in plans for _ in re.findall(r"ReadSchema: struct<line_id", plan)
    ]
    assert len(scans) == 2 and not any("Sort" in plan for plan in scans)
    assert extract_df.filter("not malformed").count() == 5000


def test_headers_are_detected_after_blank_splits_and_across_line_breaks(
    spark, tmp_path
):
    write_csv(tmp_path / "a.csv", [make_flat_record(1), make_flat_record(1), {}])
    (tmp_path / "a.csv").write_bytes(
        b"\r\n\n" * 300 + (tmp_path / "a.csv").read_bytes()
    )
    write_csv(
        tmp_path / "b.csv",
        [make_flat_record(2, city="\n" * 900)],
        ["Long\nnotes", *FLAT_FIELDS],
    )
    write_csv(tmp_path / "c.csv", [])
    (tmp_path / "d.csv").write_bytes(b"\n\r\n")
    (tmp_path / "e.csv").touch()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        records_df = read_records(spark, str(tmp_path))
    actual = parse_records(records_df).orderBy("record_no").collect()
    assert [(row.record_no, row.malformed, row.row_id, row.city) for row in actual] == [
        (602, False, "1", ""),
        (603, False, "1", ""),
        (604, False, "", ""),
        (607, False, "2", "\n" * 900),
    ]
    assert (
        actual
        == parse_records(records_df.drop("may_be_first")).orderBy("record_no").collect()
    )


def test_wrong_field_count_or_missing_header_column_marks_records_malformed(
    spark, tmp_path
):
    write_csv(tmp_path / "a.csv", [make_flat_record(1)])
    with open(tmp_path / "a.csv", "ab") as file:
        file.write(b"too,few\n")
    write_csv(
        tmp_path / "b.csv",
        [make_flat_record(2)],
        [header.replace("City", "Town") for header in FLAT_FIELDS],
    )
    extract_df = read_csv_extract(spark, str(tmp_path)).orderBy("record_no")
    assert collect_rows(extract_df, "malformed", "row_id", "left(raw_text, 4)") == [
        (False, "1", None),
        (True, None, "too,"),
        (True, None, "2,O2"),
    ]


def test_unclosed_quote_yields_one_malformed_record_without_affecting_next_file(
    spark, tmp_path
):
    for file_name in ("a.csv", "c.csv"):
        write_csv(tmp_path / file_name, [make_flat_record(1)])
    with open(tmp_path / "a.csv", "ab") as file:
        file.write(b"," * 19 + b'"open\n' + (b"," * 19 + b"\n") * 5)
    (tmp_path / "b.csv").write_bytes(b'"open\nheader\n')
    actual = collect_rows(
        read_csv_extract(spark, str(tmp_path)).orderBy("record_no"),
        "file_name",
        "right(raw_text, 5)",
    )
    assert actual == [
        ("a.csv", None),
        ("a.csv", '"open'),
        ("b.csv", '"open'),
        ("c.csv", None),
    ]


def test_large_multiline_quoted_field_is_read_as_one_record(spark, tmp_path):
    quoted_field = b'"' + (b"x" * 100_000 + b"\n") * 700 + b'"'
    (tmp_path / "a.csv").write_bytes(b"h\n" + quoted_field)
    assert sorted(
        collect_rows(read_records(spark, str(tmp_path)), "length(raw_bytes)")
    ) == [1, len(quoted_field)]


def test_records_parse_with_all_some_or_no_fields_quoted(spark, tmp_path):
    rng, expected = Random(6), []
    for file_name, quoting in {
        "all.csv": csv.QUOTE_ALL,
        "few.csv": csv.QUOTE_MINIMAL,
    }.items():
        rows = [
            [rng.choice([text, "", "é"]) for _ in FIELD_NAMES]
            for text in [*EDGE_CASE_STRINGS, '","', '",', ',"'] * 5
        ]
        with open(tmp_path / file_name, "w", encoding="latin-1", newline="") as file:
            csv.writer(file, quoting=quoting).writerows([FLAT_FIELDS, *rows])
        expected += [(False, *row) for row in rows]
    assert (
        collect_rows(
            read_csv_extract(spark, str(tmp_path)).orderBy("record_no"),
            "malformed",
            *FIELD_NAMES,
        )
        == expected
    )


def test_unclosed_quote_detection_matches_csv_reader_for_all_short_lines(spark):
    texts = [
        "".join(chars) for length in range(8) for chars in product('",é', repeat=length)
    ]
    lines_df = spark.createDataFrame([(text,) for text in texts], "text string")
    actual = dict(lines_df.select("text", _has_unclosed_quote(lines_df.text)).collect())
    assert actual == {
        text: len(list(csv.reader([text + "\n", "next\n"]))) == 1 for text in texts
    }
