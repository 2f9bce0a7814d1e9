"""Test parsing and validation of string fields in flat records. The malformed values are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest

from tests.helpers import collect_by_key, make_df, collect_rows, make_flat_record
from tillbook.plans.records import checked_records, invalid_records, cast_extract
from tillbook.schema import ORDER_EXTRACT

# For each column, map the raw string to its expected (parsed value, validation error).
PARSE_CASES = {
    "row_id": {
        " +007 ": (7, None),
        "-9223372036854775808": (-(2**63), None),
        "9223372036854775808": (None, "overflow"),
        "7.0": (None, "unreadable"),
        "\t7": (None, "unreadable"),
        "7\n": (None, "unreadable"),
        "٧": (None, "unreadable"),
        "  ": (None, "missing"),
    },
    "sales": {
        " .2 ": (D("0.2"), None),
        "5.": (5, None),
        "-0.00005": (D("-0.0001"), None),
        "999999.99994": (D("999999.9999"), None),
        "999999.99995": (None, "overflow"),
        "1,204.50": (None, "unreadable"),
        "1e2": (None, "unreadable"),
        ".": (None, "unreadable"),
        "": (None, None),
    },
    "order_date": {
        " 02/29/2016 ": (date(2016, 2, 29), None),
        "3/9/2016": (date(2016, 3, 9), None),
        "2/30/2016": (None, "unreadable"),
        "3/9/16": (None, "unreadable"),
        "2016-03-09": (None, "unreadable"),
        None: (None, "missing"),
    },
    "postal_code": {
        "05672": ("05672", None),
        "😀" * 10 + "  ": ("😀" * 10 + "  ", None),
        " 1234567890": (" 1234567890", "too_long"),
        " " * 11: (None, None),
    },
    "segment": {
        "Consumer": ("Consumer", None),
        "Consumer ": ("Consumer ", "not_allowed"),
        "consumer": ("consumer", "not_allowed"),
        " ": (None, None),
    },
}


@pytest.mark.parametrize("column", PARSE_CASES)
def test_fields_parse_only_in_supported_formats(spark, column):
    raw_df = make_df(
        spark,
        ORDER_EXTRACT,
        [
            make_flat_record(i, **{column: text})
            for i, text in enumerate(PARSE_CASES[column])
        ],
    )
    expected = dict(enumerate(PARSE_CASES[column].values()))
    expected_errors = {
        i: (column, error) for i, (_, error) in expected.items() if error
    }

    assert collect_by_key(cast_extract(raw_df), "record_no", column) == {
        i: value for i, (value, _) in expected.items()
    }
    assert (
        collect_by_key(invalid_records(raw_df), "record_no", "inline(faults)")
        == expected_errors
    )
    assert collect_by_key(checked_records(raw_df), "record_no", "is_valid") == {
        i: i not in expected_errors for i in expected
    }


def test_invalid_record_preserves_raw_values_and_lists_all_invalid_fields(spark):
    raw_df = make_df(
        spark,
        ORDER_EXTRACT,
        [make_flat_record(1, sales="a lot", category="Toys", order_id=None)],
    )
    actual = collect_rows(invalid_records(raw_df), "sales", "faults.column_name")
    assert actual == [("a lot", ["category", "order_id", "sales"])]
