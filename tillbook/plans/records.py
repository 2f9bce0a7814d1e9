"""Type casting and validation of flat order records. Each plan is a single scan with no shuffle.

An *extract* has `record_no`, `file_name` and the twenty flat fields as strings. *Records* have the same
columns with typed fields.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillbook.functions import fields
from tillbook.functions.rules import first_match
from tillbook.schema import FLAT_FIELDS

_FIELDS = {field.name: field for field in FLAT_FIELDS.values()}
_IS_INVALID = " or ".join(map(fields.is_faulty, _FIELDS.values()))


def cast_extract(extract: DataFrame) -> DataFrame:
    """Cast the fields of an extract to their warehouse types without validating them."""
    other_cols = [name for name in extract.columns if name not in _FIELDS]
    return extract.selectExpr(
        *other_cols,
        *(f"{fields.parse_field(field)} as {name}" for name, field in _FIELDS.items()),
    )


def checked_records(extract: DataFrame) -> DataFrame:
    """Return typed records with an `is_valid` flag. Materialize before filtering to avoid parsing each field twice."""
    return cast_extract(
        extract.selectExpr("*", f"({_IS_INVALID}) is not true as is_valid")
    )


def invalid_records(extract: DataFrame) -> DataFrame:
    """Return the raw records that fail validation, with their violations in `faults`.

    `faults` lists each invalid field once, sorted by name, with the rule it violates. A record that
    the CSV reader marked as `malformed` has only that violation, with a null column name.
    """
    field_exprs = ", ".join(
        _violation_expr(repr(name), fields.field_validation_error(_FIELDS[name]))
        for name in sorted(_FIELDS)
    )
    violations_expr = f"filter(array({field_exprs}), fault -> fault.rule is not null)"
    if "malformed" in extract.columns:
        violations_expr = f"if(malformed, array({_violation_expr('null', repr('malformed'))}), {violations_expr})"
    return (
        extract.filter(_IS_INVALID)
        .selectExpr("*", f"{violations_expr} as faults")
        .drop("malformed")
    )


def check_not_null(extract: DataFrame) -> DataFrame:
    """Return one row for each required field missing from a flat record."""
    rules = {
        f.name: first_match([(fields.is_missing(f), "missing")])
        for f in _FIELDS.values()
        if f.required
    }
    return _find_field_violations(extract, rules).select(
        "record_no", "column_name", "file_name"
    )


def check_domain(extract: DataFrame) -> DataFrame:
    """Return one row for each value that is not among its field's allowed values."""
    rules = {
        f.name: first_match([(fields.is_outside_domain(f), "not_allowed")])
        for f in _FIELDS.values()
        if f.allowed
    }
    return _find_field_violations(extract, rules).select(
        "record_no", "column_name", "file_name", "value"
    )


def check_types(extract: DataFrame) -> DataFrame:
    """Return one row for each value that is too long, unparseable or out of range for its column type."""
    rules = {name: fields.field_type_error(field) for name, field in _FIELDS.items()}
    return _find_field_violations(extract, rules).select(
        "record_no", "column_name", "rule", "value"
    )


def _violation_expr(column_name: str, rule: str) -> str:
    return f"named_struct('column_name', {column_name}, 'rule', {rule})"


def _find_field_violations(
    extract: DataFrame, rule_exprs: Mapping[str, str]
) -> DataFrame:
    """Return one row per record and field whose expression in `rule_exprs` evaluates to a violated rule's name."""
    evaluated = extract.selectExpr(
        "record_no",
        "file_name",
        f"array({', '.join(rule_exprs)}) as texts",
        f"array({', '.join(rule_exprs.values())}) as rules",
    )
    column_names = ", ".join(map(repr, rule_exprs))
    exploded = evaluated.selectExpr(
        "*", "posexplode(if(array_max(rules) is null, null, rules)) as (position, rule)"
    )
    return exploded.filter("rule is not null").selectExpr(
        "record_no",
        "file_name",
        f"array({column_names})[position] as column_name",
        "rule",
        "texts[position] as value",
    )
