"""SQL expressions that parse and validate flat-file string fields as warehouse types.

A field is missing if it is null, empty or only spaces. Numbers and dates may have leading and trailing
spaces; other strings are preserved as is. Spark's casts are more permissive than the file format
(exponents, tabs, non-ASCII digits), so values are matched against a regex before casting.
"""

from __future__ import annotations

from tillbook.functions.rules import first_match, not_allowed, too_long
from tillbook.schema import Field

# Accepted formats for integers, decimals and month/day/year dates.
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_DATE_PATTERN = r"[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": _DECIMAL_PATTERN,
    "date": _DATE_PATTERN,
}


def parse_field(field: Field) -> str:
    """Cast the field to its declared type, yielding null if it is missing, malformed or overflows."""
    if field.type == "string":
        return f"if({_is_present(field)}, {field.name}, null)"
    return f"if({_is_well_formed(field)}, {_try_cast(field)}, null)"


def is_missing(field: Field) -> str:
    return f"({_is_present(field)}) is not true"


def is_outside_domain(field: Field) -> str:
    return f"{not_allowed(field)} and {_is_present(field)}"


def field_type_error(field: Field) -> str:
    """Build an expression for the field's type error: 'too_long', 'unreadable', 'overflow' or null."""
    return f"if({_is_present(field)}, {first_match(_type_error_cases(field))}, null)"


def field_validation_error(field: Field) -> str:
    """Build an expression for the field's error code: 'missing', a type error, 'not_allowed', or null if valid."""
    domain_cases = [(not_allowed(field), "not_allowed")] if field.allowed else []
    missing_error = "'missing'" if field.required else "null"
    return f"if({_is_present(field)}, {first_match(_type_error_cases(field) + domain_cases)}, {missing_error})"


def is_faulty(field: Field) -> str:
    """Build a predicate that is true where `field_validation_error` reports an error, otherwise false or null.

    This runs on every record, so the expression is kept small: the JVM won't JIT-compile a generated method
    larger than 8,000 bytes, and the full `field_validation_error` for twenty fields exceeds that limit.
    """
    if field.type != "string":
        parse_failed = f"{parse_field(field)} is null"
        return (
            parse_failed
            if field.required
            else f"{_is_present(field)} and {parse_failed}"
        )
    is_invalid = is_outside_domain(field) if field.allowed else too_long(field)
    return f"{is_missing(field)} or {is_invalid}" if field.required else is_invalid


def _is_present(field: Field) -> str:
    return f"length(rtrim({field.name})) > 0"


def _type_error_cases(field: Field) -> list[tuple[str, str]]:
    if field.type == "string":
        return [(too_long(field), "too_long")]
    cast_error = "unreadable" if field.type == "date" else "overflow"
    return [
        (f"not {_is_well_formed(field)}", "unreadable"),
        (f"{_try_cast(field)} is null", cast_error),
    ]


def _is_well_formed(field: Field) -> str:
    pattern = _TYPE_PATTERNS[field.type.partition("(")[0]]
    return rf"{field.name} rlike r'\A *+{pattern} *+\z'"


def _try_cast(field: Field) -> str:
    value_expr = field.name
    if field.type == "date":
        month_and_day = (
            f"replace(substring_index(ltrim({value_expr}), '/', 2), '/', '-')"
        )
        value_expr = f"concat(substr(rtrim({value_expr}), -4), '-', {month_and_day})"
    return f"try_cast({value_expr} as {field.type})"
