"""SQL expressions that check the row-level constraints declared in the schema."""

from __future__ import annotations

from collections.abc import Iterable

from tillbook.schema import Field


def too_long(field: Field) -> str:
    """Build a predicate for strings longer than the field's limit, ignoring trailing spaces."""
    return f"length(rtrim({field.name})) > {field.limit}"


def not_allowed(field: Field) -> str:
    """Build a predicate for values outside the field's allowed set. Matching is case- and whitespace-sensitive."""
    return f"{field.name} not in ({', '.join(map(repr, field.allowed))})"


def first_match(cases: Iterable[tuple[str, str]]) -> str:
    """Build a CASE expression from (condition, label) pairs that yields the first matching label, or null."""
    when_clauses = " ".join(
        f"when {condition} then '{label}'" for condition, label in cases
    )
    return f"case {when_clauses} end" if when_clauses else "cast(null as string)"


def row_validation_cases(fields: Iterable[Field]) -> list[tuple[str, str]]:
    """Return (condition, error code) pairs for typed rows, checking nulls, then lengths, then allowed values."""
    fields = list(fields)
    return [
        *(
            (f"{field.name} is null", "missing_value")
            for field in fields
            if field.required
        ),
        *((too_long(field), "too_long") for field in fields if field.limit),
        *(
            (not_allowed(field), f"bad_{field.name}")
            for field in fields
            if field.allowed
        ),
    ]


def foreign_key_error_name(field: Field) -> str:
    """Return the error code for a foreign key violation, such as 'unknown_customer'."""
    return f"unknown_{field.name.removesuffix('_id')}"
