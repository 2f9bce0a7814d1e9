"""Test that imports respect the package layering and that every query is documented."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from tillbook.queries.catalog import discover_queries

ROOT = Path(__file__).resolve().parents[1]
LAYERS = [
    "runtime",
    "functions",
    "operators",
    "sources",
    "plans",
    "models",
    "jobs",
    "streaming",
    "queries",
    "cli",
]


@pytest.mark.parametrize("layer", LAYERS)
def test_package_does_not_import_from_higher_layers(layer):
    source_code = "".join(
        file.read_text(encoding="utf-8")
        for file in (ROOT / "tillbook" / layer).glob("*.py")
    )
    assert set(re.findall(r"from tillbook\.(\w+)", source_code)) <= {
        "schema",
        *LAYERS[: LAYERS.index(layer) + 1],
    }


def test_every_query_is_documented():
    documented = re.findall(
        r"^\| `(\w+)`",
        (ROOT / "docs" / "queries.md").read_text(encoding="utf-8"),
        re.MULTILINE,
    )
    assert documented == list(discover_queries())
