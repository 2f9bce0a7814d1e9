"""Tillbook: a retail sales warehouse on Spark, from raw order files to audited tables and reports."""

from tillbook.schema import Star
from tillbook.sources.tables import read_star, read_table
from tillbook.sources.warehouse import Warehouse

__all__ = ["Star", "Warehouse", "read_star", "read_table"]
