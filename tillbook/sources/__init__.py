"""Data sources and sinks: table folders, CSV files, the warehouse and scratch storage."""
