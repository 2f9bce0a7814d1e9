"""Batch jobs that modify or publish warehouse tables."""
