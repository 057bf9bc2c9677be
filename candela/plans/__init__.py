"""Warehouse tables, keyed upserts and the batch load run."""
