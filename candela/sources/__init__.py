"""Readers for stored tables and landed exchange responses."""
