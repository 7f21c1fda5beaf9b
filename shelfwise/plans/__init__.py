"""Composed jobs: daily load, backfill, mart refreshes and the tables they write."""
