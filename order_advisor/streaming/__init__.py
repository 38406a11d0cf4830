"""Runs over a sequence of days: the backfill replay of the daily job."""
