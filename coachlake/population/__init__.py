"""Seeded sampling, backfill and table population."""
