"""Defaults for job parameters. Jobs never read the system clock, so runs are reproducible."""

from datetime import date, datetime

SEED = 42
NOW = datetime(2026, 1, 1)
TODAY = NOW.date()

# Models train on sessions before these dates and predict from these dates onward.
LEARNING_CUTOFF = date(2025, 10, 1)
FORECAST_START = date(2025, 12, 1)

# History before this date is eligible for archiving.
ARCHIVE_CUTOFF = date(2025, 1, 1)
