"""Analytics for revenue, packages, schedules, clients and body measurements."""
