"""Dates and run times for the 2025 season, which the named queries report on.

Only the ``queries`` modules use these constants. Jobs and transforms take all dates and run times as arguments.
"""

from datetime import UTC, date, datetime

FIRST_DAY = date(2025, 7, 1)
LAST_DAY = date(2025, 8, 29)
TODAY = date(2025, 8, 30)

# Nightly runs: quality checks at 01:30, the KPI load at 02:00, its retry five minutes later.
MID_SEASON_LOAD = datetime(2025, 8, 15, 2, 0, tzinfo=UTC)
EARLIER_QUALITY_RUNS = (
    datetime(2025, 8, 28, 1, 30, tzinfo=UTC),
    datetime(2025, 8, 29, 1, 30, tzinfo=UTC),
)
QUALITY_RUN = datetime(2025, 8, 30, 1, 30, tzinfo=UTC)
LATEST_LOAD = datetime(2025, 8, 30, 2, 0, tzinfo=UTC)
FOLLOW_UP_LOAD = datetime(2025, 8, 30, 2, 5, tzinfo=UTC)

# These watermarks precede the last day of the mid-season load, so incremental loads from them overlap it.
BACKFILL_WATERMARK = date(2025, 8, 7)
OVERLAPPING_WATERMARK = date(2025, 8, 12)

# First run time of the jobs that consume topics incrementally.
FIRST_TOPIC_READ = datetime(2025, 8, 23, tzinfo=UTC)

# Training cutoffs: models train on data before the cutoff and predict from the cutoff onward.
PLOT_MODELS_START = date(2025, 8, 16)
PRICE_FORECAST_START = date(2025, 8, 23)
FAULT_MODEL_START = datetime(2025, 8, 26, tzinfo=UTC)
TEMPERATURE_FORECAST_START = datetime(2025, 8, 28, tzinfo=UTC)
