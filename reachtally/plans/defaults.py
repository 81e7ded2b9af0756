"""Default dates for jobs called from Python. The CLI has no default date.

Jobs never read the system clock.
"""

from datetime import date, datetime

from reachtally.functions.dates import date_range

DAILY_RUN_DATE = date(2024, 8, 14)
WEEKLY_RUN_DATE = date(2024, 8, 19)
FIRST_RUN_DATE = date(2024, 8, 13)
LATEST_RUN_DATE = date(2024, 8, 21)
RUN_DATES = tuple(date_range(FIRST_RUN_DATE, LATEST_RUN_DATE))

# Cutoff between historical and new loads in incremental jobs.
INCREMENT_START = datetime(2024, 8, 15)
