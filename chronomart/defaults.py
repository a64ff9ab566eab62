"""Default business dates and run times for the built-in queries.

No job or query reads the wall clock, so the same inputs always produce the same tables.
"""

from datetime import date, datetime

# Reference timestamp for ages, durations and freshness.
AS_OF = datetime(2026, 4, 2, 14)

FIRST_TRADING_DAY = date(2026, 1, 1)
LAST_CALENDAR_DAY = date(2028, 12, 31)

# Timestamps of successive runs. None means no cutoff: the run reads everything loaded so far.
LOAD_RUNS = (datetime(2026, 3, 18, 7), datetime(2026, 3, 25, 7), None)
PUBLICATION_RUNS = (datetime(2026, 3, 11, 7), *LOAD_RUNS)
BACKFILL_RUN = datetime(2026, 3, 25, 7)
EXTRACT_RUN = datetime(2026, 4, 2, 7)
DELIVERY_RUNS = (datetime(2026, 4, 2, 7), datetime(2026, 4, 3, 7))

# Inclusive range of business dates to backfill.
BACKFILL_DATE_RANGE = (date(2026, 3, 1), date(2026, 3, 15))

# Exclusive training cutoffs for the two predictive models.
FORECAST_START = date(2026, 3, 18)
SCORING_START = datetime(2026, 3, 1)
