"""Default reporting dates for the built-in queries, fixed so that results are reproducible.

The underlying plans and jobs take their dates as arguments.
"""

from datetime import date, datetime

REPORT_START = date(2026, 1, 1)
REPORT_DATE = date(2026, 6, 9)
REPORT_MONTH = date(2026, 6, 1)
PREVIOUS_MONTH = date(2026, 5, 1)
RECENT_START = date(2026, 5, 15)
INSERT_TIME = datetime(2026, 7, 1, 3)
