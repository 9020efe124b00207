"""Standard reporting periods of the operational extract.

The extract is taken at 2026-07-01 00:00 local time and covers two years of
activity.  Scheduled report runs use these periods unless told otherwise:
the last full calendar year, its last quarter and month, a day inside that
month, and the evening after the extract for live floor views.
"""

from __future__ import annotations

import datetime as dt

EXTRACT_AT = dt.datetime(2026, 7, 1, 0, 0)
LAST_CLOSED_DAY = dt.date(2026, 6, 30)

REPORT_YEAR = 2025
REPORT_FIRST_DAY = dt.date(2025, 1, 1)
REPORT_LAST_DAY = dt.date(2025, 12, 31)

YEARS_FIRST, YEARS_LAST = 2024, 2026

MONTH_FIRST_DAY = dt.date(2025, 12, 1)
MONTH_LAST_DAY = dt.date(2025, 12, 31)
REPORT_DAY = dt.date(2025, 12, 20)

# Quarter span on raw timestamps: both ends included, so the end stops at midnight.
SPAN_START = dt.datetime(2025, 10, 1, 0, 0)
SPAN_END = dt.datetime(2025, 12, 31, 0, 0)

# The guest menu shows what is on offer on the first day after the extract.
MENU_DAY = EXTRACT_AT.date()

# Live floor views are evaluated at dinner time on the day after the extract.
FLOOR_AT = dt.datetime(2026, 7, 1, 19, 0)
PROBE_FIRST = dt.datetime(2026, 7, 1, 10, 0)
PROBE_LAST = dt.datetime(2026, 7, 1, 22, 0)
