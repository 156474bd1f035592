"""Dates for the standard runs. Jobs take an explicit run time and never read the system clock."""

from datetime import date, datetime

# The extract timestamp and the start date of its visit history.
NOW = datetime(2018, 1, 15, 20, 0)
TODAY = NOW.date()
HISTORY_START = date(2015, 1, 1)

# The reporting year and the appointment date range of the current outreach campaign.
REPORT_YEAR = 2017
OUTREACH_FIRST_DAY = date(2018, 1, 1)
OUTREACH_LAST_DAY = date(2018, 1, 30)
