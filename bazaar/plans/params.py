"""Default job parameters for the ledger snapshot the bundled jobs run against."""

import datetime as dt

from bazaar.functions.period import Period

# Closing date of the ledger snapshot; the wall clock would leave periods empty.
REPORT_DATE = dt.date(2024, 12, 15)
# The owner's seller tag appended to mailed sale item names.
SELLER_TAG = "Qorvin"
DEFAULT_PERIOD = Period(months=12)
# Recommendation defaults: look-back days, minimum sales per item, list length.
RECENT_DAYS = 30
MIN_SALES = 2
TOP = 20
TOP_K = 10
# Example dimension filters for the filter job.
EXAMPLE_PROFESSIONS = ("Weaponsmith", "Chef")
EXAMPLE_CATEGORIES = ("Rifle", "Pistol", "Chef")
# Month against which the price index compares the others.
INDEX_BASE_MONTH = "2021-12"
