"""Fixed names and dates shared by the analyses.

Everything here is a default; the operators take these as arguments.
"""

from __future__ import annotations

import datetime as dt

# Baseline month of every index: the last month before the 2020 downturn.
ANCHOR = dt.date(2020, 2, 1)

# First year of the jobs-to-residents comparison.
RATIO_BASE_YEAR = 2019

# English month names as the feeds spell them, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# Feed period code of an annual average, which is not a month.
ANNUAL_PERIOD = "M13"

# Catalog industry of an area's all-industry total.
TOTAL_NONFARM = "Total Nonfarm"

# Catalog area (and region) of the national total.
NATION = "United States"

# The derived industry: parent minus child, published under a new name.
DERIVED_PARENT = "Trade, Transportation, and Utilities"
DERIVED_CHILD = "Retail Trade"
DERIVED_NAME = "Wholesale, Transportation, and Utilities"

# Sectors that make up office employment.
OFFICE_SECTORS = ("Information", "Financial Activities", "Professional and Business Services")

# Look-back timeframes: (name, months back from the latest month, fixed target date).
# "N Months" looks back N - 1 months so that the window spans N calendar months.
LOOKBACK_TIMEFRAMES = (
    ("6 Months", 5, None),
    ("12 Months", 11, None),
    ("18 Months", 17, None),
    ("24 Months", 23, None),
    ("36 Months", 35, None),
    ("Since COVID-19", None, ANCHOR),
)

# Windows of the per-area industry export: twelve months back (nearest month)
# and the exact anchor month.
PAST_12_MONTHS = "past_12_months"
SINCE_FEB_2020 = "since_feb_2020"
