"""Business defaults shared by the jobs.

Every value here is a parameter default: callers may pass their own.
"""

from __future__ import annotations

import datetime as dt

# The franchise's tenant code in the mirrored source system.
TENANT = 57

# Reporting "today": every job takes this instead of reading a clock.
AS_OF = dt.date(2026, 11, 1)

# Default report period (the last complete month before AS_OF).
PERIOD_FROM = dt.date(2026, 10, 1)
PERIOD_TO = dt.date(2026, 10, 31)

# Colombian VAT applied to charge lines without their own percentage, and
# the gross-up factor used by the commission and invoice pages.
DEFAULT_TAX_PCT = 19
TAX_FACTOR = "1.19"

# Sentinels of the source system.
WALK_IN_RESERVATION = 0
DUMMY_CUSTOMER = 0
DUMMY_VEHICLE = 99999999
UNKNOWN_DATE = dt.date(1899, 12, 31)

# Charge codes whose counter sales earn the handover advisor a commission.
COMMISSIONABLE_CODES = ("AD", "BF", "LD", "BS", "UP", "CS", "BC", "PF", "SL")

# Class ranking used to tell upgrades from downgrades: position of the
# first ACRISS letter in this string (1-based, 0 when absent).
CLASS_RANK_LETTERS = "MECISRFPL"

# Invoice reconciliation tolerances, in COP.
INVOICE_TOLERANCE = 500
INVOICE_SEVERE = 5000

# First valid-from date kept by a full exchange-rate ingest.
FX_FULL_SINCE = dt.date(2024, 1, 1)

# Look-back of a first incremental extract without a stored mark.
FIRST_EXTRACT_LOOKBACK_DAYS = 365
