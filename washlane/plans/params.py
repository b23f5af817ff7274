"""Reporting parameters shared by the named jobs."""

import datetime as dt

# The reports' reference day: "today" for every look-back window.
AS_OF = dt.date(2025, 6, 11)

# Month whose first-time subscribers the acquisition reports count.
REPORT_MONTH = dt.date(2025, 5, 1)

# Plans whose stored cap is read differently when scoring use (unlimited read as 30).
CAP_OVERRIDES = {4: 30}

# Customers signed up before this day are removed by the cascade-delete job.
CASCADE_DELETE_BEFORE = dt.date(2024, 1, 1)

# Offset added to every customer key by the re-keying job.
REKEY_OFFSET = 1_000_000_000_000_000

# Master data taken out of service: table -> key of the retired row.
RETIRED = {"province": 8, "vehicle_brand": 5, "store": 7, "service_plan": 4, "payment_method": 3}

# Visits that head office first received from this day on are late deliveries to the stored history.
LATE_VISITS_FROM = dt.date(2025, 7, 1)

# First and last month whose churn labels are compared with what happened next.
BACKTEST_MONTHS = (dt.date(2024, 2, 1), dt.date(2025, 4, 1))
