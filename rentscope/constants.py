"""Business constants: labels, bin edges, service levels, targets and colour bands.

These values define the published reports; changing one changes results.
"""

from datetime import date

# Natural as-of date of the delivered data (charges run 2022-01 .. 2025-06).
DEFAULT_AS_OF = date(2025, 7, 1)
DEFAULT_FIRST_MONTH = "2022-01"
DEFAULT_LAST_MONTH = "2025-06"

# Status words, matched exactly as stored.
LEASE_ACTIVE = "Active"
TICKET_OPEN = "Open"
PAID, PARTIAL, DELINQUENT = "Paid", "Partial", "Delinquent"

# Unit types in display order (pivot columns of the chart datasets).
UNIT_TYPES = ["Studio", "1BR/1BA", "2BR/1BA", "2BR/2BA", "3BR/2BA"]

# Priorities in display order, and their service-level days; other values have no SLA.
PRIORITIES = ["Emergency", "High", "Medium", "Low"]
SLA_DAYS = {"Emergency": 1, "High": 3, "Medium": 7, "Low": 14}

# Lease expiry buckets by days to expiry: < 0, <= 30, <= 60, <= 90, beyond.
EXPIRED, D0_30, D31_60, D61_90, D90_PLUS = "Expired", "0-30 Days", "31-60 Days", "61-90 Days", "90+ Days"

# Receivables aging by days since the first day of the charge month: < 0, <= 30, <= 60, <= 90, beyond.
AGING_NOT_DUE, AGING_0_30, AGING_31_60, AGING_61_90, AGING_90_PLUS = "Not Due", "0-30", "31-60", "61-90", "90+"

# Lease term by duration in days: < 180, <= 365, beyond.
TERM_SHORT, TERM_STANDARD, TERM_LONG = "Short-Term (<6mo)", "Standard (6-12mo)", "Long-Term (>12mo)"

# Right-closed bins (a, b]: edges and labels.
RISK_TIER_EDGES = [-1, 10, 30, 60, 100]
RISK_TIERS = ["Low Risk", "Medium Risk", "High Risk", "Critical"]
RENT_TIER_EDGES = [0, 1500, 2000, 2500, 9999]
RENT_TIERS = ["Economy", "Mid-Range", "Premium", "Luxury"]
COST_TIER_EDGES = [-1, 0, 250, 1000, 9999]
COST_TIERS = ["No Cost", "Low", "Medium", "High"]
GRADE_EDGES = [0, 60, 70, 80, 90, 100]
GRADES = ["D", "C", "B", "A", "A+"]

# Delinquency risk score: 30 per delinquent charge, 10 per partial charge,
# 0.6 per point of missing reliability, clipped to 0..100.
RISK_DELINQUENT_WEIGHT, RISK_PARTIAL_WEIGHT, RISK_RELIABILITY_WEIGHT = 30, 10, 0.6

# Performance score weights: occupancy, collection, 100 - vacancy.
SCORE_OCCUPANCY_WEIGHT, SCORE_COLLECTION_WEIGHT, SCORE_VACANCY_WEIGHT = 0.40, 0.35, 0.25

# Flags: concession above 5 % loss-to-lease, attention above 8 years, late above 5 days.
CONCESSION_PCT, ATTENTION_AGE_YEARS, LATE_DAYS = 5, 8, 5

# Rent is due without being late up to this day of its month.
GRACE_DAY = 5

# Targets.
OCCUPANCY_TARGET = 93.0
COLLECTION_TARGET = 96.0
LOSS_TO_LEASE_FLAG_PCT = 5.0

# Colour bands.
STATUS_BANDS = {"Paid": "green", "Partial": "amber", "Delinquent": "red"}
BUCKET_BANDS = {"Expired": "red", "0-30 Days": "red", "31-60 Days": "amber", "61-90 Days": "green"}
PRIORITY_BANDS = {"Emergency": "red", "High": "amber"}
GRADE_BANDS = {"A+": "green", "A": "green", "B": "amber", "C": "red"}
