"""Business constants of the fund back office, each usable as a parameter default."""

BASE_CURRENCY = "CAD"

# Feed tables as landed, with the delivery name of each daily file.
FEED_NAMES = {
    "fact_price": "market_prices",
    "fact_fx": "fx_rates",
    "fact_position_internal": "internal_positions",
    "fact_position_custodian": "custodian_positions",
    "fact_trade": "trades",
    "fact_cash": "cash_ledger",
}
FEED_TABLES = tuple(FEED_NAMES)
MASTER_TABLES = ("dim_pool", "dim_security", "dim_client", "client_allocation")
MASTER_KEYS = {
    "dim_pool": ("pool_id",),
    "dim_security": ("security_id",),
    "dim_client": ("client_id",),
    "client_allocation": ("client_id", "pool_id"),
}

# Required (non-NULL) columns per feed, in check order.
REQUIRED_COLUMNS = {
    "fact_price": ("security_id", "price"),
    "fact_trade": ("trade_id", "security_id", "quantity", "price", "status"),
    "fact_position_internal": ("pool_id", "security_id", "quantity"),
    "fact_position_custodian": ("pool_id", "security_id", "quantity"),
    "fact_fx": ("from_ccy", "to_ccy", "rate"),
    "fact_cash": ("pool_id", "closing_cash"),
}

# A price move larger than this fraction of the reference price is an outlier.
OUTLIER_MOVE = 0.25

# Break sizing and grading.
QTY_TOLERANCE = 0.01
SEVERITY_HIGH = 1_000_000.0
SEVERITY_MEDIUM = 100_000.0

# Cash controls: a ledger row is OK when each difference is strictly below its tolerance.
CASH_IDENTITY_TOL = 0.05
CASH_SETTLEMENT_TOL = 1.0
CASH_CONTINUITY_TOL = 0.05

# Currencies whose last rate is carried over feed gaps, with the rate used when none was ever seen.
CARRIED_CURRENCIES = {"USD": 1.35}
# Currency assumed for a security missing from the master.
UNKNOWN_SECURITY_CURRENCY = "USD"
# Rate used by the same-day valuation for any non-base currency without a rate.
SAME_DAY_FALLBACK_RATE = 1.35

# Management fee accrues per day on a 365-day year; fees are in basis points.
FEE_DAYS_PER_YEAR = 365
BPS = 10_000

# Settlement cycle in business days.
SETTLEMENT_LAG = 2

# Number of recent trades shown for a break.
RECENT_TRADE_DEPTH = 6

# Data-quality checks in report order with their severity.
DQ_CHECKS = (
    ("schema_validation", "HIGH"),
    ("price_completeness", "HIGH"),
    ("price_staleness", "MEDIUM"),
    ("price_outlier", "HIGH"),
    ("price_duplicate", "MEDIUM"),
    ("referential_integrity", "HIGH"),
    ("fx_completeness", "MEDIUM"),
)

# Score bands of the quality scorecard.
SCORE_HEALTHY = 95.0
SCORE_WATCH = 90.0

BREAK_TYPES = ("MISSING_IN_CUSTODIAN", "MISSING_IN_INTERNAL", "QUANTITY_MISMATCH")
SEVERITIES = ("HIGH", "MEDIUM", "LOW")

# Triage code lists.
ROOT_CAUSES = (
    "UNSETTLED_TRADE",
    "CORPORATE_ACTION",
    "PRICING_ERROR",
    "TIMING_DIFFERENCE",
    "DATA_ENTRY_ERROR",
    "FX_MISMATCH",
    "UNKNOWN",
)
OWNER_TEAMS = ("Trade Settlement", "Pricing", "Fund Accounting", "Custody", "Data Management")
PRIORITIES = ("P1", "P2", "P3")

# Alert colours of report rows.
RED_VALUES = ("HIGH", "BREAK", "FAILED")
YELLOW_VALUES = ("MEDIUM", "PENDING")
