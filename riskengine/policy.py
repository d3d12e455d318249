"""Compliance policy: the thresholds and reference values used to classify risk."""

JOB_VERSION = "v2.0"

# Payment formats, spelled exactly as they appear in the interbank feed.
WIRE = "Wire"
ACH = "ACH"
PAYMENT_FORMATS = (
    WIRE,
    ACH,
    "Cheque",
    "Credit Card",
    "Cash",
    "Bitcoin",
    "Reinvestment",
)

# The money laundering stage typically associated with each payment format.
TYPOLOGIES = {
    WIRE: "Integration",
    ACH: "Layering",
    "Cheque": "Structuring",
    "Credit Card": "Placement",
    "Reinvestment": "Layering",
}

# Account owner legal forms and mobile-money transfer types. Each value is encoded as its position.
LEGAL_FORMS = ("Corporation", "Partnership", "Sole Proprietorship")
MOBILE_TYPES = ("TRANSFER", "CASH_OUT", "PAYMENT", "DEBIT", "CASH_IN")
OUTGOING_MOBILE_TYPES = ("TRANSFER", "CASH_OUT")

# Amounts above which a transfer is flagged, in the payment currency.
RISKY_AMOUNT_THRESHOLD = 50_000
HIGH_VALUE_WIRE_THRESHOLD = 100_000
EXAMINED_WIRE_THRESHOLD = 200_000
VERY_LARGE_WIRE_THRESHOLD = 1_000_000

# Minimum risk signals to label an examined wire as laundering. A round amount counts as one signal.
MIN_SIGNALS_FOR_LABEL = 2
ROUND_AMOUNT_UNIT = 1000

# A bank pair is a corridor above this transfer count, and high-risk above this laundering rate.
BUSY_CORRIDOR_TRANSFERS = 100
HOT_CORRIDOR_RATE_PCT = 0.5

# Business hours in UTC (start inclusive, end exclusive).
BUSINESS_HOURS = (9, 17)

# Amounts just below the reporting threshold (lower bound inclusive, upper bound exclusive).
STRUCTURING_RANGE = (9_000, 10_000)

# A suspicious activity report is due this many days after it was first recommended.
DAYS_TO_FILE_REPORT = 30

# A market stress day is one on which both of these bank stocks fall.
LEAD_BANK_TICKERS = ("ZBNKA", "ZBNKB")

# Fraction of rows that the anomaly model flags: the default and the range that analysts may configure.
CONTAMINATION = 0.013
CONTAMINATION_RANGE = (0.005, 0.10)

# Seed for all random operations, so that results are reproducible in an audit.
SEED = 42
