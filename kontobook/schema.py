"""Names, types and fixed values shared by every job.

The ledger is the one fact table: a row per booked transaction, keyed by the
delivery it came from (``file_id``) and its data-row position (``line_no``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Header names of the five statement columns the reports use, in export order.
BOOKING_DATE = "Booking Date"
PARTNER_NAME = "Partner Name"
AMOUNT = "Amount"
CURRENCY = "Currency"
BOOKING_DETAILS = "Booking details"
STANDARD_HEADERS = [BOOKING_DATE, PARTNER_NAME, AMOUNT, CURRENCY, BOOKING_DETAILS]

# Extra export columns: carried by the landing tables, unused by the reports.
PARTNER_IBAN = "Partner IBAN"
BOOKING_REFERENCE = "Booking reference"

# CSV header -> raw text column of the landing table statement_lines.
HEADER_TO_COLUMN = {
    BOOKING_DATE: "booking_date",
    PARTNER_NAME: "partner_name",
    AMOUNT: "amount",
    CURRENCY: "currency",
    BOOKING_DETAILS: "booking_details",
    PARTNER_IBAN: "partner_iban",
    BOOKING_REFERENCE: "booking_reference",
}

# Whole-field values that the statement CSV reader treats as missing: the
# default missing-value markers of the pandas CSV reader (version 2.x).
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Categories with fixed meaning in the reports.
UNCATEGORIZED = "Uncategorized"
SAVINGS_TRANSFERS = "Savings/Transfers"
ADJUSTMENTS = "Adjustments"
CASH_WITHDRAWAL = "Cash Withdrawal"
TRANSFER_CATEGORIES = [SAVINGS_TRANSFERS, ADJUSTMENTS]

# Transaction types.
INCOME = "income"
EXPENSE = "expense"
TRANSFER = "transfer"

# Only names with this exact, case-sensitive suffix are statement files.
STATEMENT_SUFFIX = ".csv"

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(38, 2)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("partner_name", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("booking_details", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("year_month", T.DateType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

# Raw statement rows, one per CSV data row, every field as text.
RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("booking_date", T.StringType()),
        T.StructField("partner_name", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("booking_details", T.StringType()),
        T.StructField("partner_iban", T.StringType()),
        T.StructField("booking_reference", T.StringType()),
    ]
)

RULE_SCHEMA = T.StructType(
    [
        T.StructField("priority", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("keyword", T.StringType()),
    ]
)

BUDGET_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("monthly_limit", MONEY),
    ]
)
