"""From raw statement rows to the typed, categorised ledger.

The deliveries that count are worked out first: current ones, of accounts
without a malformed booking date. Statement rows are dealt out by delivery,
joined to these, typed and categorised, and rid of landing copies, all on one
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontobook.functions.text import is_missing, null_tokens, strip_unicode
from kontobook.functions.values import (
    DATE_MALFORMED,
    DATE_MISSING,
    DATE_OK,
    amount_parsed,
    date_status,
    date_value,
    month_of,
    parse_amount,
)
from kontobook.operators.categorize import Rule, categorize, transaction_type
from kontobook.operators.deliveries import current_deliveries, distinct_lines
from kontobook.schema import MONEY


def parse_amounts(lines: DataFrame) -> DataFrame:
    """Each row's raw amount text, its decimal value (0 when unreadable) and whether it was read."""
    return distinct_lines(lines).select(
        "file_id",
        "line_no",
        F.col("amount").alias("amount_text"),
        parse_amount(F.col("amount")).alias("amount"),
        amount_parsed(F.col("amount")).alias("parsed"),
    )


def parse_dates(lines: DataFrame) -> DataFrame:
    """Each row's raw booking date, the date and month it names, and ok/missing/malformed."""
    status = date_status(F.col("booking_date"))
    ok = status == "ok"
    day = F.when(ok, date_value(F.col("booking_date")))
    return distinct_lines(lines).select(
        "file_id",
        "line_no",
        F.col("booking_date").alias("date_text"),
        day.alias("date"),
        month_of(day).alias("year_month"),
        status.alias("status"),
    )


_RAW = ["booking_date", "partner_name", "amount", "currency", "booking_details"]


def typed_rows(
    lines: DataFrame, rules: DataFrame | list[Rule], keep: tuple[str, ...] = ()
) -> DataFrame:
    """Every row of ``lines`` with parsed and categorised values, in the task that reads it.

    ``lines`` may carry further columns, named in ``keep``. Dates and amounts are
    read once, in a step before those that use them several times.
    """
    day, amount = F.col("_day"), F.col("_amount")
    read = lines.select(
        "*", date_value(F.col("booking_date")).alias("_day"), parse_amount(F.col("amount")).alias("_amount")
    )
    status = F.when(day.isNotNull(), DATE_OK).when(is_missing(F.col("booking_date")), DATE_MISSING)
    return categorize(read, rules).select(
        "file_id",
        "line_no",
        *_RAW,
        *[c for c in keep if c not in ("match_text", "rule_priority")],
        status.otherwise(DATE_MALFORMED).alias("date_status"),
        day.alias("date"),
        month_of(day).alias("year_month"),
        amount.alias("amount_value"),
        "match_text",
        "rule_priority",
        "category",
        "subcategory",
        transaction_type(F.col("category"), amount).alias("type"),
    )


def typed_lines(
    lines: DataFrame, rules: DataFrame | list[Rule], keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per distinct (file_id, line_no): raw text plus parsed and categorised values.

    ``lines`` may carry further columns, named in ``keep``. Landing copies are
    removed after typing, with the derived values as outputs of that aggregate:
    report filters on category or type then stop above it instead of reaching
    the scan with a second copy of the rule matcher.
    """
    typed = typed_rows(lines, rules, keep)
    values = [c for c in typed.columns if c not in ("file_id", "line_no")]
    return typed.groupBy("file_id", "line_no").agg(*[F.first(c).alias(c) for c in values])


def current_rows(
    lines: DataFrame,
    files: DataFrame,
    rules: DataFrame | list[Rule] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Distinct typed rows of the deliveries the folders currently hold, with their account.

    Statement rows are dealt out by delivery, once: the join that drops replaced
    and ignored deliveries, typing, and the removal of landing copies all use
    that partitioning. Without ``rules`` every row is left uncategorised (for
    checks that need only dates and amounts).
    """
    current = current_deliveries(files).select("file_id", "account_id")
    return rows_of(lines, current, rules, keep)


def rows_of(
    lines: DataFrame, deliveries: DataFrame, rules: DataFrame | list[Rule] | None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Distinct typed rows of the given deliveries (file_id, account_id)."""
    columns = dict.fromkeys(["file_id", "line_no", *_RAW, *(c for c in keep if c in lines.columns)])
    live = lines.select(*columns).repartition("file_id").join(deliveries, "file_id")
    return typed_lines(live, rules if rules is not None else [], ("account_id", *keep))


def malformed_lines(lines: DataFrame) -> DataFrame:
    return lines.where(date_status(F.col("booking_date")) == DATE_MALFORMED)


def rejected_accounts(rows: DataFrame) -> DataFrame:
    """Accounts whose current rows hold a malformed booking date.

    ``rows`` are current_rows. Missing dates do not reject an account.
    """
    bad = rows.where(F.col("date_status") == DATE_MALFORMED)
    return bad.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("malformed_rows"),
        F.count_distinct("file_id").alias("bad_files"),
        F.min("booking_date").alias("first_bad_text"),
    )


def with_month(df: DataFrame) -> DataFrame:
    """Add year_month, the first day of the row's calendar month (null for a null date)."""
    return df.withColumn("year_month", month_of(F.col("date")))


def classify_type(df: DataFrame) -> DataFrame:
    """Add type from category and amount: transfer, income (amount >= 0) or expense."""
    return df.withColumn("type", transaction_type(F.col("category"), F.col("amount")))


def rejected_account_ids(lines: DataFrame, files: DataFrame) -> DataFrame:
    """account_id of every account with a malformed booking date in a current delivery.

    Copies do not change whether an account has such a date, so no copy
    removal is needed: malformed rows are filtered right at the scan (three
    narrow columns), and only those few rows are joined and made distinct.
    """
    bad = lines.select("file_id", "booking_date").where(
        date_status(F.col("booking_date")) == DATE_MALFORMED
    )
    current = current_deliveries(files).select("file_id", "account_id")
    return bad.join(current, "file_id").select("account_id").distinct()


def ledger_columns(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ledger's columns from current rows; ``keep`` adds extra carried columns."""
    return rows.select(
        "account_id",
        "file_id",
        "line_no",
        "date",
        null_tokens(F.col("partner_name")).alias("partner_name"),
        F.col("amount_value").alias("amount"),
        null_tokens(F.col("currency")).alias("currency"),
        null_tokens(F.col("booking_details")).alias("booking_details"),
        "category",
        "subcategory",
        "type",
        "year_month",
        *keep,
    )


def build_ledger_parts(
    lines: DataFrame,
    files: DataFrame,
    rules: DataFrame | list[Rule],
    keep: tuple[str, ...] = (),
) -> tuple[DataFrame, DataFrame]:
    """(ledger, rejected accounts) from the landing tables.

    ``keep`` names extra columns to carry along: match_text, rule_priority or
    raw statement columns such as partner_iban.
    """
    rejected = rejected_accounts(current_rows(malformed_lines(lines), files))
    return ledger_columns(accepted_rows(lines, lines, files, rules, keep), keep), rejected


def accepted_rows(
    chosen: DataFrame,
    lines: DataFrame,
    files: DataFrame,
    rules: DataFrame | list[Rule] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The ledger's rows among ``chosen``, with raw texts; ``lines`` are all rows, which tell what accounts count."""
    live = current_deliveries(files).select("file_id", "account_id")
    accepted = live.join(rejected_account_ids(lines, files), "account_id", "left_anti")
    return rows_of(chosen, accepted, rules, keep)


# A sign, digits with or without '.' as thousands mark, a comma, one or two digits.
_DECIMAL_COMMA = r"^[+-]?(?=([.]?[0-9]){0,16},)([0-9]*|[0-9]{1,3}([.][0-9]{3})+),[0-9]{1,2}\z"


def decimal_comma_lines(lines: DataFrame) -> DataFrame:
    return lines.where(strip_unicode(F.col("amount")).rlike(_DECIMAL_COMMA))


def misread_amounts(rows: DataFrame) -> DataFrame:
    """Rows with a decimal comma whose amount, read with a thousands comma, isn't the one meant.

    ``rows`` are accepted_rows of decimal_comma_lines.
    """
    digits = F.replace(strip_unicode(F.col("amount")), F.lit("."), F.lit(""))
    meant = F.replace(digits, F.lit(","), F.lit(".")).cast(MONEY)
    return rows.select(
        "account_id",
        "file_id",
        "line_no",
        "date",
        null_tokens(F.col("partner_name")).alias("partner_name"),
        F.col("amount").alias("amount_text"),
        F.col("amount_value").alias("amount"),
        meant.alias("meant_amount"),
    ).where(F.col("amount") != F.col("meant_amount"))


def overlap_free(ledger: DataFrame) -> DataFrame:
    """Each distinct booking with ``copies``, the most rows that one delivery holds of it.

    A booking that two exports hold once took place once; two equal bookings in
    one export took place twice.
    """
    booking = ["account_id", "date", "partner_name", "amount", "currency", "booking_details"]
    booking += ["category", "subcategory", "type", "year_month"]
    by_delivery = ledger.groupBy(*booking, "file_id").agg(F.count(F.lit(1)).alias("n"))
    return by_delivery.groupBy(*booking).agg(F.max("n").alias("copies"))


def build_ledger(lines: DataFrame, files: DataFrame, rules: DataFrame | list[Rule]) -> DataFrame:
    """The ledger: one row per current statement row of every account without malformed dates."""
    return build_ledger_parts(lines, files, rules)[0]


def categorize_lines(lines: DataFrame, rules: DataFrame | list[Rule]) -> DataFrame:
    """Category, subcategory and winning rule of every distinct statement row."""
    return typed_lines(lines, rules).select(
        "file_id", "line_no", "match_text", "category", "subcategory", "rule_priority"
    )


def suspicious_lines(lines: DataFrame) -> DataFrame:
    """Rows with a date or amount that can't be read, found at the scan."""
    return lines.where((date_status(F.col("booking_date")) != "ok") | ~amount_parsed(F.col("amount")))


def validate_statement_lines(rows: DataFrame) -> DataFrame:
    """One row per current statement row and problem, naming it.

    Reasons: malformed_date, missing_date, missing_amount (null or a missing
    marker) and junk_amount (other text that does not read as a number).
    ``rows`` are current_rows.
    """
    status = F.col("date_status")
    amount_missing = is_missing(F.col("amount"))
    checks = [
        ("malformed_date", status == DATE_MALFORMED, F.col("booking_date")),
        ("missing_date", status == DATE_MISSING, F.col("booking_date")),
        ("missing_amount", amount_missing, F.col("amount")),
        ("junk_amount", ~amount_missing & ~amount_parsed(F.col("amount")), F.col("amount")),
    ]
    problems = F.filter(
        F.array(
            *[
                F.struct(F.lit(name).alias("reason"), cond.alias("hit"), raw.alias("raw_value"))
                for name, cond, raw in checks
            ]
        ),
        lambda p: p["hit"],
    )
    return rows.select("account_id", "file_id", "line_no", F.explode(problems).alias("p")).select(
        "account_id", "file_id", "line_no", F.col("p.reason").alias("reason"),
        F.col("p.raw_value").alias("raw_value"),
    )
