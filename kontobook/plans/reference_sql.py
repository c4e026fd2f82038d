"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete query over the landing tables registered as views
under their own names (statement_lines, statement_files, category_rules,
budget_limits, accounts, category_reviews). They restate the job semantics in
plain SQL, with no shared code, so tests can compare the Spark jobs with them.
Queries whose results are approximate or learned have no reference here.
"""

from __future__ import annotations

from kontobook.schema import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
# Unicode White_Space characters, as an RE2 character class.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_W = r"[\p{L}\p{N}_]"
_NW = r"[^\p{L}\p{N}_]"


def _nullify(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _norm(x: str) -> str:
    return f"nullif(lower({_strip(_nullify(x))}), '')"


_CURRENT = r"""
current_files AS (
  SELECT account_id, file_id, file_name, received_at, encoding FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, file_name
                                 ORDER BY received_at DESC, file_id DESC) AS rn
    FROM statement_files WHERE suffix(file_name, '.csv')
  ) WHERE rn = 1
)"""

_DISTINCT_LINES = r"""
lines AS (
  SELECT DISTINCT file_id, line_no, booking_date, partner_name, amount, currency,
         booking_details, partner_iban
  FROM statement_lines
)"""

_PARSED = rf"""
parsed AS (
  SELECT l.*,
    CASE WHEN l.booking_date IS NULL OR l.booking_date IN ({_TOKENS}) THEN 'missing'
         WHEN regexp_full_match(l.booking_date, '[0-9]{{1,2}}\.[0-9]{{1,2}}\.[0-9]{{4}}')
              AND try(make_date(
                    CAST(split_part(l.booking_date, '.', 3) AS INT),
                    CAST(split_part(l.booking_date, '.', 2) AS INT),
                    CAST(split_part(l.booking_date, '.', 1) AS INT))) IS NOT NULL THEN 'ok'
         ELSE 'malformed' END AS date_status,
    CASE WHEN regexp_full_match(coalesce(l.booking_date, ''), '[0-9]{{1,2}}\.[0-9]{{1,2}}\.[0-9]{{4}}')
         THEN try(make_date(
                    CAST(split_part(l.booking_date, '.', 3) AS INT),
                    CAST(split_part(l.booking_date, '.', 2) AS INT),
                    CAST(split_part(l.booking_date, '.', 1) AS INT))) END AS date_value,
    replace({_strip("l.amount")}, ',', '') AS amount_clean,
    (l.amount IS NULL OR l.amount IN ({_TOKENS})) AS amount_missing,
    coalesce({_norm("l.partner_name")}, {_norm("l.booking_details")}, '') AS match_text
  FROM lines l
),
amounts AS (
  SELECT p.*,
    CASE WHEN NOT p.amount_missing
          AND regexp_full_match(p.amount_clean, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(p.amount_clean AS DECIMAL(18,2)) END AS amount_read
  FROM parsed p
)"""

_RULES = rf"""
usable AS (
  SELECT priority, category, coalesce(subcategory, '') AS subcategory, lower(keyword) AS needle
  FROM category_rules WHERE category IS NOT NULL AND keyword IS NOT NULL
),
texts AS MATERIALIZED (SELECT DISTINCT match_text FROM amounts),
candidates AS MATERIALIZED (
  SELECT t.match_text, u.priority, u.needle, string_split(t.match_text, u.needle) AS segs
  FROM texts t JOIN usable u ON u.needle <> '' AND contains(t.match_text, u.needle)
),
occurrences AS (
  SELECT c.*, unnest(range(1, len(c.segs))) AS i FROM candidates c
),
sides AS (
  SELECT match_text, priority,
    regexp_full_match(left(needle, 1), '{_W}') AS starts_word,
    regexp_full_match(right(needle, 1), '{_W}') AS ends_word,
    CASE WHEN segs[i] = '' AND i > 1 THEN right(needle, 1) ELSE right(segs[i], 1) END AS before_ch,
    CASE WHEN segs[i + 1] = '' AND i + 1 < len(segs) THEN left(needle, 1)
         ELSE left(segs[i + 1], 1) END AS after_ch
  FROM occurrences
),
hits AS (
  SELECT match_text, priority FROM sides
  WHERE (CASE WHEN starts_word THEN NOT regexp_full_match(before_ch, '{_W}')
              ELSE regexp_full_match(before_ch, '{_W}') END)
    AND (CASE WHEN ends_word THEN NOT regexp_full_match(after_ch, '{_W}')
              ELSE regexp_full_match(after_ch, '{_W}') END)
  UNION ALL
  SELECT t.match_text, u.priority FROM texts t JOIN usable u
    ON u.needle = '' AND regexp_matches(t.match_text, '(^|{_NW})($|{_NW})')
),
text_rule AS MATERIALIZED (
  SELECT match_text, min(priority) AS rule_priority FROM hits GROUP BY match_text
),
categorized AS MATERIALIZED (
  SELECT a.*, tr.rule_priority,
         coalesce(p.category, 'Uncategorized') AS category,
         coalesce(p.subcategory, '') AS subcategory
  FROM amounts a
  LEFT JOIN text_rule tr ON tr.match_text = a.match_text
  LEFT JOIN usable p ON p.priority = tr.rule_priority
)"""

_ROWS = r"""
current_rows AS MATERIALIZED (
  SELECT c.*, f.account_id FROM categorized c JOIN current_files f ON f.file_id = c.file_id
),
rejected AS (
  SELECT account_id,
         count(*) AS malformed_rows,
         count(DISTINCT file_id) AS bad_files,
         min(booking_date COLLATE "binary") AS first_bad_text
  FROM current_rows WHERE date_status = 'malformed' GROUP BY account_id
)"""

_LEDGER = rf"""
ledger_x AS MATERIALIZED (
  SELECT r.account_id, r.file_id, r.line_no,
         CASE WHEN r.date_status = 'ok' THEN r.date_value END AS date,
         {_nullify("r.partner_name")} AS partner_name,
         coalesce(r.amount_read, CAST(0 AS DECIMAL(18,2))) AS amount,
         {_nullify("r.currency")} AS currency,
         {_nullify("r.booking_details")} AS booking_details,
         r.category, r.subcategory,
         CASE WHEN r.category IN ('Savings/Transfers', 'Adjustments') THEN 'transfer'
              WHEN coalesce(r.amount_read, 0) >= 0 THEN 'income' ELSE 'expense' END AS type,
         CASE WHEN r.date_status = 'ok' THEN CAST(date_trunc('month', r.date_value) AS DATE) END
           AS year_month,
         r.match_text, r.rule_priority, r.partner_iban
  FROM current_rows r
  WHERE r.account_id NOT IN (SELECT account_id FROM rejected)
),
ledger AS (
  SELECT account_id, file_id, line_no, date, partner_name, amount, currency, booking_details,
         category, subcategory, type, year_month
  FROM ledger_x
)"""

_BASE = ",".join([_CURRENT, _DISTINCT_LINES, _PARSED, _RULES, _ROWS, _LEDGER])


def with_ledger(body: str) -> str:
    """``body`` preceded by the CTEs that define the ledger and its intermediate steps."""
    return f"WITH {_BASE}\n{body}"


CURRENT_DELIVERIES_SQL = f"WITH {_CURRENT} SELECT * FROM current_files"

PARSE_AMOUNTS_SQL = with_ledger(
    "SELECT file_id, line_no, amount AS amount_text, "
    "coalesce(amount_read, CAST(0 AS DECIMAL(18,2))) AS amount, amount_read IS NOT NULL AS parsed "
    "FROM amounts"
)

PARSE_DATES_SQL = with_ledger(
    "SELECT file_id, line_no, booking_date AS date_text, "
    "CASE WHEN date_status = 'ok' THEN date_value END AS date, "
    "CASE WHEN date_status = 'ok' THEN CAST(date_trunc('month', date_value) AS DATE) END AS year_month, "
    "date_status AS status FROM amounts"
)

CATEGORIZE_LINES_SQL = with_ledger(
    "SELECT file_id, line_no, match_text, category, subcategory, rule_priority FROM categorized"
)

BUILD_LEDGER_SQL = with_ledger("SELECT * FROM ledger")

REJECTED_ACCOUNTS_SQL = with_ledger("SELECT * FROM rejected")

VALIDATE_STATEMENT_LINES_SQL = with_ledger(
    """
SELECT account_id, file_id, line_no, 'malformed_date' AS reason, booking_date AS raw_value
FROM current_rows WHERE date_status = 'malformed'
UNION ALL
SELECT account_id, file_id, line_no, 'missing_date', booking_date
FROM current_rows WHERE date_status = 'missing'
UNION ALL
SELECT account_id, file_id, line_no, 'missing_amount', amount
FROM current_rows WHERE amount_missing
UNION ALL
SELECT account_id, file_id, line_no, 'junk_amount', amount
FROM current_rows WHERE NOT amount_missing AND amount_read IS NULL
"""
)

FILE_INVENTORY_SQL = f"""
WITH {_CURRENT},
counts AS (SELECT file_id, count(DISTINCT line_no) AS n FROM statement_lines GROUP BY file_id),
std AS (SELECT ['Booking Date', 'Partner Name', 'Amount', 'Currency', 'Booking details'] AS h)
SELECT f.file_id, f.account_id, f.file_name,
  CASE WHEN NOT suffix(f.file_name, '.csv') THEN 'ignored_name'
       WHEN c.file_id IS NULL THEN 'replaced' ELSE 'read' END AS status,
  list_filter(std.h, lambda x: NOT list_contains(f.header, x)) AS missing_headers,
  (list_filter(list_transform(std.h, lambda x: list_position(f.header, x)), lambda p: p IS NOT NULL) <>
   list_sort(list_filter(list_transform(std.h, lambda x: list_position(f.header, x)), lambda p: p IS NOT NULL)))
   AS reordered,
  coalesce(n.n, 0) AS data_rows,
  greatest(datediff('day', f.period_end,
           CAST(timezone('UTC', f.received_at) AS DATE)), 0) AS days_late
FROM statement_files f CROSS JOIN std
LEFT JOIN current_files c ON c.file_id = f.file_id
LEFT JOIN counts n ON n.file_id = f.file_id
"""

MONTHLY = """
monthly AS (
  SELECT account_id, year_month,
         coalesce(sum(amount) FILTER (WHERE type = 'income'), 0) AS income,
         abs(coalesce(sum(amount) FILTER (WHERE type = 'expense'), 0)) AS expenses
  FROM ledger WHERE year_month IS NOT NULL GROUP BY account_id, year_month
),
summary AS (
  SELECT *, income - expenses AS net_savings,
         CASE WHEN income > 0 THEN CAST(income - expenses AS DOUBLE) / CAST(income AS DOUBLE) * 100
              ELSE 0.0 END AS savings_rate
  FROM monthly
)"""

MONTHLY_SUMMARY_SQL = with_ledger(f", {MONTHLY} SELECT * FROM summary")

MONTH_OVER_MONTH_SQL = with_ledger(
    f""", {MONTHLY}
SELECT m.account_id, m.year_month, m.income, m.expenses, m.net_savings, m.savings_rate,
       m.income - coalesce(p.income, 0) AS delta_income,
       m.expenses - coalesce(p.expenses, 0) AS delta_expenses,
       m.net_savings - coalesce(p.net_savings, 0) AS delta_net,
       m.savings_rate - coalesce(p.savings_rate, 0.0) AS delta_rate
FROM summary m LEFT JOIN summary p
  ON p.account_id = m.account_id AND p.year_month = CAST(m.year_month - INTERVAL 1 MONTH AS DATE)
"""
)

YTD = """
ytd AS (
  SELECT o.account_id, o.year_month,
         coalesce(sum(l.amount) FILTER (WHERE l.type = 'income'), 0) AS income,
         abs(coalesce(sum(l.amount) FILTER (WHERE l.type = 'expense'), 0)) AS expenses,
         count(DISTINCT l.year_month) AS n_months
  FROM (SELECT DISTINCT account_id, year_month FROM ledger WHERE year_month IS NOT NULL) o
  JOIN ledger l ON l.account_id = o.account_id AND year(l.year_month) = year(o.year_month)
               AND l.year_month <= o.year_month
  GROUP BY o.account_id, o.year_month
)"""

YTD_SUMMARY_SQL = with_ledger(
    f""", {YTD}
SELECT account_id, year_month, income, expenses, income - expenses AS net_savings,
       CASE WHEN income > 0 THEN CAST(income - expenses AS DOUBLE) / CAST(income AS DOUBLE) * 100
            ELSE 0.0 END AS savings_rate,
       n_months, CAST(expenses AS DOUBLE) / greatest(n_months, 1) AS avg_monthly_expenses
FROM ytd
"""
)

YTD_BY_CATEGORY_SQL = with_ledger(
    f""", {YTD},
cat AS (
  SELECT o.account_id, o.year_month, l.category, abs(sum(l.amount)) AS ytd_spent, o.n_months
  FROM ytd o JOIN ledger l ON l.account_id = o.account_id AND year(l.year_month) = year(o.year_month)
                         AND l.year_month <= o.year_month AND l.type = 'expense'
  GROUP BY o.account_id, o.year_month, l.category, o.n_months
)
SELECT account_id, year_month, category, ytd_spent,
       round_even(CAST(ytd_spent AS DOUBLE) / greatest(n_months, 1) * 100, 0) / 100 AS monthly_avg,
       CASE WHEN sum(ytd_spent) OVER w > 0
            THEN round_even(CAST(ytd_spent AS DOUBLE) / CAST(sum(ytd_spent) OVER w AS DOUBLE) * 100 * 10, 0) / 10
            ELSE 0.0 END AS pct_of_total
FROM cat WINDOW w AS (PARTITION BY account_id, year_month)
"""
)

SPEND = """
spend AS (
  SELECT account_id, year_month, category, abs(sum(amount)) AS spent
  FROM ledger WHERE type = 'expense' AND year_month IS NOT NULL
  GROUP BY account_id, year_month, category
),
spend_pct AS (
  SELECT *, CASE WHEN sum(spent) OVER w > 0
                 THEN round_even(CAST(spent AS DOUBLE) / CAST(sum(spent) OVER w AS DOUBLE) * 100 * 10, 0) / 10
                 ELSE 0.0 END AS pct_of_total
  FROM spend WINDOW w AS (PARTITION BY account_id, year_month)
),
variance AS (
  SELECT s.*, coalesce(b.monthly_limit, CAST(0 AS DECIMAL(18,2))) AS budget,
         CASE WHEN coalesce(b.monthly_limit, 0) > 0 THEN s.spent - b.monthly_limit END AS variance,
         coalesce(b.monthly_limit, 0) > 0 AND s.spent > b.monthly_limit AS over_budget
  FROM spend_pct s LEFT JOIN budget_limits b ON b.category = s.category
)"""

CATEGORY_SPEND_SQL = with_ledger(f", {SPEND} SELECT * FROM spend_pct")

BUDGET_VARIANCE_SQL = with_ledger(f", {SPEND} SELECT * FROM variance")

FORMAT_CATEGORY_REPORT_SQL = with_ledger(
    f""", {SPEND}
SELECT account_id, year_month, category, strftime(year_month, '%Y-%m') AS month_label,
       '€' || format('{{:,.2f}}', spent) AS spent_text,
       format('{{:.1f}}', pct_of_total) AS pct_text,
       CASE WHEN budget > 0 THEN '€' || format('{{:,.2f}}', budget) ELSE '—' END AS budget_text,
       CASE WHEN budget > 0 THEN '€' || (CASE WHEN variance < 0 THEN '-' ELSE '+' END)
                                  || format('{{:,.2f}}', abs(variance)) ELSE '—' END AS variance_text,
       over_budget
FROM variance
"""
)

SUBCATEGORY_SPEND_SQL = with_ledger(
    """
, sub AS (
  SELECT account_id, year_month, category, subcategory, abs(sum(amount)) AS spent
  FROM ledger WHERE type = 'expense' AND year_month IS NOT NULL
  GROUP BY ALL
)
SELECT account_id, year_month, category, subcategory, spent,
       CASE WHEN sum(spent) OVER w > 0
            THEN round_even(CAST(spent AS DOUBLE) / CAST(sum(spent) OVER w AS DOUBLE) * 100 * 10, 0) / 10
            ELSE 0.0 END AS pct_of_category
FROM sub
WINDOW w AS (PARTITION BY account_id, year_month, category)
QUALIFY bool_or(subcategory <> '') OVER w
"""
)

OVER_BUDGET_STREAKS_SQL = with_ledger(
    f""", {SPEND},
over AS (
  SELECT account_id, category, year_month, variance,
         year(year_month) * 12 + month(year_month)
           - row_number() OVER (PARTITION BY account_id, category ORDER BY year_month) AS run
  FROM variance WHERE over_budget
)
SELECT account_id, category, min(year_month) AS first_month, max(year_month) AS last_month,
       CAST(count(*) AS INT) AS months, sum(variance) AS total_over
FROM over GROUP BY account_id, category, run
"""
)

_TOP = """
SELECT account_id, year_month, CAST(rank AS INT) AS rank, date, partner_name, amount, category,
       booking_details FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, year_month ORDER BY {order},
         date ASC NULLS LAST, partner_name COLLATE "binary" ASC NULLS LAST,
         category COLLATE "binary" ASC NULLS LAST, booking_details COLLATE "binary" ASC NULLS LAST) AS rank
  FROM ledger WHERE year_month IS NOT NULL AND {where}
) WHERE rank <= 10
"""

TOP_INCOME_SQL = with_ledger(
    _TOP.format(order="amount DESC", where="amount > 0 AND category <> 'Savings/Transfers'")
)

TOP_EXPENSES_SQL = with_ledger(
    _TOP.format(
        order="amount ASC",
        where="amount < 0 AND category NOT IN ('Savings/Transfers', 'Cash Withdrawal')",
    )
)

CASH_WITHDRAWALS_SQL = with_ledger(
    "SELECT account_id, file_id, line_no, year_month, date, amount, booking_details FROM ledger "
    "WHERE category = 'Cash Withdrawal' AND year_month IS NOT NULL"
)

CASH_SUMMARY_SQL = with_ledger(
    "SELECT account_id, year_month, count(*) AS n, sum(amount) AS total FROM ledger "
    "WHERE category = 'Cash Withdrawal' AND year_month IS NOT NULL GROUP BY account_id, year_month"
)

CATEGORY_TRANSACTIONS_SQL = with_ledger(
    "SELECT account_id, file_id, line_no, year_month, date, partner_name, amount, booking_details "
    "FROM ledger WHERE category = 'Food' AND year_month IS NOT NULL"
)

CATEGORY_SUMMARY_SQL = with_ledger(
    "SELECT account_id, year_month, category, count(*) AS n, sum(amount) AS total FROM ledger "
    "WHERE year_month IS NOT NULL GROUP BY account_id, year_month, category"
)

UNCATEGORIZED_TRANSACTIONS_SQL = with_ledger(
    "SELECT account_id, file_id, line_no, year_month, date, partner_name, amount, booking_details "
    "FROM ledger WHERE category = 'Uncategorized' AND year_month IS NOT NULL"
)

_SEARCH = (
    "contains(lower(coalesce(partner_name, '')), lower('markt')) "
    "OR contains(lower(coalesce(booking_details, '')), lower('markt'))"
)

SEARCH_TRANSACTIONS_SQL = with_ledger(
    "SELECT account_id, file_id, line_no, date, partner_name, amount, category, booking_details "
    f"FROM ledger WHERE {_SEARCH}"
)

SEARCH_SUMMARY_SQL = with_ledger(
    f"SELECT account_id, count(*) AS n, sum(amount) AS total FROM ledger WHERE {_SEARCH} "
    "GROUP BY account_id"
)

LEDGER_NEWEST_FIRST_SQL = with_ledger(
    "SELECT account_id, row_number() OVER (PARTITION BY account_id "
    "ORDER BY date DESC NULLS LAST, file_id, line_no) AS position, file_id, line_no, date FROM ledger"
)

LIST_MONTHS_SQL = with_ledger(
    "SELECT DISTINCT account_id, year_month FROM ledger WHERE year_month IS NOT NULL"
)

LIST_CATEGORIES_SQL = with_ledger("SELECT DISTINCT account_id, category FROM ledger")

RECENT = """
recent AS (
  SELECT account_id, year_month, CAST(recency AS INT) AS recency FROM (
    SELECT account_id, year_month,
           row_number() OVER (PARTITION BY account_id ORDER BY year_month DESC) AS recency
    FROM (SELECT DISTINCT account_id, year_month FROM ledger WHERE year_month IS NOT NULL)
  ) WHERE recency <= 12
),
trend AS (
  SELECT l.account_id, strftime(l.year_month, '%Y-%m') AS month, l.category, abs(sum(l.amount)) AS spent
  FROM ledger l JOIN recent r USING (account_id, year_month)
  WHERE l.type = 'expense' GROUP BY ALL
),
mspend AS (SELECT account_id, month, sum(spent) AS spent FROM trend GROUP BY ALL)"""

RECENT_MONTHS_SQL = with_ledger(f", {RECENT} SELECT * FROM recent")

CATEGORY_TREND_SQL = with_ledger(f", {RECENT} SELECT * FROM trend")

MONTHLY_SPEND_SQL = with_ledger(f", {RECENT} SELECT * FROM mspend")

ROLLING_SPEND_SQL = with_ledger(
    f""", {RECENT}
SELECT account_id, month, spent,
       CAST(sum(spent) OVER w AS DOUBLE) / count(*) OVER w AS rolling_avg
FROM mspend WINDOW w AS (PARTITION BY account_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""
)

INCOME_VS_EXPENSES_SQL = with_ledger(
    f""", {RECENT}
SELECT l.account_id, strftime(l.year_month, '%Y-%m') AS month, l.type, abs(sum(l.amount)) AS total
FROM ledger l JOIN recent r USING (account_id, year_month)
WHERE l.type IN ('income', 'expense') GROUP BY ALL
"""
)

MISSING_MONTHS_SQL = with_ledger(
    """
, span AS (
  SELECT account_id, min(year_month) AS first, max(year_month) AS last
  FROM ledger WHERE year_month IS NOT NULL GROUP BY account_id
)
SELECT s.account_id, CAST(m AS DATE) AS year_month
FROM span s, generate_series(s.first, s.last, INTERVAL 1 MONTH) g(m)
WHERE CAST(m AS DATE) > s.first AND CAST(m AS DATE) < s.last
  AND NOT EXISTS (SELECT 1 FROM ledger l WHERE l.account_id = s.account_id
                  AND l.year_month = CAST(m AS DATE))
"""
)

PARTNER = f"""
pspend AS (
  SELECT account_id, year_month, coalesce({_norm("partner_name")}, '') AS partner_key,
         abs(sum(amount)) AS spent, count(*) AS n_rows
  FROM ledger WHERE type = 'expense' AND year_month IS NOT NULL GROUP BY ALL
)"""

PARTNER_SPEND_SQL = with_ledger(f", {PARTNER} SELECT * FROM pspend")

TOP_PARTNERS_SQL = with_ledger(
    f""", {PARTNER},
per_key AS (
  SELECT year_month, partner_key, sum(spent) AS spent, sum(n_rows) AS n_rows, count(*) AS accounts
  FROM pspend GROUP BY ALL
)
SELECT year_month, CAST(rank AS INT) AS rank, partner_key, spent, n_rows, accounts FROM (
  SELECT *, row_number() OVER (PARTITION BY year_month
                               ORDER BY spent DESC, partner_key COLLATE "binary" ASC) AS rank
  FROM per_key
) WHERE rank <= 20
"""
)

CURRENCY_MIX_SQL = with_ledger(
    f"""
, coded AS (SELECT *, upper({_strip("currency")}) AS code FROM ledger WHERE year_month IS NOT NULL)
SELECT account_id, year_month, list_sort(list_distinct(list(code))) AS currencies,
       count(*) FILTER (WHERE code IS NOT NULL AND code <> 'EUR') AS foreign_rows,
       coalesce(sum(amount) FILTER (WHERE code IS NOT NULL AND code <> 'EUR'), 0) AS foreign_amount
FROM coded GROUP BY account_id, year_month
HAVING count(*) FILTER (WHERE code IS NOT NULL AND code <> 'EUR') > 0
    OR count(DISTINCT code) > 1
"""
)

PORTFOLIO_MONTHLY_TOTALS_SQL = with_ledger(
    """
SELECT year_month, count(DISTINCT account_id) AS active_accounts,
       coalesce(sum(amount) FILTER (WHERE type = 'income'), 0) AS income,
       abs(coalesce(sum(amount) FILTER (WHERE type = 'expense'), 0)) AS expenses,
       coalesce(sum(amount) FILTER (WHERE type = 'income'), 0)
         - abs(coalesce(sum(amount) FILTER (WHERE type = 'expense'), 0)) AS net_savings,
       coalesce(sum(abs(amount)) FILTER (WHERE type = 'transfer'), 0) AS transfer_volume
FROM ledger WHERE year_month IS NOT NULL GROUP BY year_month
"""
)

UNCATEGORIZED_PARTNERS_SQL = with_ledger(
    """
SELECT match_text, count(*) AS n_rows, count(DISTINCT account_id) AS n_accounts,
       abs(coalesce(sum(amount) FILTER (WHERE type = 'expense'), 0)) AS spent,
       min(year_month) AS first_month, max(year_month) AS last_month
FROM ledger_x WHERE category = 'Uncategorized' GROUP BY match_text
"""
)

DUPLICATE_BOOKINGS_SQL = with_ledger(
    """
SELECT account_id, date, partner_name, amount, currency, booking_details,
       count(*) AS copies, list_sort(list_distinct(list(file_id))) AS files
FROM ledger GROUP BY account_id, date, partner_name, amount, currency, booking_details
HAVING count(DISTINCT file_id) >= 2
"""
)

RULE_HITS_SQL = with_ledger(
    """
SELECT r.priority, r.category, r.keyword, count(l.file_id) AS hits,
       abs(coalesce(sum(l.amount) FILTER (WHERE l.type = 'expense'), 0)) AS spent
FROM category_rules r LEFT JOIN ledger_x l ON l.rule_priority = r.priority
WHERE r.category IS NOT NULL AND r.keyword IS NOT NULL
GROUP BY r.priority, r.category, r.keyword
"""
)

REVIEW_LABELS = f"""
labels AS (
  SELECT file_id, line_no, lower({_strip("category")}) AS label FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, line_no
                                 ORDER BY reviewed_at DESC, category COLLATE "binary" ASC) AS rn
    FROM category_reviews
  ) WHERE rn = 1
)"""

REVIEW_DISAGREEMENTS_SQL = with_ledger(
    f""", {REVIEW_LABELS}
SELECT c.file_id, c.line_no, lb.label, c.category AS rule_category, c.match_text
FROM categorized c JOIN labels lb USING (file_id, line_no)
WHERE lb.label <> lower({_strip("c.category")})
"""
)

KEYWORD_SUGGESTIONS_SQL = with_ledger(
    rf""", {REVIEW_LABELS},
words AS (
  SELECT DISTINCT c.file_id, c.line_no, lb.label, unnest(regexp_extract_all(c.match_text, '{_W}+')) AS word
  FROM categorized c JOIN labels lb USING (file_id, line_no)
  WHERE c.category = 'Uncategorized'
),
support AS (SELECT word, label, count(*) AS support FROM words GROUP BY ALL),
ranked AS (
  SELECT *, sum(support) OVER (PARTITION BY word) AS word_rows,
         row_number() OVER (PARTITION BY word ORDER BY support DESC, label COLLATE "binary") AS rn
  FROM support
)
SELECT word, label, support, word_rows, CAST(support AS DOUBLE) / word_rows AS purity
FROM ranked WHERE rn = 1 AND support >= 3 AND CAST(support AS DOUBLE) / word_rows >= 0.9
"""
)

MISSING_STATEMENTS_SQL = f"""
WITH {_CURRENT},
covered AS (
  SELECT DISTINCT f.account_id, CAST(m AS DATE) AS year_month
  FROM statement_files f JOIN current_files c USING (file_id),
       generate_series(CAST(date_trunc('month', f.period_start) AS DATE),
                       CAST(date_trunc('month', f.period_end) AS DATE), INTERVAL 1 MONTH) g(m)
),
span AS (SELECT account_id, min(year_month) AS first, max(year_month) AS last FROM covered GROUP BY 1)
SELECT s.account_id, CAST(m AS DATE) AS year_month
FROM span s, generate_series(s.first, s.last, INTERVAL 1 MONTH) g(m)
WHERE CAST(m AS DATE) > s.first AND CAST(m AS DATE) < s.last
  AND (s.account_id, CAST(m AS DATE)) NOT IN (SELECT (account_id, year_month) FROM covered)
"""

LATE_DELIVERIES_SQL = with_ledger(
    """
, late AS (
  SELECT f.account_id, f.file_id, f.file_name, f.received_at,
         CAST(datediff('day', f.period_end, CAST(timezone('UTC', f.received_at) AS DATE)) AS INT)
           AS days_late
  FROM statement_files f JOIN current_files c USING (file_id)
  WHERE f.account_id NOT IN (SELECT account_id FROM rejected)
)
SELECT late.*, coalesce((SELECT list_sort(list_distinct(list(l.year_month)))
                        FROM ledger l WHERE l.file_id = late.file_id AND l.year_month IS NOT NULL),
                       []) AS months
FROM late WHERE days_late > 31
"""
)

REPLACEMENT_CHANGES_SQL = with_ledger(
    """
, pairs AS (
  SELECT account_id, file_name, old_file_id, file_id AS new_file_id FROM (
    SELECT account_id, file_name, file_id,
           lag(file_id) OVER (PARTITION BY account_id, file_name ORDER BY received_at, file_id)
             AS old_file_id
    FROM statement_files
  ) WHERE old_file_id IS NOT NULL
),
old_rows AS (SELECT p.*, a.* EXCLUDE (file_id) FROM pairs p JOIN amounts a ON a.file_id = p.old_file_id),
new_rows AS (SELECT p.*, a.* EXCLUDE (file_id) FROM pairs p JOIN amounts a ON a.file_id = p.new_file_id)
SELECT coalesce(o.account_id, n.account_id) AS account_id,
       coalesce(o.file_name, n.file_name) AS file_name,
       coalesce(o.line_no, n.line_no) AS line_no,
       coalesce(o.old_file_id, n.old_file_id) AS old_file_id,
       coalesce(o.new_file_id, n.new_file_id) AS new_file_id,
       CASE WHEN o.line_no IS NOT NULL THEN coalesce(o.amount_read, CAST(0 AS DECIMAL(18,2))) END
         AS old_amount,
       CASE WHEN n.line_no IS NOT NULL THEN coalesce(n.amount_read, CAST(0 AS DECIMAL(18,2))) END
         AS new_amount
FROM old_rows o FULL OUTER JOIN new_rows n ON o.new_file_id = n.new_file_id AND o.line_no = n.line_no
WHERE o.line_no IS NULL OR n.line_no IS NULL
   OR o.booking_date IS DISTINCT FROM n.booking_date OR o.partner_name IS DISTINCT FROM n.partner_name
   OR o.amount IS DISTINCT FROM n.amount OR o.currency IS DISTINCT FROM n.currency
   OR o.booking_details IS DISTINCT FROM n.booking_details
"""
)

ACCOUNT_OVERVIEW_SQL = with_ledger(
    """
SELECT a.account_id, a.holder_name, a.product,
       (SELECT count(*) FROM current_files c WHERE c.account_id = a.account_id) AS deliveries,
       a.account_id IN (SELECT account_id FROM rejected) AS rejected,
       (SELECT count(*) FROM ledger l WHERE l.account_id = a.account_id) AS rows,
       (SELECT min(year_month) FROM ledger l WHERE l.account_id = a.account_id) AS first_month,
       (SELECT max(year_month) FROM ledger l WHERE l.account_id = a.account_id) AS last_month,
       (SELECT count(DISTINCT year_month) FROM ledger l WHERE l.account_id = a.account_id) AS n_months
FROM accounts a
"""
)

RULE_CHANGE_IMPACT_SQL = with_ledger(
    """
, alt_text_rule AS (
  SELECT match_text, min(priority) AS rule_priority FROM hits WHERE priority <> 15 GROUP BY match_text
),
alt AS (
  SELECT l.file_id, l.line_no, l.account_id, l.category AS old_category,
         coalesce(u.category, 'Uncategorized') AS new_category,
         l.subcategory AS old_subcategory, coalesce(u.subcategory, '') AS new_subcategory,
         l.type AS old_type,
         CASE WHEN coalesce(u.category, 'Uncategorized') IN ('Savings/Transfers', 'Adjustments')
              THEN 'transfer' WHEN l.amount >= 0 THEN 'income' ELSE 'expense' END AS new_type
  FROM ledger_x l
  LEFT JOIN alt_text_rule a ON a.match_text = l.match_text
  LEFT JOIN usable u ON u.priority = a.rule_priority
)
SELECT * FROM alt
WHERE old_category <> new_category OR old_subcategory <> new_subcategory OR old_type <> new_type
"""
)

RECURRING_PAYMENTS_SQL = with_ledger(
    f""", {PARTNER},
runs AS (
  SELECT *, year(year_month) * 12 + month(year_month)
            - row_number() OVER (PARTITION BY account_id, partner_key ORDER BY year_month) AS run
  FROM pspend WHERE partner_key <> ''
),
grouped AS (
  SELECT account_id, partner_key, min(year_month) AS first_month, max(year_month) AS last_month,
         CAST(count(*) AS INT) AS months, sum(spent) AS spent
  FROM runs GROUP BY account_id, partner_key, run
)
SELECT *, CAST(spent AS DOUBLE) / months AS avg_spent FROM grouped WHERE months >= 3
"""
)


# Query name -> reference SQL, for the queries whose result is exactly stated.
LEDGER_RECONCILIATION_SQL = f"""
WITH amounts AS ({PARSE_AMOUNTS_SQL}),
     booked AS (SELECT file_id, count(*) AS n, sum(amount) AS total FROM amounts GROUP BY file_id),
     sums AS (
       SELECT f.file_id, f.account_id, b.opening_balance, b.closing_balance, coalesce(n, 0)::BIGINT AS bookings,
              coalesce(total, 0)::DECIMAL(38, 2) AS booked,
              (b.closing_balance - b.opening_balance - coalesce(total, 0))::DECIMAL(38, 2) AS difference
       FROM statement_files f LEFT JOIN statement_balances b USING (file_id) LEFT JOIN booked USING (file_id))
SELECT *, CASE WHEN difference IS NULL THEN 'unknown' WHEN difference = 0 THEN 'balanced' ELSE 'off' END AS status
FROM sums"""

DAILY_BALANCES_SQL = f"""
WITH ledger AS ({BUILD_LEDGER_SQL}),
     days AS (
       SELECT f.*, b.opening_balance, unnest(generate_series(period_start, period_end, INTERVAL 1 DAY))::DATE AS day
       FROM statement_files f JOIN statement_balances b USING (file_id)
       WHERE b.opening_balance IS NOT NULL AND f.file_id IN (SELECT file_id FROM ({CURRENT_DELIVERIES_SQL}))
         AND f.account_id NOT IN (SELECT account_id FROM ({REJECTED_ACCOUNTS_SQL}))),
     chosen AS (
       SELECT * FROM days
       QUALIFY row_number() OVER (PARTITION BY account_id, day
                                  ORDER BY period_end - period_start, received_at DESC, file_id DESC) = 1)
SELECT c.account_id, c.day, c.file_id,
       (any_value(c.opening_balance) + coalesce(sum(l.amount), 0))::DECIMAL(38, 2) AS balance
FROM chosen c LEFT JOIN ledger l
  ON l.file_id = c.file_id AND (l.date <= c.day OR (l.date IS NULL AND c.day = c.period_end))
GROUP BY c.account_id, c.day, c.file_id"""

REFERENCE_SQL = {
    "ledger_reconciliation": LEDGER_RECONCILIATION_SQL,
    "daily_balances": DAILY_BALANCES_SQL,
    "current_deliveries": CURRENT_DELIVERIES_SQL,
    "parse_amounts": PARSE_AMOUNTS_SQL,
    "parse_dates": PARSE_DATES_SQL,
    "categorize_lines": CATEGORIZE_LINES_SQL,
    "build_ledger": BUILD_LEDGER_SQL,
    "rejected_accounts": REJECTED_ACCOUNTS_SQL,
    "validate_statement_lines": VALIDATE_STATEMENT_LINES_SQL,
    "file_inventory": FILE_INVENTORY_SQL,
    "missing_statements": MISSING_STATEMENTS_SQL,
    "replacement_changes": REPLACEMENT_CHANGES_SQL,
    "late_deliveries": LATE_DELIVERIES_SQL,
    "account_overview": ACCOUNT_OVERVIEW_SQL,
    "top_income": TOP_INCOME_SQL,
    "top_expenses": TOP_EXPENSES_SQL,
    "cash_withdrawals": CASH_WITHDRAWALS_SQL,
    "cash_summary": CASH_SUMMARY_SQL,
    "category_transactions": CATEGORY_TRANSACTIONS_SQL,
    "category_summary": CATEGORY_SUMMARY_SQL,
    "uncategorized_transactions": UNCATEGORIZED_TRANSACTIONS_SQL,
    "search_transactions": SEARCH_TRANSACTIONS_SQL,
    "search_summary": SEARCH_SUMMARY_SQL,
    "ledger_newest_first": LEDGER_NEWEST_FIRST_SQL,
    "list_months": LIST_MONTHS_SQL,
    "list_categories": LIST_CATEGORIES_SQL,
    "recent_months": RECENT_MONTHS_SQL,
    "missing_months": MISSING_MONTHS_SQL,
    "monthly_summary": MONTHLY_SUMMARY_SQL,
    "month_over_month": MONTH_OVER_MONTH_SQL,
    "ytd_summary": YTD_SUMMARY_SQL,
    "ytd_by_category": YTD_BY_CATEGORY_SQL,
    "portfolio_monthly_totals": PORTFOLIO_MONTHLY_TOTALS_SQL,
    "category_spend": CATEGORY_SPEND_SQL,
    "budget_variance": BUDGET_VARIANCE_SQL,
    "subcategory_spend": SUBCATEGORY_SPEND_SQL,
    "over_budget_streaks": OVER_BUDGET_STREAKS_SQL,
    "format_category_report": FORMAT_CATEGORY_REPORT_SQL,
    "category_trend": CATEGORY_TREND_SQL,
    "monthly_spend": MONTHLY_SPEND_SQL,
    "rolling_spend": ROLLING_SPEND_SQL,
    "income_vs_expenses": INCOME_VS_EXPENSES_SQL,
    "partner_spend": PARTNER_SPEND_SQL,
    "top_partners": TOP_PARTNERS_SQL,
    "uncategorized_partners": UNCATEGORIZED_PARTNERS_SQL,
    "duplicate_bookings": DUPLICATE_BOOKINGS_SQL,
    "currency_mix": CURRENCY_MIX_SQL,
    "rule_hits": RULE_HITS_SQL,
    "rule_change_impact": RULE_CHANGE_IMPACT_SQL,
    "review_disagreements": REVIEW_DISAGREEMENTS_SQL,
    "keyword_suggestions": KEYWORD_SUGGESTIONS_SQL,
    "recurring_payments": RECURRING_PAYMENTS_SQL,
}

READ_STATEMENT_FILES_SQL = f"""
WITH {_CURRENT}, {_DISTINCT_LINES}
SELECT f.account_id, l.file_id, l.line_no,
       {_nullify("l.booking_date")} AS booking_date, {_nullify("l.partner_name")} AS partner_name,
       {_nullify("l.amount")} AS amount, {_nullify("l.currency")} AS currency,
       {_nullify("l.booking_details")} AS booking_details
FROM lines l JOIN current_files f USING (file_id)
"""
