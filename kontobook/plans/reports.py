"""Report jobs over the ledger of a landing folder.

Every job builds the ledger lazily from the landing tables (see
plans.common.ledger_of) and applies one report operator. To run many
reports, build and store the ledger once (plans.monthly_report).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kontobook.operators import balances, listings, partners, periods, refunds, restated, reviews, rules, shifts, spend, summaries, trends
from kontobook.operators.accounts import counterparty_clusters as clusters_of
from kontobook.operators.ledger import categorize_lines, rejected_account_ids
from kontobook.plans.common import landing, ledger_of
from kontobook.schema import UNCATEGORIZED
from kontobook.session import cut_lineage
from kontobook.sources.landing import Landing


def top_income(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Ten largest incoming transactions per account-month."""
    return listings.top_income(ledger_of(spark, source_dir), k)


def top_expenses(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Ten largest outgoing transactions per account-month."""
    return listings.top_expenses(ledger_of(spark, source_dir), k)


def cash_withdrawals(spark: SparkSession, source_dir: str) -> DataFrame:
    return listings.cash_withdrawals(ledger_of(spark, source_dir))


def cash_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return listings.cash_summary(ledger_of(spark, source_dir))


def category_transactions(spark: SparkSession, source_dir: str, category: str = "Food") -> DataFrame:
    return listings.category_transactions(ledger_of(spark, source_dir), category)


def category_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return listings.category_summary(ledger_of(spark, source_dir))


def uncategorized_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return listings.uncategorized_transactions(ledger_of(spark, source_dir))


def search_transactions(spark: SparkSession, source_dir: str, q: str = "markt") -> DataFrame:
    return listings.search_transactions(ledger_of(spark, source_dir), q)


def search_summary(spark: SparkSession, source_dir: str, q: str = "markt") -> DataFrame:
    return listings.search_summary(ledger_of(spark, source_dir), q)


def ledger_newest_first(spark: SparkSession, source_dir: str) -> DataFrame:
    return listings.ledger_newest_first(ledger_of(spark, source_dir))


def list_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return periods.list_months(ledger_of(spark, source_dir))


def list_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return periods.list_categories(ledger_of(spark, source_dir))


def recent_months(spark: SparkSession, source_dir: str, n: int = 12) -> DataFrame:
    return periods.recent_months(ledger_of(spark, source_dir), n)


def missing_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return periods.missing_months(ledger_of(spark, source_dir))


def monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.monthly_summary(ledger_of(spark, source_dir))


def month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.month_over_month(ledger_of(spark, source_dir))


def ytd_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.ytd_summary(ledger_of(spark, source_dir))


def portfolio_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.portfolio_monthly_totals(ledger_of(spark, source_dir))


def category_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return spend.category_spend(ledger_of(spark, source_dir))


def budget_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    return spend.budget_variance(ledger_of(spark, source_dir), landing(spark, source_dir).budgets())


def subcategory_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return spend.subcategory_spend(ledger_of(spark, source_dir))


def ytd_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return spend.ytd_by_category(ledger_of(spark, source_dir))


def over_budget_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return spend.over_budget_streaks(budget_variance(spark, source_dir))


def format_category_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return spend.format_category_report(budget_variance(spark, source_dir))


def category_trend(spark: SparkSession, source_dir: str, n: int = 12) -> DataFrame:
    return trends.category_trend(ledger_of(spark, source_dir), n)


def monthly_spend(spark: SparkSession, source_dir: str, n: int = 12) -> DataFrame:
    return trends.monthly_spend(ledger_of(spark, source_dir), n)


def rolling_spend(spark: SparkSession, source_dir: str, n: int = 12) -> DataFrame:
    return trends.rolling_spend(ledger_of(spark, source_dir), n)


def income_vs_expenses(spark: SparkSession, source_dir: str, n: int = 12) -> DataFrame:
    return trends.income_vs_expenses(ledger_of(spark, source_dir), n)


def partner_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return partners.partner_spend(ledger_of(spark, source_dir))


def top_partners(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return partners.top_partners(ledger_of(spark, source_dir), k)


def partner_count_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    return partners.partner_count_estimate(ledger_of(spark, source_dir))


def uncategorized_partners(spark: SparkSession, source_dir: str) -> DataFrame:
    return partners.uncategorized_partners(ledger_of(spark, source_dir))


def duplicate_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    return partners.duplicate_bookings(ledger_of(spark, source_dir))


def currency_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return partners.currency_mix(ledger_of(spark, source_dir))


def amount_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return partners.amount_quantiles_by_category(ledger_of(spark, source_dir))


def savings_rate_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return partners.savings_rate_quantiles(summaries.monthly_summary(ledger_of(spark, source_dir)))


def counterparty_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counterparty keys grouped by shared partner account numbers."""
    return clusters_of(ledger_of(spark, source_dir, keep=("partner_iban",)))


def rule_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    src = landing(spark, source_dir)
    return rules.rule_hits(src.rules(), ledger_of(spark, source_dir, keep=("rule_priority",)))


def rule_change_impact(spark: SparkSession, source_dir: str, priority: int = 15) -> DataFrame:
    src = landing(spark, source_dir)
    ledger = ledger_of(spark, source_dir, keep=("rule_priority", "match_text"))
    return rules.rule_change_impact(src.rules(), ledger, priority)


def _reviewed(src: Landing) -> DataFrame:
    return categorize_lines(reviews.reviewed_lines(src.lines(), src.reviews()), src.rules())


def review_disagreements(spark: SparkSession, source_dir: str) -> DataFrame:
    src = landing(spark, source_dir)
    return reviews.review_disagreements(_reviewed(src), src.reviews())


def keyword_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    src = landing(spark, source_dir)
    return reviews.keyword_suggestions(_reviewed(src), src.reviews())


def learned_categorizer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted category for every ledger row the keyword rules leave uncategorised."""
    src = landing(spark, source_dir)
    ledger = ledger_of(spark, source_dir)
    targets = ledger.where(ledger.category == UNCATEGORIZED)
    return reviews.learned_categorizer(src.lines(), src.reviews(), targets)


def restated_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account-months whose figures changed after their report was issued."""
    src = landing(spark, source_dir)
    return restated.restated_reports(src.lines(), src.files(), src.rules())


def spending_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast spending per account and category, beside what was spent in recent months."""
    return trends.spending_forecast(ledger_of(spark, source_dir))


def category_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions of two-level categories with the subcategory split of their spending."""
    return spend.category_drilldown(cut_lineage(ledger_of(spark, source_dir)))


def recurring_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counterparties paid in three or more consecutive calendar months, per account."""
    return partners.recurring_payments(ledger_of(spark, source_dir))


def ledger_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each delivery's bookings add up to the balances it states."""
    src = landing(spark, source_dir)
    return balances.ledger_reconciliation(src.files(), src.lines(), src.balances())


def daily_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every account's balance at the end of each day its statements cover."""
    src = landing(spark, source_dir)
    rejected = rejected_account_ids(src.lines(), src.files())
    return balances.daily_balances(ledger_of(spark, source_dir), src.files(), src.balances(), rejected)


def spending_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months from which an account lastingly spends more or less on a category."""
    return shifts.spending_shifts(ledger_of(spark, source_dir))


def matched_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    """The purchase that each refund pays back."""
    return refunds.matched_refunds(ledger_of(spark, source_dir))
