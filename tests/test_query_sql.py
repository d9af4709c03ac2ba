"""Every named query with result SQL returns what the SQL returns."""

from __future__ import annotations

import pytest

from basketry.plans import queries as Q
from basketry.plans import query_sql as S
from tests.compare import assert_same_rows

CASES = {
    "drop_incomplete_rows": (Q.drop_incomplete_rows, S.DROP_INCOMPLETE_ROWS_SQL),
    "deduplicate_lines": (Q.deduplicate_lines, S.DEDUPLICATE_LINES_SQL),
    "zscore_filter_price": (Q.zscore_filter_price, S.ZSCORE_FILTER_PRICE_SQL),
    "zscore_filter_quantity": (Q.zscore_filter_quantity, S.ZSCORE_FILTER_QUANTITY_SQL),
    "cleanse_purchases": (Q.cleanse_purchases, S.CLEANSE_PURCHASES_SQL),
    "cleanse_tight": (Q.cleanse_tight, S.CLEANSE_TIGHT_SQL),
    "cleanse_with_dedup": (Q.cleanse_with_dedup, S.CLEANSE_WITH_DEDUP_SQL),
    "zscore_stats": (Q.zscore_stats, S.ZSCORE_STATS_SQL),
    "outlier_rows": (Q.outlier_rows, S.OUTLIER_ROWS_SQL),
    "line_amounts": (Q.line_amounts, S.LINE_AMOUNTS_SQL),
    "spend_per_user": (Q.spend_per_user, S.SPEND_PER_USER_SQL),
    "sales_per_day": (Q.sales_per_day, S.SALES_PER_DAY_SQL),
    "sales_per_category": (Q.sales_per_category, S.SALES_PER_CATEGORY_SQL),
    "top_categories": (Q.top_categories, S.TOP_CATEGORIES_SQL),
    "monthly_sales": (Q.monthly_sales, S.MONTHLY_SALES_SQL),
    "category_sales_per_month": (Q.category_sales_per_month, S.CATEGORY_SALES_PER_MONTH_SQL),
    "spend_per_user_per_month": (Q.spend_per_user_per_month, S.SPEND_PER_USER_PER_MONTH_SQL),
    "daily_sales_running_total": (Q.daily_sales_running_total, S.DAILY_SALES_RUNNING_TOTAL_SQL),
    "new_vs_returning_daily_sales": (Q.new_vs_returning_daily_sales, S.NEW_VS_RETURNING_DAILY_SALES_SQL),
    "stored_table_daily_sales": (Q.stored_table_daily_sales, S.STORED_TABLE_DAILY_SALES_SQL),
    "spend_cut_points": (Q.spend_cut_points, S.SPEND_CUT_POINTS_SQL),
    "user_segments": (Q.user_segments, S.USER_SEGMENTS_SQL),
    "segment_labels": (Q.segment_labels, S.SEGMENT_LABELS_SQL),
    "segment_summary": (Q.segment_summary, S.SEGMENT_SUMMARY_SQL),
    "top_categories_per_segment": (Q.top_categories_per_segment, S.TOP_CATEGORIES_PER_SEGMENT_SQL),
    "first_purchase_per_user": (Q.first_purchase_per_user, S.FIRST_PURCHASE_PER_USER_SQL),
    "cohort_sizes": (Q.cohort_sizes, S.COHORT_SIZES_SQL),
    "cohort_assignment": (Q.cohort_assignment, S.COHORT_ASSIGNMENT_SQL),
    "cohort_purchase_counts": (Q.cohort_purchase_counts, S.COHORT_PURCHASE_COUNTS_SQL),
    "retained_users_monthly": (Q.retained_users_monthly, S.RETAINED_USERS_MONTHLY_SQL),
    "retention_daily": (Q.retention_daily, S.RETENTION_DAILY_SQL),
    "retention_weekly": (Q.retention_weekly, S.RETENTION_WEEKLY_SQL),
    "retention_monthly": (Q.retention_monthly, S.RETENTION_MONTHLY_SQL),
    "retention_quarterly": (Q.retention_quarterly, S.RETENTION_QUARTERLY_SQL),
    "retention_yearly": (Q.retention_yearly, S.RETENTION_YEARLY_SQL),
    "retention_by_segment": (Q.retention_by_segment, S.RETENTION_BY_SEGMENT_SQL),
    "cohort_revenue_monthly": (Q.cohort_revenue_monthly, S.COHORT_REVENUE_MONTHLY_SQL),
    "parse_transaction_dates": (Q.parse_transaction_dates, S.PARSE_TRANSACTION_DATES_SQL),
    "quarantine_invalid_lines": (Q.quarantine_invalid_lines, S.QUARANTINE_INVALID_LINES_SQL),
    "missing_value_profile": (Q.missing_value_profile, S.MISSING_VALUE_PROFILE_SQL),
    "late_arrivals_per_drop": (Q.late_arrivals_per_drop, S.LATE_ARRIVALS_PER_DROP_SQL),
    "repeated_lines_across_drops": (Q.repeated_lines_across_drops, S.REPEATED_LINES_ACROSS_DROPS_SQL),
    "stored_table_read_back": (Q.stored_table_read_back, S.STORED_TABLE_READ_BACK_SQL),
    "write_report_tables": (Q.write_report_tables, S.WRITE_REPORT_TABLES_SQL),
    "export_cleaned_csv": (Q.export_cleaned_csv, S.LINE_AMOUNTS_SQL),
    "enrich_and_report": (Q.enrich_and_report, S.LINE_AMOUNTS_SQL),
    "hot_buyers": (Q.hot_buyers, S.HOT_BUYERS_SQL),
    "buyer_concentration": (Q.buyer_concentration, S.BUYER_CONCENTRATION_SQL),
    "rfm_scores": (Q.rfm_scores, S.RFM_SCORES_SQL),
    "monthly_buyer_flow": (Q.monthly_buyer_flow, S.MONTHLY_BUYER_FLOW_SQL),
    "reconcile_stored_table": (Q.reconcile_stored_table, S.RECONCILE_STORED_TABLE_SQL),
    "restate_stored_months": (Q.restate_stored_months, S.RESTATE_STORED_MONTHS_SQL),
    "catch_up_monthly_runs": (Q.catch_up_monthly_runs, S.CATCH_UP_MONTHLY_RUNS_SQL),
    "monthly_sales_as_known": (Q.monthly_sales_as_known, S.MONTHLY_SALES_AS_KNOWN_SQL),
    "erase_buyers": (Q.erase_buyers, S.ERASE_BUYERS_SQL),
    "bought_together": (Q.bought_together, S.BOUGHT_TOGETHER_SQL),
    "recommend_items": (Q.recommend_items, S.RECOMMEND_ITEMS_SQL),
    "repair_price_slips": (Q.repair_price_slips, S.REPAIR_PRICE_SLIPS_SQL),
    "buyer_month_features": (Q.buyer_month_features, S.BUYER_MONTH_FEATURES_SQL),
    "explain_sales_change": (Q.explain_sales_change, S.EXPLAIN_SALES_CHANGE_SQL),
    "dashboard_totals": (Q.dashboard_totals, S.DASHBOARD_TOTALS_SQL),
    "sync_segment_changes": (Q.sync_segment_changes, S.SYNC_SEGMENT_CHANGES_SQL),
    "reports_from_stored_table": (Q.reports_from_stored_table, S.REPORTS_FROM_STORED_TABLE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, medium_dir, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, medium_dir), sql, medium_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, data_root, name):
    import os

    odd = os.path.join(data_root, "odd")
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd), sql, odd)
