"""Named queries over a data folder holding the purchase tables.

Each function takes ``(spark, data_dir)``, reads ``purchase_lines`` (or the
other purchase tables) from ``<data_dir>/<table>.parquet`` and returns a lazy
DataFrame. Queries on cleaned lines share the cleaning step: drop rows with a
missing value (NaN price included), then remove price outliers and then
quantity outliers by population z-score at threshold 3.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import cleaning, cohorts, sales, segments
from basketry.schema import AMOUNT, PURCHASE_COLUMNS, SEGMENT_QUANTILES
from basketry.sources.tables import loaded_purchases, purchase_lines, read_table

THRESHOLD = 3.0


def cleaned_lines(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Cleaned purchase lines (multiset; repeated rows stay)."""
    return cleaning.cleanse(purchase_lines(spark, data_dir), threshold=threshold)


def enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines with ``total_amount = item_price * quantity``."""
    return sales.with_total_amount(cleaned_lines(spark, data_dir))


# -- cleaning -----------------------------------------------------------------


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines with no missing value in any column."""
    return cleaning.drop_incomplete(purchase_lines(spark, data_dir))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct purchase line once, before any other cleaning."""
    return cleaning.deduplicate(purchase_lines(spark, data_dir))


def deduplicate_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per (buyer, item, purchase time); lines with a null key stay."""
    return cleaning.deduplicate(purchase_lines(spark, data_dir), keys=["user_id", "item_id", "transaction_date"])


def zscore_filter_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete lines without price outliers."""
    complete = cleaning.drop_incomplete(purchase_lines(spark, data_dir))
    return cleaning.filter_zscore(complete, "item_price", THRESHOLD)


def zscore_filter_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete lines without quantity outliers (no price filter first)."""
    complete = cleaning.drop_incomplete(purchase_lines(spark, data_dir))
    return cleaning.filter_zscore(complete, "quantity", THRESHOLD)


def cleanse_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning step at threshold 3."""
    return cleaned_lines(spark, data_dir)


def cleanse_tight(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning step at threshold 1.5, where both filters remove rows."""
    return cleaned_lines(spark, data_dir, threshold=1.5)


def cleanse_with_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning step with repeated lines collapsed before the statistics."""
    return cleaning.cleanse(purchase_lines(spark, data_dir), threshold=THRESHOLD, dedupe=True)


def zscore_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with the counts, means and deviations behind the cleaning."""
    st = cleaning.cleaning_stats(purchase_lines(spark, data_dir), THRESHOLD)
    row = [
        (
            st.rows_complete,
            st.price.mean,
            st.price.sd,
            st.rows_after_price,
            st.quantity.mean,
            st.quantity.sd,
            st.rows_after_quantity,
        )
    ]
    schema = (
        "rows_complete bigint, price_mean double, price_sd double, rows_after_price bigint, "
        "quantity_mean double, quantity_sd double, rows_after_quantity bigint"
    )
    return spark.createDataFrame(row, schema)


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete lines removed by either filter, with stage and signed z-score."""
    return cleaning.outlier_rows(purchase_lines(spark, data_dir), THRESHOLD)


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines with their line amount."""
    return enriched_lines(spark, data_dir)


# -- sales reports ------------------------------------------------------------


def spend_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend per buyer."""
    return sales.user_spend(enriched_lines(spark, data_dir))


def sales_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales series, ordered by day."""
    return sales.daily_sales(enriched_lines(spark, data_dir))


def sales_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per category text."""
    return sales.category_sales(enriched_lines(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-selling categories."""
    return sales.best_categories(enriched_lines(spark, data_dir), 3)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, lines and buyers per month."""
    return sales.monthly_sales(enriched_lines(spark, data_dir))


def category_sales_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and lines per month and category."""
    return sales.category_sales_per_month(enriched_lines(spark, data_dir))


def spend_per_user_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and lines per buyer and month."""
    return sales.user_spend_per_month(enriched_lines(spark, data_dir))


def daily_sales_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales with cumulative sales to date."""
    return sales.daily_sales_running_total(enriched_lines(spark, data_dir))


def approx_daily_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales, lines and sketch-counted buyers."""
    return sales.approx_daily_buyers(enriched_lines(spark, data_dir))


def new_vs_returning_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales of first-day buyers versus returning buyers."""
    return cohorts.new_vs_returning_daily_sales(enriched_lines(spark, data_dir))


def stored_table_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lines and stored amounts of the stored purchases table."""
    return sales.stored_daily_sales(loaded_purchases(spark, data_dir))


def explain_sales_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's change in sales, split into volume, price and range effects."""
    return sales.sales_change(enriched_lines(spark, data_dir))


# -- segments -----------------------------------------------------------------


def _cut_row(spark: SparkSession, cuts: segments.Cutpoints) -> DataFrame:
    low, high = cuts.cuts
    return spark.createDataFrame([(cuts.users, low, high)], "users bigint, low_cut double, high_cut double")


def spend_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 0.33 and 0.66 quantiles of per-buyer spend."""
    from basketry.session import materialize

    totals = materialize(segments.user_totals(enriched_lines(spark, data_dir)), "user-totals")
    return _cut_row(spark, segments.spend_cutpoints(totals, AMOUNT, SEGMENT_QUANTILES))


def approx_spend_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 0.33 and 0.66 quantiles of per-buyer spend (rank error 0.001)."""
    totals = segments.user_totals(enriched_lines(spark, data_dir))
    return _cut_row(spark, segments.spend_cutpoints(totals, AMOUNT, SEGMENT_QUANTILES, exact=False, accuracy=1000))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's total spend and segment."""
    segs, _ = segments.segment_users(enriched_lines(spark, data_dir))
    return segs.select("user_id", AMOUNT, "segment")


def approx_user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments from sketch-based cut points."""
    segs, _ = segments.segment_users(enriched_lines(spark, data_dir), exact=False)
    return segs.select("user_id", AMOUNT, "segment")


def segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only each buyer and their segment label."""
    return user_segments(spark, data_dir).select("user_id", "segment")


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, spend and spend range per segment."""
    segs, _ = segments.segment_users(enriched_lines(spark, data_dir))
    return segments.segment_summary(segs)


def top_categories_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three best-selling categories within each segment."""
    lines = enriched_lines(spark, data_dir)
    segs, _ = segments.segment_users(lines)
    return segments.top_categories_per_segment(lines, segs, 3)


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, lines and buyers by month, category and segment, with all coarser views."""
    lines = enriched_lines(spark, data_dir)
    segs, _ = segments.segment_users(lines)
    return segments.dashboard_totals(lines, segs)


def sync_segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers whose segment is new or changed after the cleaned lines were loaded."""
    from basketry.operators.loading import new_rows
    from basketry.session import materialize, scratch_path
    from basketry.sources.store import append_table

    stored = scratch_path(spark, "stored")
    append_table(loaded_purchases(spark, data_dir), stored)
    before = segments.stored_segments(spark.read.parquet(stored), scratch_path(spark, "segments-before"))
    batch = enriched_lines(spark, data_dir)
    append_table(materialize(new_rows(batch, spark.read.parquet(stored)), "new-rows"), stored)
    after = segments.stored_segments(spark.read.parquet(stored), scratch_path(spark, "segments-after"))
    return segments.segment_changes(before, after)


def kmeans_spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three spend clusters of buyers by one-dimensional k-means."""
    from basketry.session import materialize

    totals = materialize(segments.user_totals(enriched_lines(spark, data_dir)), "user-totals")
    out, _ = segments.kmeans_1d(totals, AMOUNT, 3)
    return out.select("user_id", AMOUNT, "cluster", "center")


# -- cohorts ------------------------------------------------------------------


def first_purchase_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's first cleaned purchase and its month."""
    return cohorts.first_purchase(cleaned_lines(spark, data_dir))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per monthly cohort."""
    return cohorts.cohort_sizes(cleaned_lines(spark, data_dir), "M")


def approx_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per monthly cohort for reports that allow an error. One row per buyer has
    to be found anyway, and counting those rows is exact and cheaper than sketching them."""
    return cohorts.cohort_sizes(cleaned_lines(spark, data_dir), "M")


def cohort_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned line with its buyer's monthly cohort and month offset."""
    out = cohorts.with_cohort(cleaned_lines(spark, data_dir), "M")
    return out.select(*PURCHASE_COLUMNS, "cohort", "period")


def cohort_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per (monthly cohort, month offset, buyer)."""
    return cohorts.cohort_activity(cleaned_lines(spark, data_dir), "M")


def retained_users_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active buyers per (monthly cohort, month offset)."""
    return cohorts.retained_users(cleaned_lines(spark, data_dir), "M")


def retention_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention by calendar day."""
    return cohorts.retention(cleaned_lines(spark, data_dir), "D")


def retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention by Monday-to-Sunday week."""
    return cohorts.retention(cleaned_lines(spark, data_dir), "W")


def retention_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention by calendar month."""
    return cohorts.retention(cleaned_lines(spark, data_dir), "M")


def retention_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention by calendar quarter."""
    return cohorts.retention(cleaned_lines(spark, data_dir), "Q")


def retention_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention by calendar year."""
    return cohorts.retention(cleaned_lines(spark, data_dir), "Y")


def approx_retention_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention for reports that allow an error; exact, as :func:`approx_cohort_sizes`."""
    return cohorts.retention(cleaned_lines(spark, data_dir), "M")


def retention_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention within each spend segment."""
    lines = enriched_lines(spark, data_dir)
    segs, _ = segments.segment_users(lines)
    return cohorts.retention_by_segment(lines, segs, "M")


def cohort_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and spend per (monthly cohort, month offset)."""
    return cohorts.cohort_revenue(enriched_lines(spark, data_dir), "M")


def retention_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention as a cohort-by-offset matrix."""
    return cohorts.retention_matrix(retention_monthly(spark, data_dir))




# -- landed lines -------------------------------------------------------------


def _drops(spark: SparkSession, data_dir: str) -> DataFrame:
    from basketry.sources.tables import purchase_drops

    return purchase_drops(spark, data_dir)


def parse_transaction_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient timestamps of landed lines with a present date field."""
    from basketry.operators import validation

    return validation.parse_dates(_drops(spark, data_dir))


def quarantine_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line the batch job rejects, with the first reason."""
    from basketry.operators import validation

    return validation.quarantine(_drops(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unparseable field counts per data column of landed lines."""
    from basketry.operators import validation

    return validation.missing_value_profile(_drops(spark, data_dir))


def late_arrivals_per_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and undated lines per monthly drop."""
    from basketry.operators import validation

    return validation.late_arrivals(_drops(spark, data_dir))


def repeated_lines_across_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines repeating an earlier landed line, per monthly drop."""
    from basketry.operators import validation

    return validation.repeated_lines(_drops(spark, data_dir))


# -- outputs ------------------------------------------------------------------


def write_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five reports as tables, replacing earlier ones, and return the manifest."""
    from basketry.plans.reports import build_reports, write_reports
    from basketry.session import materialize, scratch_path

    lines = materialize(enriched_lines(spark, data_dir), "cleaned-lines")
    return write_reports(build_reports(lines), scratch_path(spark, "reports"))


def enrich_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines with amounts; the five reports are written from the same rows."""
    from basketry.plans.reports import build_reports, write_reports
    from basketry.session import materialize, scratch_path

    lines = materialize(enriched_lines(spark, data_dir), "cleaned-lines")
    write_reports(build_reports(lines), scratch_path(spark, "reports"))
    return lines


def export_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines written as a CSV folder and read back."""
    from basketry.schema import STORED_COLUMNS
    from basketry.session import scratch_path
    from basketry.sources.csv import read_exported_csv, write_csv

    path = scratch_path(spark, "cleaned-csv")
    lines = enriched_lines(spark, data_dir).select(*STORED_COLUMNS)
    write_csv(lines, path)
    return read_exported_csv(spark, path)


def stored_table_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored purchases table read back in full from its file table."""
    from basketry.sources.store import TableTarget
    from basketry.sources.store import read_table as read_stored
    from basketry.sources.tables import table_path

    return read_stored(spark, TableTarget(path=table_path(data_dir, "loaded_purchases")))


def reports_from_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five reports over everything loaded so far, written as tables and read back as one.

    Stored amounts are taken as they are and rows appended twice count twice. A
    missing amount adds nothing; a row without a buyer, date or category is left
    out of the reports that need it.
    """
    from basketry.plans.reports import build_reports, one_table, write_reports
    from basketry.session import scratch_path

    root = scratch_path(spark, "stored-table-reports")
    write_reports(build_reports(loaded_purchases(spark, data_dir)), root)
    return one_table(spark, root)


def reconcile_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, which cleaned lines never reached the stored table and which stored rows are surplus."""
    from basketry.operators.loading import reconcile

    return reconcile(enriched_lines(spark, data_dir), loaded_purchases(spark, data_dir))


#: Months whose lines were corrected at the source after they had been loaded.
RESTATED_MONTHS = (date(2023, 3, 1), date(2023, 4, 1))


def restate_stored_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table, laid out by month, after its corrected months were loaded anew."""
    from basketry.operators.loading import month_of, restate_months
    from basketry.session import scratch_path

    path = scratch_path(spark, "stored-by-month")
    loaded_purchases(spark, data_dir).withColumn("month", month_of()).write.partitionBy("month").parquet(path)
    restate_months(path, enriched_lines(spark, data_dir), RESTATED_MONTHS)
    return spark.read.parquet(path).drop("month")


def erase_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the accounts that asked for it from stored purchases and landed text, and count what went per account."""
    from basketry.functions.text import parse_integer
    from basketry.operators.erasure import erase_accounts
    from basketry.operators.loading import month_of
    from basketry.operators.validation import drop_month
    from basketry.session import scratch_path

    stored, landed = scratch_path(spark, "stored-by-month"), scratch_path(spark, "landed-by-month")
    loaded_purchases(spark, data_dir).withColumn("month", month_of()).write.partitionBy("month").parquet(stored)
    _drops(spark, data_dir).withColumn("month", drop_month()).write.partitionBy("month").parquet(landed)
    tables = {"stored_rows": (stored, "month", F.col("user_id")), "landed_lines": (landed, "month", parse_integer("user_id"))}
    return erase_accounts(read_table(spark, data_dir, "erasure_requests"), tables)


# -- monthly runs -------------------------------------------------------------


def catch_up_monthly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after every missed monthly run over the drop files was made up for."""
    from basketry.operators.runs import catch_up
    from basketry.session import scratch_path

    return catch_up(_drops(spark, data_dir), read_table(spark, data_dir, "file_arrivals"), scratch_path(spark, "monthly-runs"))


def monthly_sales_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's sales grew from run to run as later files arrived."""
    from basketry.operators.runs import sales_as_known

    return sales_as_known(_drops(spark, data_dir), read_table(spark, data_dir, "file_arrivals"))


# -- items --------------------------------------------------------------------


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five items most often bought with each item by the same buyer on the same day."""
    from basketry.operators.baskets import companions

    return companions(cleaned_lines(spark, data_dir))


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five items to recommend next to each buyer."""
    from basketry.operators.baskets import recommend

    return recommend(cleaned_lines(spark, data_dir))


def repair_price_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices typed in cents and their corrections; all lines are written with corrected prices."""
    from basketry.operators.price_slips import mark_slips, repaired
    from basketry.session import scratch_path

    marked = mark_slips(purchase_lines(spark, data_dir))
    repaired(marked).write.parquet(scratch_path(spark, "repaired-lines"))
    return marked.where("corrected_price IS NOT NULL").select(
        "user_id", "item_id", "transaction_date", "item_price", "usual_price", "corrected_price"
    )


# -- buyers -------------------------------------------------------------------


def buyer_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer and month, what was known by then and whether they bought in the next month."""
    from basketry.operators.buyers import month_features

    return month_features(enriched_lines(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer scored from 1 to 5 on recency, frequency and spend."""
    from basketry.operators.buyers import rfm_scores as scores

    return scores(enriched_lines(spark, data_dir))


def monthly_buyer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, retained, returned and lost buyers per month."""
    from basketry.operators.buyers import monthly_flow

    return monthly_flow(cleaned_lines(spark, data_dir))


# -- models -------------------------------------------------------------------


def forecast_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales forecast for the 28 days after the last observed day."""
    from basketry.operators.models import forecast_daily_sales as forecast

    out, _ = forecast(sales.daily_sales(enriched_lines(spark, data_dir)), horizon=28)
    return out


def next_month_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's modelled chance of buying in the month after the data ends."""
    from basketry.operators.models import next_month_purchase_model as model

    scored, _ = model(enriched_lines(spark, data_dir))
    return scored


# -- data quality -------------------------------------------------------------


def hot_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers holding more than 1% of the cleaned lines, with their shares."""
    from basketry.operators.quality import hot_buyers as hot

    return hot(enriched_lines(spark, data_dir), 0.01)


def category_text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category texts that differ only by Unicode form, white space or case."""
    from basketry.operators.quality import category_variants

    return category_variants(enriched_lines(spark, data_dir))


def buyer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's sales and lines held by its top 1, 10 and 100 buyers."""
    from basketry.operators.quality import buyer_concentration as concentration

    return concentration(enriched_lines(spark, data_dir), (1, 10, 100))


def normalized_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per category after Unicode, white-space and case normalization."""
    from basketry.operators.quality import normalized_category_sales as normalized

    return normalized(enriched_lines(spark, data_dir))
