"""SQL (DuckDB dialect) stating what the named queries return.

Each constant reads the tables as views named after them (``purchase_lines``,
``purchase_drops``, ``loaded_purchases``). The test suite runs them with DuckDB
and compares the results with the Spark queries, so they are written for
clarity, not speed.
"""

from __future__ import annotations

from basketry.schema import SEGMENT_LABELS

#: Complete lines, then price outliers removed, then quantity outliers removed
#: (population deviation, inclusive bound, zero deviation keeps nothing).
CLEANED_LINES_CTE = """
complete AS (
    SELECT * FROM purchase_lines
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND item_category IS NOT NULL
      AND item_price IS NOT NULL AND quantity IS NOT NULL AND transaction_date IS NOT NULL
      AND NOT isnan(item_price)
),
price_stats AS (SELECT avg(item_price) AS m, stddev_pop(item_price) AS s FROM complete),
after_price AS (
    SELECT c.* FROM complete c, price_stats p
    WHERE p.s > 0 AND abs((c.item_price - p.m) / p.s) <= {threshold}
),
quantity_stats AS (SELECT avg(quantity) AS m, stddev_pop(quantity) AS s FROM after_price),
cleaned AS (
    SELECT a.* FROM after_price a, quantity_stats q
    WHERE q.s > 0 AND abs((a.quantity - q.m) / q.s) <= {threshold}
),
enriched AS (SELECT *, item_price * quantity AS total_amount FROM cleaned)
"""


def _with_cleaned(body: str, threshold: str = "3") -> str:
    return "WITH " + CLEANED_LINES_CTE.format(threshold=threshold).strip() + "\n" + body.strip() + "\n"


LINE_COLUMNS = "user_id, item_id, item_category, item_price, quantity, transaction_date"

DROP_INCOMPLETE_ROWS_SQL = _with_cleaned("SELECT " + LINE_COLUMNS + " FROM complete")

DEDUPLICATE_LINES_SQL = "SELECT DISTINCT " + LINE_COLUMNS + " FROM purchase_lines\n"

ZSCORE_FILTER_PRICE_SQL = _with_cleaned("SELECT " + LINE_COLUMNS + " FROM after_price")

ZSCORE_FILTER_QUANTITY_SQL = _with_cleaned(
    """
SELECT c.user_id, c.item_id, c.item_category, c.item_price, c.quantity, c.transaction_date
FROM complete c, (SELECT avg(quantity) AS m, stddev_pop(quantity) AS s FROM complete) q
WHERE q.s > 0 AND abs((c.quantity - q.m) / q.s) <= 3
"""
)

CLEANSE_PURCHASES_SQL = _with_cleaned("SELECT " + LINE_COLUMNS + " FROM cleaned")

CLEANSE_TIGHT_SQL = _with_cleaned("SELECT " + LINE_COLUMNS + " FROM cleaned", threshold="1.5")

CLEANSE_WITH_DEDUP_SQL = """
WITH complete AS (
    SELECT DISTINCT * FROM purchase_lines
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND item_category IS NOT NULL
      AND item_price IS NOT NULL AND quantity IS NOT NULL AND transaction_date IS NOT NULL
      AND NOT isnan(item_price)
),
price_stats AS (SELECT avg(item_price) AS m, stddev_pop(item_price) AS s FROM complete),
after_price AS (
    SELECT c.* FROM complete c, price_stats p WHERE p.s > 0 AND abs((c.item_price - p.m) / p.s) <= 3
),
quantity_stats AS (SELECT avg(quantity) AS m, stddev_pop(quantity) AS s FROM after_price)
SELECT a.user_id, a.item_id, a.item_category, a.item_price, a.quantity, a.transaction_date
FROM after_price a, quantity_stats q WHERE q.s > 0 AND abs((a.quantity - q.m) / q.s) <= 3
"""

ZSCORE_STATS_SQL = _with_cleaned(
    """
SELECT (SELECT count(*) FROM complete) AS rows_complete,
       p.m AS price_mean, p.s AS price_sd,
       (SELECT count(*) FROM after_price) AS rows_after_price,
       q.m AS quantity_mean, q.s AS quantity_sd,
       (SELECT count(*) FROM cleaned) AS rows_after_quantity
FROM price_stats p, quantity_stats q
"""
)

OUTLIER_ROWS_SQL = _with_cleaned(
    """
SELECT c.user_id, c.item_id, c.item_category, c.item_price, c.quantity, c.transaction_date,
       'price' AS stage, CASE WHEN p.s > 0 THEN (c.item_price - p.m) / p.s END AS z_score
FROM complete c, price_stats p
WHERE NOT (p.s > 0 AND abs((c.item_price - p.m) / p.s) <= 3)
UNION ALL
SELECT a.user_id, a.item_id, a.item_category, a.item_price, a.quantity, a.transaction_date,
       'quantity' AS stage, CASE WHEN q.s > 0 THEN (a.quantity - q.m) / q.s END AS z_score
FROM after_price a, quantity_stats q
WHERE NOT (q.s > 0 AND abs((a.quantity - q.m) / q.s) <= 3)
"""
)

LINE_AMOUNTS_SQL = _with_cleaned("SELECT " + LINE_COLUMNS + ", total_amount FROM enriched")

SPEND_PER_USER_SQL = _with_cleaned("SELECT user_id, sum(total_amount) AS total_spent FROM enriched GROUP BY user_id")

SALES_PER_DAY_SQL = _with_cleaned(
    """
SELECT CAST(transaction_date AS DATE) AS transaction_date, sum(total_amount) AS total_sales
FROM enriched GROUP BY 1 ORDER BY 1
"""
)

SALES_PER_CATEGORY_SQL = _with_cleaned(
    "SELECT item_category, sum(total_amount) AS total_amount FROM enriched GROUP BY item_category"
)

TOP_CATEGORIES_SQL = _with_cleaned(
    """
SELECT item_category, sum(total_amount) AS total_amount FROM enriched
GROUP BY item_category ORDER BY total_amount DESC, item_category ASC LIMIT 3
"""
)

MONTHLY_SALES_SQL = _with_cleaned(
    """
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, sum(total_amount) AS total_sales,
       count(*) AS lines, count(DISTINCT user_id) AS buyers
FROM enriched GROUP BY 1
"""
)

CATEGORY_SALES_PER_MONTH_SQL = _with_cleaned(
    """
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, item_category,
       sum(total_amount) AS total_amount, count(*) AS lines
FROM enriched GROUP BY 1, 2
"""
)

SPEND_PER_USER_PER_MONTH_SQL = _with_cleaned(
    """
SELECT user_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       sum(total_amount) AS total_spent, count(*) AS lines
FROM enriched GROUP BY 1, 2
"""
)

DAILY_SALES_RUNNING_TOTAL_SQL = _with_cleaned(
    """
SELECT transaction_date, total_sales,
       sum(total_sales) OVER (ORDER BY transaction_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM (SELECT CAST(transaction_date AS DATE) AS transaction_date, sum(total_amount) AS total_sales
      FROM enriched GROUP BY 1)
ORDER BY transaction_date
"""
)

NEW_VS_RETURNING_DAILY_SALES_SQL = _with_cleaned(
    """
, days AS (
    SELECT user_id, CAST(transaction_date AS DATE) AS day, sum(total_amount) AS sales
    FROM enriched GROUP BY 1, 2
), tagged AS (
    SELECT *, day = min(day) OVER (PARTITION BY user_id) AS is_new FROM days
)
SELECT day AS transaction_date,
       count(*) FILTER (WHERE is_new) AS new_buyers,
       count(*) FILTER (WHERE NOT is_new) AS returning_buyers,
       coalesce(sum(sales) FILTER (WHERE is_new), 0) AS new_sales,
       coalesce(sum(sales) FILTER (WHERE NOT is_new), 0) AS returning_sales
FROM tagged GROUP BY 1
"""
)

STORED_TABLE_DAILY_SALES_SQL = """
SELECT CAST(transaction_date AS DATE) AS transaction_date, count(*) AS lines,
       coalesce(sum(CASE WHEN NOT isnan(total_amount) THEN total_amount END), 0) AS total_sales
FROM loaded_purchases WHERE transaction_date IS NOT NULL GROUP BY 1
"""

_TOTALS = """
, totals AS (SELECT user_id, sum(total_amount) AS total_amount FROM enriched GROUP BY user_id)
, cuts AS (SELECT count(*) AS users, quantile_cont(total_amount, 0.33) AS low_cut,
                  quantile_cont(total_amount, 0.66) AS high_cut FROM totals)
, segments AS (
    SELECT t.user_id, t.total_amount,
           CASE WHEN t.total_amount <= c.low_cut THEN 'low_spenders'
                WHEN t.total_amount <= c.high_cut THEN 'medium_spenders'
                ELSE 'high_spenders' END AS segment
    FROM totals t, cuts c
)
"""

SPEND_CUT_POINTS_SQL = _with_cleaned(_TOTALS + "SELECT users, low_cut, high_cut FROM cuts")

USER_SEGMENTS_SQL = _with_cleaned(_TOTALS + "SELECT user_id, total_amount, segment FROM segments")

SEGMENT_LABELS_SQL = _with_cleaned(_TOTALS + "SELECT user_id, segment FROM segments")

SEGMENT_SUMMARY_SQL = _with_cleaned(
    _TOTALS
    + """
SELECT segment, count(*) AS users, sum(total_amount) AS total_amount,
       min(total_amount) AS min_total, max(total_amount) AS max_total
FROM segments GROUP BY segment
"""
)

TOP_CATEGORIES_PER_SEGMENT_SQL = _with_cleaned(
    _TOTALS
    + """
, per_segment AS (
    SELECT s.segment, e.item_category, sum(e.total_amount) AS total_amount
    FROM enriched e JOIN segments s USING (user_id) GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY segment ORDER BY total_amount DESC, item_category ASC) AS rank
    FROM per_segment
)
SELECT segment, rank, item_category, total_amount FROM ranked WHERE rank <= 3
"""
)

# Period start and offset per grain, as DuckDB expressions over columns p (a
# line's period start) and c (the cohort's).
_GRAIN_SQL = {
    "D": ("CAST(transaction_date AS DATE)", "(p - c)"),
    "W": ("CAST(date_trunc('week', transaction_date) AS DATE)", "((p - c) // 7)"),
    "M": (
        "CAST(date_trunc('month', transaction_date) AS DATE)",
        "(12 * (year(p) - year(c)) + month(p) - month(c))",
    ),
    "Q": (
        "CAST(date_trunc('quarter', transaction_date) AS DATE)",
        "(4 * (year(p) - year(c)) + quarter(p) - quarter(c))",
    ),
    "Y": ("CAST(date_trunc('year', transaction_date) AS DATE)", "(year(p) - year(c))"),
}


def _activity(grain: str, source: str = "cleaned") -> str:
    start, offset = _GRAIN_SQL[grain]
    return f"""
, lines_p AS (SELECT *, {start} AS p FROM {source})
, firsts AS (SELECT user_id, min(p) AS c FROM lines_p GROUP BY user_id)
, act AS (
    SELECT l.*, f.c AS cohort, CAST({offset} AS BIGINT) AS period
    FROM lines_p l JOIN firsts f USING (user_id)
)
"""


def _retention(grain: str) -> str:
    return _with_cleaned(
        _activity(grain)
        + """
, retained AS (SELECT cohort, period, count(DISTINCT user_id) AS retained_users FROM act GROUP BY 1, 2)
, sizes AS (SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM act GROUP BY 1)
SELECT r.cohort, r.period, r.retained_users, s.cohort_size,
       CAST(r.retained_users AS DOUBLE) / s.cohort_size * 100 AS retention_rate
FROM retained r JOIN sizes s USING (cohort)
"""
    )


RETENTION_DAILY_SQL = _retention("D")
RETENTION_WEEKLY_SQL = _retention("W")
RETENTION_MONTHLY_SQL = _retention("M")
RETENTION_QUARTERLY_SQL = _retention("Q")
RETENTION_YEARLY_SQL = _retention("Y")

RETAINED_USERS_MONTHLY_SQL = _with_cleaned(
    _activity("M") + "SELECT cohort, period, count(DISTINCT user_id) AS retained_users FROM act GROUP BY 1, 2"
)

COHORT_SIZES_SQL = _with_cleaned(
    """
, firsts AS (SELECT user_id, CAST(date_trunc('month', min(transaction_date)) AS DATE) AS cohort
             FROM cleaned GROUP BY user_id)
SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort
"""
)

FIRST_PURCHASE_PER_USER_SQL = _with_cleaned(
    """
SELECT user_id, min(transaction_date) AS first_purchase,
       CAST(date_trunc('month', min(transaction_date)) AS DATE) AS cohort_month
FROM cleaned GROUP BY user_id
"""
)

COHORT_ASSIGNMENT_SQL = _with_cleaned(
    _activity("M") + "SELECT " + LINE_COLUMNS + ", cohort, period FROM act"
)

COHORT_PURCHASE_COUNTS_SQL = _with_cleaned(
    _activity("M") + "SELECT cohort, period, user_id, count(*) AS purchase_count FROM act GROUP BY 1, 2, 3"
)

COHORT_REVENUE_MONTHLY_SQL = _with_cleaned(
    _activity("M", "enriched")
    + "SELECT cohort, period, count(*) AS lines, sum(total_amount) AS total_amount FROM act GROUP BY 1, 2"
)

RETENTION_BY_SEGMENT_SQL = _with_cleaned(
    _TOTALS
    + _activity("M", "enriched")
    + """
, seg_act AS (SELECT a.*, s.segment FROM act a JOIN segments s USING (user_id))
, retained AS (SELECT segment, cohort, period, count(DISTINCT user_id) AS retained_users FROM seg_act GROUP BY 1, 2, 3)
, sizes AS (SELECT segment, cohort, count(DISTINCT user_id) AS cohort_size FROM seg_act GROUP BY 1, 2)
SELECT r.segment, r.cohort, r.period, r.retained_users, s.cohort_size,
       CAST(r.retained_users AS DOUBLE) / s.cohort_size * 100 AS retention_rate
FROM retained r JOIN sizes s USING (segment, cohort)
"""
)


# -- landed lines -------------------------------------------------------------

#: Missing-value tokens as a SQL list (the same tokens as basketry.schema).
_TOKENS = "('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN {_TOKENS})"


def _int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"


def _dec(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({c} AS DOUBLE) END"


def _ts(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?)?') "
        f"THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END"
    )


_ANY_MISSING = " OR ".join(
    _missing(c) for c in ("user_id", "item_id", "item_category", "item_price", "quantity", "transaction_date")
)
_BAD_NUMBER = " OR ".join(
    [f"({_int(c)}) IS NULL" for c in ("user_id", "item_id", "quantity")] + [f"({_dec('item_price')}) IS NULL"]
)
_REASON = (
    f"CASE WHEN {_ANY_MISSING} THEN 'missing_field' WHEN {_BAD_NUMBER} THEN 'bad_number' "
    f"WHEN ({_ts('transaction_date')}) IS NULL THEN 'bad_date' END"
)

PARSE_TRANSACTION_DATES_SQL = f"""
SELECT drop_file, line_no, {_ts('transaction_date')} AS transaction_date
FROM purchase_drops WHERE NOT {_missing('transaction_date')}
"""

QUARANTINE_INVALID_LINES_SQL = f"""
SELECT drop_file, line_no, reason, raw_line FROM (
    SELECT drop_file, line_no, {_REASON} AS reason,
           concat_ws(',', coalesce(user_id, ''), coalesce(item_id, ''), coalesce(item_category, ''),
                     coalesce(item_price, ''), coalesce(quantity, ''), coalesce(transaction_date, '')) AS raw_line
    FROM purchase_drops
) WHERE reason IS NOT NULL
"""


def _profile_row(c: str, parser: str | None) -> str:
    bad = f"count(*) FILTER (WHERE NOT {_missing(c)} AND ({parser}) IS NULL)" if parser else "0"
    return (
        f"SELECT '{c}' AS column_name, count(*) AS lines, count(*) FILTER (WHERE {_missing(c)}) AS missing, "
        f"CAST({bad} AS BIGINT) AS unparseable FROM purchase_drops"
    )


MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    [
        _profile_row("user_id", _int("user_id")),
        _profile_row("item_id", _int("item_id")),
        _profile_row("item_category", None),
        _profile_row("item_price", _dec("item_price")),
        _profile_row("quantity", _int("quantity")),
        _profile_row("transaction_date", _ts("transaction_date")),
    ]
)

_DROP_MONTH = "CAST(regexp_extract(drop_file, '(^|/)([0-9]{4}-[0-9]{2})/[^/]*$', 2) || '-01' AS DATE)"

LATE_ARRIVALS_PER_DROP_SQL = f"""
SELECT drop_month, count(*) AS lines,
       count(*) FILTER (WHERE m < drop_month) AS late_lines,
       count(*) FILTER (WHERE m IS NULL) AS undated_lines
FROM (
    SELECT {_DROP_MONTH} AS drop_month,
           CAST(date_trunc('month', CASE WHEN NOT {_missing('transaction_date')} THEN {_ts('transaction_date')} END) AS DATE) AS m
    FROM purchase_drops
) GROUP BY drop_month
"""

REPEATED_LINES_ACROSS_DROPS_SQL = f"""
SELECT drop_month, count(*) AS lines, count(*) FILTER (WHERE rn > 1) AS repeated_lines
FROM (
    SELECT {_DROP_MONTH} AS drop_month,
           row_number() OVER (PARTITION BY user_id, item_id, item_category, item_price, quantity, transaction_date
                              ORDER BY drop_file, line_no) AS rn
    FROM purchase_drops
) GROUP BY drop_month
"""

#: Typed landed lines (missing tokens and unparseable text as null).
TYPED_DROPS_CTE = f"""
typed AS (
    SELECT drop_file, line_no,
           CASE WHEN NOT {_missing('user_id')} THEN {_int('user_id')} END AS user_id,
           CASE WHEN NOT {_missing('item_id')} THEN {_int('item_id')} END AS item_id,
           CASE WHEN NOT {_missing('item_category')} THEN item_category END AS item_category,
           CASE WHEN NOT {_missing('item_price')} THEN {_dec('item_price')} END AS item_price,
           CASE WHEN NOT {_missing('quantity')} THEN {_int('quantity')} END AS quantity,
           CASE WHEN NOT {_missing('transaction_date')} THEN {_ts('transaction_date')} END AS transaction_date
    FROM purchase_drops
),
valid AS (
    SELECT * FROM typed
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND item_category IS NOT NULL
      AND item_price IS NOT NULL AND quantity IS NOT NULL AND transaction_date IS NOT NULL
)
"""

STORED_TABLE_READ_BACK_SQL = "SELECT * FROM loaded_purchases\n"

WRITE_REPORT_TABLES_SQL = f"""
SELECT 'spend_per_user' AS report, (SELECT count(*) FROM ({SPEND_PER_USER_SQL})) AS row_count
UNION ALL SELECT 'sales_per_day', (SELECT count(*) FROM ({SALES_PER_DAY_SQL}))
UNION ALL SELECT 'top_categories', (SELECT count(*) FROM ({TOP_CATEGORIES_SQL}))
UNION ALL SELECT 'user_segments', (SELECT count(*) FROM ({USER_SEGMENTS_SQL}))
UNION ALL SELECT 'retention_monthly', (SELECT count(*) FROM ({RETENTION_MONTHLY_SQL}))
"""

HOT_BUYERS_SQL = _with_cleaned(
    """
, per_user AS (SELECT user_id, count(*) AS lines, sum(total_amount) AS total_spent FROM enriched GROUP BY user_id)
, totals AS (SELECT sum(lines) AS n, sum(total_spent) AS s FROM per_user)
SELECT user_id, lines, CAST(lines AS DOUBLE) / n AS line_share, total_spent, total_spent / s AS spend_share
FROM per_user, totals WHERE lines > 0.01 * n
"""
)

BUYER_CONCENTRATION_SQL = _with_cleaned(
    """
, per_buyer AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, user_id,
           sum(total_amount) AS sales, count(*) AS lines
    FROM enriched GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY sales DESC, user_id ASC) AS rank FROM per_buyer
)
SELECT month, count(*) AS buyers, sum(sales) AS total_sales, sum(lines) AS lines,
       sum(sales) FILTER (WHERE rank <= 1) / sum(sales) AS top1_sales_share,
       sum(sales) FILTER (WHERE rank <= 10) / sum(sales) AS top10_sales_share,
       sum(sales) FILTER (WHERE rank <= 100) / sum(sales) AS top100_sales_share,
       CAST(sum(lines) FILTER (WHERE rank <= 1) AS DOUBLE) / sum(lines) AS top1_line_share,
       CAST(sum(lines) FILTER (WHERE rank <= 10) AS DOUBLE) / sum(lines) AS top10_line_share,
       CAST(sum(lines) FILTER (WHERE rank <= 100) AS DOUBLE) / sum(lines) AS top100_line_share
FROM ranked GROUP BY month
"""
)

RFM_SCORES_SQL = _with_cleaned(
    """
, per_user AS (
    SELECT user_id, max(CAST(transaction_date AS DATE)) AS last_day,
           count(DISTINCT CAST(transaction_date AS DATE)) AS purchase_days, round(sum(total_amount), 2) AS total_amount
    FROM enriched GROUP BY user_id
), measured AS (
    SELECT user_id, (SELECT max(last_day) FROM per_user) - last_day AS recency_days, purchase_days, total_amount,
           (SELECT count(*) FROM per_user) AS n
    FROM per_user
), counted AS (
    SELECT *, count(*) OVER (ORDER BY recency_days DESC) AS r, count(*) OVER (ORDER BY purchase_days) AS f,
           count(*) OVER (ORDER BY total_amount) AS s
    FROM measured
)
SELECT user_id, recency_days, purchase_days, total_amount, (5 * r + n - 1) // n AS recency_score,
       (5 * f + n - 1) // n AS frequency_score, (5 * s + n - 1) // n AS spend_score
FROM counted
"""
)

MONTHLY_BUYER_FLOW_SQL = _with_cleaned(
    """
, act AS (SELECT DISTINCT user_id, CAST(date_trunc('month', transaction_date) AS DATE) AS m FROM cleaned)
, months AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS month FROM act)
, firsts AS (SELECT user_id, min(m) AS first FROM act GROUP BY user_id)
, was AS (SELECT user_id, CAST(m + INTERVAL 1 MONTH AS DATE) AS m FROM act)
, here AS (
    SELECT a.m AS month, count(*) AS active, count_if(a.m = f.first) AS new, count(w.m) AS retained
    FROM act a JOIN firsts f USING (user_id) LEFT JOIN was w ON w.user_id = a.user_id AND w.m = a.m GROUP BY 1
), gone AS (SELECT m AS month, count(*) AS lost FROM was ANTI JOIN act USING (user_id, m) GROUP BY 1)
SELECT month, coalesce(active, 0) AS active_buyers, coalesce(new, 0) AS new_buyers, coalesce(retained, 0) AS retained_buyers,
       coalesce(active - new - retained, 0) AS returned_buyers, coalesce(lost, 0) AS lost_buyers
FROM months LEFT JOIN here USING (month) LEFT JOIN gone USING (month)
"""
)

RECONCILE_STORED_TABLE_SQL = _with_cleaned(
    """
, sides AS (
    SELECT user_id, item_id, item_category, item_price, quantity, transaction_date, total_amount, 1 AS a, 0 AS b FROM enriched
    UNION ALL
    SELECT user_id, item_id, item_category, item_price, quantity, transaction_date, total_amount, 0, 1 FROM loaded_purchases
), copies AS (
    SELECT transaction_date, sum(a) AS a, sum(b) AS b FROM sides
    GROUP BY user_id, item_id, item_category, item_price, quantity, transaction_date, total_amount
)
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, sum(a) AS batch_lines, sum(b) AS stored_rows,
       sum(least(a, b)) AS matched_rows, sum(greatest(a - b, 0)) AS unstored_lines, sum(greatest(b - a, 0)) AS surplus_rows
FROM copies GROUP BY 1
"""
)

RESTATE_STORED_MONTHS_SQL = _with_cleaned(
    """
SELECT user_id, item_id, item_category, item_price, quantity, transaction_date, total_amount FROM loaded_purchases
WHERE (transaction_date >= '2023-03-01' AND transaction_date < '2023-05-01') IS NOT TRUE
UNION ALL
SELECT user_id, item_id, item_category, item_price, quantity, transaction_date, total_amount FROM enriched
WHERE transaction_date >= '2023-03-01' AND transaction_date < '2023-05-01'
"""
)

REPORTS_FROM_STORED_TABLE_SQL = """
WITH stored AS (
    SELECT user_id, item_category, transaction_date, CASE WHEN isnan(total_amount) THEN 0 ELSE coalesce(total_amount, 0) END AS amount
    FROM loaded_purchases
), spend AS (SELECT user_id, sum(amount) AS amount FROM stored WHERE user_id IS NOT NULL GROUP BY 1)
, cuts AS (SELECT quantile_cont(amount, 0.33) AS low, quantile_cont(amount, 0.66) AS high FROM spend)
, best AS (
    SELECT item_category, sum(amount) AS amount FROM stored WHERE item_category IS NOT NULL
    GROUP BY 1 ORDER BY amount DESC, item_category LIMIT 3
), act AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', transaction_date) AS DATE) AS m FROM stored
    WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL
), periods AS (SELECT user_id, m, min(m) OVER (PARTITION BY user_id) AS cohort FROM act)
, retained AS (SELECT cohort, date_diff('month', cohort, m) AS period, count(*) AS users FROM periods GROUP BY 1, 2)
, nothing AS (
    SELECT CAST(NULL AS BIGINT) AS user_id, CAST(NULL AS DATE) AS transaction_date, CAST(NULL AS VARCHAR) AS item_category,
           CAST(NULL AS VARCHAR) AS segment, CAST(NULL AS DATE) AS cohort, CAST(NULL AS BIGINT) AS period,
           CAST(NULL AS BIGINT) AS retained_users, CAST(NULL AS BIGINT) AS cohort_size, CAST(NULL AS DOUBLE) AS amount,
           CAST(NULL AS DOUBLE) AS retention_rate
)
SELECT '' AS report, * FROM nothing WHERE false
UNION ALL BY NAME SELECT 'spend_per_user' AS report, user_id, amount FROM spend
UNION ALL BY NAME
SELECT 'sales_per_day' AS report, CAST(transaction_date AS DATE) AS transaction_date, sum(amount) AS amount
FROM stored WHERE transaction_date IS NOT NULL GROUP BY 2
UNION ALL BY NAME SELECT 'top_categories' AS report, item_category, amount FROM best
UNION ALL BY NAME
SELECT 'user_segments' AS report, user_id, amount,
       CASE WHEN amount <= low THEN '{0}' WHEN amount <= high THEN '{1}' ELSE '{2}' END AS segment
FROM spend, cuts
UNION ALL BY NAME
SELECT 'retention_monthly' AS report, cohort, period, users AS retained_users,
       first_value(users) OVER (PARTITION BY cohort ORDER BY period) AS cohort_size,
       CAST(users AS DOUBLE) / first_value(users) OVER (PARTITION BY cohort ORDER BY period) * 100 AS retention_rate
FROM retained
""".format(*SEGMENT_LABELS)

#: The run that takes each drop file: the first of the month after its first arrival.
_RUNS_CTE = """
runs AS (
    SELECT drop_file, CAST(date_trunc('month', min(arrived_at)) + INTERVAL 1 MONTH AS DATE) AS run_date
    FROM file_arrivals WHERE arrived_at IS NOT NULL GROUP BY drop_file
)"""

MONTHLY_SALES_AS_KNOWN_SQL = f"""
WITH {TYPED_DROPS_CTE.strip()}, {_RUNS_CTE.strip()},
new AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS sales_month, run_date,
           count(*) AS new_lines, sum(item_price * quantity) AS new_sales
    FROM valid JOIN runs USING (drop_file) GROUP BY ALL
)
SELECT a.sales_month, a.run_date, a.new_lines, a.new_sales,
       CAST(sum(b.new_lines) AS BIGINT) AS lines_to_date, sum(b.new_sales) AS sales_to_date
FROM new a JOIN new b ON a.sales_month = b.sales_month AND b.run_date <= a.run_date
GROUP BY ALL
"""

CATCH_UP_MONTHLY_RUNS_SQL = f"""
WITH {TYPED_DROPS_CTE.strip()}, {_RUNS_CTE.strip()},
lines AS (SELECT v.*, run_date FROM valid v JOIN runs USING (drop_file)),
price AS (SELECT run_date, avg(item_price) AS m, stddev_pop(item_price) AS s FROM lines GROUP BY run_date),
priced AS (SELECT l.* FROM lines l JOIN price USING (run_date) WHERE s > 0 AND abs((item_price - m) / s) <= 3),
amount AS (SELECT run_date, avg(quantity) AS m, stddev_pop(quantity) AS s FROM priced GROUP BY run_date),
cleaned AS (SELECT p.* FROM priced p JOIN amount USING (run_date) WHERE s > 0 AND abs((quantity - m) / s) <= 3),
taken AS (
    SELECT run_date, count(DISTINCT drop_file) AS files, count(*) AS landed_lines
    FROM purchase_drops JOIN runs USING (drop_file) GROUP BY run_date
)
SELECT run_date, files, landed_lines,
       landed_lines - (SELECT count(*) FROM lines l WHERE l.run_date = t.run_date) AS rejected_lines,
       (SELECT count(*) FROM lines l WHERE l.run_date = t.run_date)
           - (SELECT count(*) FROM cleaned c WHERE c.run_date = t.run_date) AS outlier_lines,
       (SELECT count(*) FROM cleaned c WHERE c.run_date = t.run_date) AS appended_lines,
       coalesce((SELECT sum(item_price * quantity) FROM cleaned c WHERE c.run_date = t.run_date), 0) AS total_amount
FROM taken t
"""

ERASE_BUYERS_SQL = f"""
WITH accounts AS (SELECT DISTINCT user_id FROM erasure_requests WHERE user_id IS NOT NULL),
stored AS (SELECT user_id, count(*) AS n FROM loaded_purchases GROUP BY user_id),
landed AS (SELECT {_int('user_id')} AS user_id, count(*) AS n FROM purchase_drops GROUP BY 1)
SELECT user_id, coalesce(s.n, 0) AS stored_rows, coalesce(l.n, 0) AS landed_lines
FROM accounts LEFT JOIN stored s USING (user_id) LEFT JOIN landed l USING (user_id)
"""

BOUGHT_TOGETHER_SQL = _with_cleaned(
    """
, bought AS (SELECT DISTINCT user_id, CAST(transaction_date AS DATE) AS day, item_id FROM cleaned),
pairs AS (
    SELECT a.item_id, b.item_id AS companion_id, count(*) AS baskets_together
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.day = b.day AND a.item_id <> b.item_id GROUP BY ALL
),
ranked AS (SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY baskets_together DESC, companion_id) AS rank, companion_id, baskets_together FROM pairs)
SELECT item_id, rank, companion_id, baskets_together,
       baskets_together / (SELECT count(*) FROM bought b WHERE b.item_id = r.item_id) AS share
FROM ranked r WHERE rank <= 5
"""
)

RECOMMEND_ITEMS_SQL = f"""
WITH companions AS ({BOUGHT_TOGETHER_SQL}),
{CLEANED_LINES_CTE.format(threshold="3").strip()},
held AS (SELECT DISTINCT user_id, item_id FROM cleaned),
candidates AS (
    SELECT user_id, companion_id AS item_id, count(*) AS supporting_items,
           CAST(sum(baskets_together) AS BIGINT) AS baskets_together
    FROM held JOIN companions USING (item_id) GROUP BY ALL
)
SELECT user_id, row_number() OVER best AS rank, item_id, supporting_items, baskets_together
FROM candidates ANTI JOIN held USING (user_id, item_id)
WINDOW best AS (PARTITION BY user_id ORDER BY supporting_items DESC, baskets_together DESC, item_id)
QUALIFY rank <= 5
"""

REPAIR_PRICE_SLIPS_SQL = """
WITH usual AS (
    SELECT item_id, median(item_price) AS usual_price FROM purchase_lines
    WHERE item_id IS NOT NULL AND isfinite(item_price) GROUP BY item_id
)
SELECT user_id, item_id, transaction_date, item_price, usual_price, item_price / 100 AS corrected_price
FROM purchase_lines JOIN usual USING (item_id)
WHERE usual_price > 0 AND isfinite(item_price) AND item_price >= 50 * usual_price
"""

BUYER_MONTH_FEATURES_SQL = _with_cleaned(
    """
, bought AS (
    SELECT user_id, item_id, date_trunc('month', transaction_date) AS m, sum(total_amount) AS amount FROM enriched GROUP BY ALL
)
, months AS (
    SELECT user_id, unnest(generate_series(min(m), (SELECT max(m) FROM bought), INTERVAL 1 MONTH)) AS m FROM bought GROUP BY user_id
)
SELECT g.user_id, CAST(g.m AS DATE) AS month, count(DISTINCT b.m) FILTER (b.m <= g.m) AS active_months,
       date_diff('month', max(b.m) FILTER (b.m <= g.m), g.m) AS months_since_purchase,
       round(coalesce(sum(b.amount) FILTER (b.m BETWEEN g.m - INTERVAL 2 MONTH AND g.m), 0), 2) AS amount_3_months,
       count(DISTINCT b.item_id) FILTER (b.m BETWEEN g.m - INTERVAL 11 MONTH AND g.m) AS items_12_months,
       CASE WHEN g.m < (SELECT max(m) FROM bought) THEN bool_or(b.m = g.m + INTERVAL 1 MONTH) END AS bought_next_month
FROM months g JOIN bought b USING (user_id) GROUP BY g.user_id, g.m
"""
)

EXPLAIN_SALES_CHANGE_SQL = _with_cleaned(
    """
, sold AS (
    SELECT item_id, date_trunc('month', transaction_date) AS m, sum(total_amount) AS a, sum(quantity) AS q FROM enriched GROUP BY ALL
)
, months AS (SELECT unnest(generate_series(min(m) + INTERVAL 1 MONTH, max(m), INTERVAL 1 MONTH)) AS m FROM sold)
, pairs AS (
    SELECT m, coalesce(n.a, 0) AS a1, coalesce(n.q, 0) AS q1, coalesce(p.a, 0) AS a0, coalesce(p.q, 0) AS q0
    FROM (SELECT m, item_id FROM months, (SELECT DISTINCT item_id FROM sold)) k
    LEFT JOIN sold n USING (item_id, m) LEFT JOIN sold p ON p.item_id = k.item_id AND p.m = k.m - INTERVAL 1 MONTH
)
SELECT CAST(m AS DATE) AS month, round(round(sum(a1) * 1e6) / 1e4) / 100 AS total_sales,
       round(round(sum(a1 - a0) * 1e6) / 1e4) / 100 AS sales_change,
       round(round(coalesce(sum((q1 - q0) * a0 / q0) FILTER (q0 > 0 AND q1 > 0), 0) * 1e6) / 1e4) / 100 AS volume_effect,
       round(round(coalesce(sum(a1 - q1 * a0 / q0) FILTER (q0 > 0 AND q1 > 0), 0) * 1e6) / 1e4) / 100 AS price_effect,
       round(round(coalesce(sum(a1 - a0) FILTER (NOT (q0 > 0 AND q1 > 0)), 0) * 1e6) / 1e4) / 100 AS range_effect
FROM pairs GROUP BY m
"""
)

DASHBOARD_TOTALS_SQL = _with_cleaned(
    _TOTALS
    + """
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, item_category, segment,
       round(sum(e.total_amount), 2) AS total_amount, count(*) AS lines, count(DISTINCT user_id) AS buyers
FROM enriched e JOIN segments USING (user_id)
GROUP BY CUBE (1, 2, 3) HAVING count(*) > 0
"""
)

_STORED_ROWS = LINE_COLUMNS + ", total_amount"


def _stored_segments(table: str) -> str:
    low, medium, high = SEGMENT_LABELS
    return f"""
{table}_totals AS (
    SELECT user_id, round(coalesce(sum(total_amount) FILTER (NOT isnan(total_amount)), 0), 2) AS total
    FROM {table} WHERE user_id IS NOT NULL GROUP BY user_id
),
{table}_segments AS (
    SELECT user_id, total, CASE WHEN total <= (SELECT quantile_cont(total, 0.33) FROM {table}_totals) THEN '{low}'
        WHEN total <= (SELECT quantile_cont(total, 0.66) FROM {table}_totals) THEN '{medium}' ELSE '{high}' END AS segment
    FROM {table}_totals
)"""


#: ``EXCEPT ALL`` leaves each cleaned row as often as the stored table lacks it.
SYNC_SEGMENT_CHANGES_SQL = _with_cleaned(
    f"""
, old AS (SELECT {_STORED_ROWS} FROM loaded_purchases)
, new AS (SELECT * FROM old UNION ALL (SELECT {_STORED_ROWS} FROM enriched EXCEPT ALL SELECT * FROM old))
, {_stored_segments("old")}, {_stored_segments("new")}
SELECT user_id, o.segment AS old_segment, n.segment AS new_segment, o.total AS old_total, n.total AS new_total
FROM new_segments n LEFT JOIN old_segments o USING (user_id)
WHERE o.segment IS DISTINCT FROM n.segment
"""
)
