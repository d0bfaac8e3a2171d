"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each statement runs over the raw tables registered as views under their table
names (``sheet_2009_2010``, ``sheet_2010_2011``, ``customer_scores``,
``model_params``, ...). They are written independently of the Spark code -
window functions and plain aggregates instead of the distributed helpers - and
the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from retentio.functions.text import WHITESPACE_CHARS

_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE_CHARS)


def _strip(expr: str) -> str:
    return f"trim(CAST({expr} AS VARCHAR), {_WS})"


def _customer_from_text(expr: str) -> str:
    t = _strip(expr)
    d = f"TRY_CAST({t} AS DOUBLE)"
    return (
        f"CASE WHEN {t} IS NULL THEN NULL "
        f"WHEN {d} IS NOT NULL AND NOT isnan({d}) AND NOT isinf({d}) THEN CAST(CAST(trunc({d}) AS HUGEINT) AS VARCHAR) "
        f"WHEN {d} IS NOT NULL AND isnan({d}) THEN NULL "
        f"WHEN {t} = '' OR lower({t}) = 'nan' THEN NULL ELSE {t} END"
    )


def _ratio(num: str, den: str, scale: int) -> str:
    """round(num / den, scale) with exact ties to even, for non-negative integer expressions."""
    a = f"(CAST({num} AS HUGEINT) * {10 ** scale})"
    b = f"CAST({den} AS HUGEINT)"
    q = f"({a} // {b})"
    r = f"({a} % {b})"
    return (
        f"(CAST(CASE WHEN 2 * {r} > {b} THEN {q} + 1 WHEN 2 * {r} < {b} THEN {q} ELSE {q} + ({q} % 2) END AS DOUBLE) / {10 ** scale})"
    )


def _units(dec: str) -> str:
    """A DECIMAL(.., 4) amount as whole ten-thousandths."""
    return f"CAST(({dec}) * 10000 AS HUGEINT)"


_TS_TEXT = _strip("invoice_date")

# Typed, flagged lines of both extracts (input order: first extract, then line_no).
ANNOTATED_LINES_CTE = f"""
typed AS (
    SELECT 'Year 2009-2010' AS sheet_source, 0 AS source_index, CAST(line_no AS BIGINT) AS line_no,
        {_strip('invoice')} AS invoice_id,
        {_strip('stock_code')} AS stock_code,
        {_strip("coalesce(description, '')")} AS description,
        CAST(quantity AS BIGINT) AS quantity,
        CASE WHEN regexp_full_match({_TS_TEXT}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
             THEN try_strptime({_TS_TEXT}, '%Y-%m-%d %H:%M:%S') END AS transaction_date,
        CASE WHEN isnan(price) THEN NULL ELSE price END AS unit_price,
        CASE WHEN customer_id IS NULL OR isnan(customer_id) THEN NULL
             ELSE CAST(CAST(trunc(customer_id) AS HUGEINT) AS VARCHAR) END AS customer_id,
        {_strip("coalesce(country, 'Unknown')")} AS country
    FROM sheet_2009_2010
    UNION ALL
    SELECT 'Year 2010-2011', 1, CAST(line_no AS BIGINT),
        {_strip('invoice')}, {_strip('stockcode')}, {_strip("coalesce(description, '')")},
        CAST(quantity AS BIGINT), CAST(invoicedate AS TIMESTAMP),
        CASE WHEN isnan(UnitPrice) THEN NULL ELSE UnitPrice END,
        {_customer_from_text('CustomerID')},
        {_strip("coalesce(country, 'Unknown')")}
    FROM sheet_2010_2011
),
annotated AS (
    SELECT *,
        coalesce(starts_with(invoice_id, 'C'), false) AS is_cancelled,
        coalesce(quantity < 0, false) OR coalesce(starts_with(invoice_id, 'C'), false) AS is_return,
        customer_id IS NOT NULL AS has_valid_customer,
        coalesce(unit_price > 0, false) AS has_positive_price,
        coalesce(quantity > 0, false) AS has_positive_quantity,
        coalesce(transaction_date BETWEEN TIMESTAMP '2009-12-01 00:00:00' AND TIMESTAMP '2011-12-31 00:00:00', false) AS is_valid_date,
        row_number() OVER (PARTITION BY invoice_id, stock_code, customer_id, transaction_date, quantity, unit_price
                           ORDER BY source_index, line_no) > 1 AS is_duplicate
    FROM typed
),
clean AS (
    SELECT *,
        CAST(round_even(quantity * unit_price * 10000, 0) / 10000 AS DECIMAL(18,4)) AS revenue,
        strftime(transaction_date, '%Y-%m') AS invoice_month
    FROM annotated
    WHERE has_valid_customer AND NOT is_cancelled AND coalesce(quantity >= 1, false)
      AND coalesce(unit_price >= 0.001, false) AND coalesce(quantity <= 50000 AND unit_price <= 50000, false)
      AND is_valid_date AND NOT is_duplicate
)
"""

_CLEAN_COLS = "sheet_source, line_no, invoice_id, stock_code, description, quantity, unit_price, transaction_date, customer_id, country"

VALIDATE_EXTRACTS_SQL = f"WITH {ANNOTATED_LINES_CTE} SELECT {_CLEAN_COLS}, revenue, invoice_month FROM clean"

ANNOTATE_LINES_SQL = (
    f"WITH {ANNOTATED_LINES_CTE} SELECT {_CLEAN_COLS}, is_cancelled, is_return, has_valid_customer, "
    "has_positive_price, has_positive_quantity, is_valid_date, is_duplicate FROM annotated"
)

CLEANING_AUDIT_SQL = f"""WITH {ANNOTATED_LINES_CTE},
c AS (
    SELECT count(*) AS n_all,
        count(*) FILTER (WHERE NOT has_valid_customer) AS a1,
        count(*) FILTER (WHERE is_cancelled) AS a2,
        count(*) FILTER (WHERE quantity <= 0) AS a3,
        count(*) FILTER (WHERE unit_price <= 0) AS a4,
        count(*) FILTER (WHERE quantity > 50000) + count(*) FILTER (WHERE unit_price > 50000) AS a5,
        count(*) FILTER (WHERE NOT is_valid_date) AS a6,
        count(*) FILTER (WHERE is_duplicate) AS a7,
        count(*) FILTER (WHERE has_valid_customer) AS r1,
        count(*) FILTER (WHERE has_valid_customer AND NOT is_cancelled) AS r2,
        count(*) FILTER (WHERE has_valid_customer AND NOT is_cancelled AND quantity >= 1) AS r3,
        count(*) FILTER (WHERE has_valid_customer AND NOT is_cancelled AND quantity >= 1 AND unit_price >= 0.001) AS r4,
        count(*) FILTER (WHERE has_valid_customer AND NOT is_cancelled AND quantity >= 1 AND unit_price >= 0.001
                         AND quantity <= 50000 AND unit_price <= 50000) AS r5,
        count(*) FILTER (WHERE has_valid_customer AND NOT is_cancelled AND quantity >= 1 AND unit_price >= 0.001
                         AND quantity <= 50000 AND unit_price <= 50000 AND is_valid_date) AS r6,
        count(*) FILTER (WHERE has_valid_customer AND NOT is_cancelled AND quantity >= 1 AND unit_price >= 0.001
                         AND quantity <= 50000 AND unit_price <= 50000 AND is_valid_date AND NOT is_duplicate) AS r7
    FROM annotated
)
SELECT 1 AS step_order, 'drop_missing_customer_id' AS step, a1 AS rows_affected, r1 AS remaining_rows, n_all - r1 AS rows_removed FROM c
UNION ALL SELECT 2, 'exclude_cancellations', a2, r2, r1 - r2 FROM c
UNION ALL SELECT 3, 'filter_non_positive_quantity', a3, r3, r2 - r3 FROM c
UNION ALL SELECT 4, 'filter_non_positive_price', a4, r4, r3 - r4 FROM c
UNION ALL SELECT 5, 'filter_extreme_outliers', a5, r5, r4 - r5 FROM c
UNION ALL SELECT 6, 'filter_invalid_dates', a6, r6, r5 - r6 FROM c
UNION ALL SELECT 7, 'deduplicate_records', a7, r7, r6 - r7 FROM c
"""

QUALITY_SUMMARY_SQL = f"""WITH {ANNOTATED_LINES_CTE},
a AS (
    SELECT count(*) AS initial_row_count,
        count(*) FILTER (WHERE NOT has_valid_customer) AS missing_customer_rows,
        count(*) FILTER (WHERE is_cancelled) AS cancelled_rows,
        count(*) FILTER (WHERE quantity <= 0) AS return_rows,
        count(*) FILTER (WHERE unit_price <= 0) AS zero_price_rows,
        count(*) FILTER (WHERE is_duplicate) AS duplicate_rows
    FROM annotated
),
k AS (
    SELECT count(*) AS final_clean_row_count, sum(revenue) AS rev,
        count(DISTINCT customer_id) AS unique_customers, count(DISTINCT invoice_id) AS unique_invoices,
        count(DISTINCT stock_code) AS unique_products,
        strftime(min(transaction_date), '%Y-%m-%d') AS min_transaction_date,
        strftime(max(transaction_date), '%Y-%m-%d') AS max_transaction_date
    FROM clean
)
SELECT initial_row_count, final_clean_row_count,
    {_ratio("final_clean_row_count * 100", "initial_row_count", 2)} AS retention_rate_pct,
    {_ratio(_units("coalesce(rev, 0)"), "10000", 2)} AS total_clean_revenue,
    unique_customers, unique_invoices, unique_products, min_transaction_date, max_transaction_date,
    missing_customer_rows, cancelled_rows, return_rows, zero_price_rows, duplicate_rows
FROM a, k
"""

SPLIT_AUDIT_SQL = f"""WITH {ANNOTATED_LINES_CTE}
SELECT 'train' AS side, count(*) FILTER (WHERE transaction_date <= TIMESTAMP '2010-12-09') AS rows,
    min(transaction_date) FILTER (WHERE transaction_date <= TIMESTAMP '2010-12-09') AS min_date,
    max(transaction_date) FILTER (WHERE transaction_date <= TIMESTAMP '2010-12-09') AS max_date
FROM clean
UNION ALL
SELECT 'holdout', count(*) FILTER (WHERE transaction_date > TIMESTAMP '2010-12-09'),
    min(transaction_date) FILTER (WHERE transaction_date > TIMESTAMP '2010-12-09'),
    max(transaction_date) FILTER (WHERE transaction_date > TIMESTAMP '2010-12-09')
FROM clean
"""

PSEUDONYMIZE_CUSTOMERS_SQL = f"""WITH {ANNOTATED_LINES_CTE},
firsts AS (SELECT customer_id, min(source_index * 1000000000000 + line_no) AS first_key FROM clean GROUP BY customer_id)
SELECT customer_id, 'CUST_' || lpad(CAST(row_number() OVER (ORDER BY first_key) AS VARCHAR), 6, '0') AS pseudonym FROM firsts
"""

ORDERS_CTE = """
train AS (SELECT * FROM clean WHERE transaction_date <= TIMESTAMP '2010-12-09'),
orders AS (
    SELECT customer_id, invoice_id, min(transaction_date) AS order_date, CAST(min(transaction_date) AS DATE) AS order_day,
        sum(revenue) AS order_revenue, CAST(sum(quantity) AS BIGINT) AS order_items,
        count(DISTINCT stock_code) AS order_unique_skus,
        arg_min(country, source_index * 1000000000000 + line_no) AS country
    FROM train GROUP BY customer_id, invoice_id
)
"""

ORDER_ROLLUP_SQL = f"WITH {ANNOTATED_LINES_CTE}, {ORDERS_CTE} SELECT * FROM orders"

# Day spans in exact hundredths of a day (ties to even) from microsecond differences.
def _days(span_us: str) -> str:
    return _ratio(span_us, "86400000000", 2)


_US_CUTOFF_FIRST = "epoch_us(TIMESTAMP '2010-12-09') - epoch_us(first_purchase_date)"
_US_CUTOFF_LAST = "epoch_us(TIMESTAMP '2010-12-09') - epoch_us(last_purchase_date)"
_US_RECENCY = "epoch_us(last_purchase_date) - epoch_us(first_purchase_date)"

CUSTOMERS_CTE = f"""
per_customer AS (
    SELECT customer_id, min(order_date) AS first_purchase_date, max(order_date) AS last_purchase_date,
        count(DISTINCT order_day) - 1 AS frequency, count(*) AS total_orders, sum(order_revenue) AS rev,
        arg_max(country, (order_date, invoice_id)) AS country
    FROM orders GROUP BY customer_id
),
first_days AS (
    SELECT o.customer_id, sum(o.order_revenue) AS first_rev, count(*) AS first_orders
    FROM orders o JOIN (SELECT customer_id, min(order_day) AS d FROM orders GROUP BY customer_id) f
      ON o.customer_id = f.customer_id AND o.order_day = f.d
    GROUP BY o.customer_id
),
customers AS (
    SELECT p.customer_id, first_purchase_date, last_purchase_date, CAST(frequency AS BIGINT) AS frequency,
        {_days(f"greatest({_US_CUTOFF_FIRST}, 86400000000)")} AS customer_tenure_days,
        {_days(_US_RECENCY)} AS recency_days,
        {_days(f"greatest({_US_CUTOFF_LAST}, 0)")} AS days_since_last_purchase,
        strftime(first_purchase_date, '%Y-%m') AS cohort_month, country,
        CAST(total_orders AS BIGINT) AS total_orders,
        {_ratio(_units("rev"), "10000", 2)} AS total_revenue,
        {_ratio(_units("rev"), "total_orders * 10000", 2)} AS average_order_value,
        CASE WHEN frequency > 0
             THEN {_ratio(_units("rev - first_rev"), "(total_orders - first_orders) * 10000", 2)}
             ELSE 0.0 END AS monetary_value
    FROM per_customer p JOIN first_days f ON p.customer_id = f.customer_id
)
"""

CUSTOMER_LIFETIMES_SQL = (
    f"WITH {ANNOTATED_LINES_CTE}, {ORDERS_CTE}, {CUSTOMERS_CTE} SELECT customer_id, first_purchase_date, last_purchase_date, "
    "frequency, customer_tenure_days, recency_days, days_since_last_purchase, cohort_month, country FROM customers"
)

CUSTOMER_SPEND_SQL = (
    f"WITH {ANNOTATED_LINES_CTE}, {ORDERS_CTE}, {CUSTOMERS_CTE} "
    "SELECT customer_id, total_orders, total_revenue, average_order_value, monetary_value FROM customers"
)

CUSTOMER_ACTIVITY_SQL = f"""WITH {ANNOTATED_LINES_CTE}, {ORDERS_CTE}, {CUSTOMERS_CTE},
act AS (SELECT customer_id, count(DISTINCT stock_code) AS unique_products, count(DISTINCT invoice_month) AS active_months
        FROM train GROUP BY customer_id)
SELECT c.customer_id, unique_products, active_months,
    {_ratio("total_orders * 3000", "round(customer_tenure_days * 100)", 3)} AS purchase_frequency
FROM customers c JOIN act a ON c.customer_id = a.customer_id
"""

COHORT_GRID_CTE = f"""
firsts AS (SELECT customer_id, min(invoice_month) AS cohort_month FROM clean GROUP BY customer_id),
lines AS (
    SELECT c.*, f.cohort_month,
        CAST((CAST(substr(invoice_month, 1, 4) AS INT) - CAST(substr(f.cohort_month, 1, 4) AS INT)) * 12
             + CAST(substr(invoice_month, 6, 2) AS INT) - CAST(substr(f.cohort_month, 6, 2) AS INT) AS INT) AS cohort_period
    FROM clean c JOIN firsts f ON c.customer_id = f.customer_id
),
grid AS (
    SELECT cohort_month, cohort_period, count(DISTINCT customer_id) AS active_customers,
        count(DISTINCT invoice_id) AS total_orders, CAST(sum(revenue) AS DECIMAL(28,4)) AS total_revenue
    FROM lines GROUP BY cohort_month, cohort_period
),
sized AS (
    SELECT *, max(CASE WHEN cohort_period = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS cohort_size FROM grid
),
summary AS (
SELECT cohort_month, cohort_period, CAST(active_customers AS BIGINT) AS active_customers, CAST(total_orders AS BIGINT) AS total_orders,
    total_revenue, CAST(cohort_size AS BIGINT) AS cohort_size,
    {_ratio("active_customers", "cohort_size", 4)} AS retention_rate,
    {_ratio(_units("total_revenue"), "cohort_size * 10000", 2)} AS revenue_per_customer
FROM sized
)
"""

COHORT_SUMMARY_SQL = f"WITH {ANNOTATED_LINES_CTE}, {COHORT_GRID_CTE} SELECT * FROM summary"

HOLDOUT_ACTUALS_SQL = f"""WITH {ANNOTATED_LINES_CTE},
customers AS (SELECT DISTINCT customer_id FROM clean WHERE transaction_date <= TIMESTAMP '2010-12-09'),
hold AS (SELECT customer_id, sum(revenue) AS rev FROM clean
         WHERE transaction_date > TIMESTAMP '2010-12-09' AND transaction_date <= TIMESTAMP '2010-12-09' + INTERVAL 90 DAY
         GROUP BY customer_id)
SELECT c.customer_id, CAST(coalesce(h.rev, 0) AS DECIMAL(28,4)) AS actual_revenue
FROM customers c LEFT JOIN hold h ON c.customer_id = h.customer_id
"""

INACTIVITY_LABELS_SQL = f"""WITH {ANNOTATED_LINES_CTE},
customers AS (SELECT DISTINCT customer_id FROM clean WHERE transaction_date <= TIMESTAMP '2010-12-09'),
buyers AS (SELECT DISTINCT customer_id FROM clean
           WHERE transaction_date > TIMESTAMP '2010-12-09' AND transaction_date <= TIMESTAMP '2010-12-09' + INTERVAL 90 DAY)
SELECT c.customer_id, CAST(CASE WHEN b.customer_id IS NULL THEN 1 ELSE 0 END AS INT) AS is_actually_inactive
FROM customers c LEFT JOIN buyers b ON c.customer_id = b.customer_id
"""

SNAPSHOT_CTE = """
snap AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score_id DESC) AS rn
        FROM customer_scores WHERE snapshot_date = DATE '2010-12-09'
    ) WHERE rn = 1
),
bg AS (
    SELECT max(value) FILTER (WHERE param = 'r') AS r, max(value) FILTER (WHERE param = 'alpha') AS al,
           max(value) FILTER (WHERE param = 'a') AS a, max(value) FILTER (WHERE param = 'b') AS b
    FROM model_params WHERE model = 'bgnbd' AND cutoff_date = DATE '2010-12-09'
),
wb AS (
    SELECT max(value) FILTER (WHERE param = 'lambda') AS lam, max(value) FILTER (WHERE param = 'rho') AS rho
    FROM model_params WHERE model = 'weibull' AND cutoff_date = DATE '2010-12-09'
)
"""

P_ALIVE_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT customer_id,
    round_even(1.0 / (1.0 + CASE WHEN frequency > 0
        THEN a / (b + frequency - 1) * pow((al + customer_tenure_days) / (al + recency_days), r + frequency) ELSE 0 END) * 10000, 0) / 10000
        AS p_alive
FROM snap, bg
"""

_RISK = "1 - least(1, exp(-pow((greatest(coalesce(customer_tenure_days, 1), 0.1) + {h}) / lam, rho)) / greatest(exp(-pow(greatest(coalesce(customer_tenure_days, 1), 0.1) / lam, rho)), 1e-8))"

INACTIVITY_RISK_SQL = f"""WITH {SNAPSHOT_CTE},
r AS (
    SELECT customer_id,
        {", ".join(f"round_even(CASE WHEN coalesce(days_since_last_purchase, 0) >= 90 THEN 1.0 ELSE greatest(0, {_RISK.format(h=h)}) END * 10000, 0) / 10000 AS inactivity_prob_{h}d" for h in (30, 60, 90))}
    FROM snap, wb
)
SELECT *, CASE WHEN inactivity_prob_90d <= 0.35 THEN 'LOW' WHEN inactivity_prob_90d <= 0.60 THEN 'MEDIUM' ELSE 'HIGH' END AS inactivity_risk_tier
FROM r
"""

SEGMENT_THRESHOLDS_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT quantile_cont(clv_expected_90d, 0.75) FILTER (WHERE NOT isnan(clv_expected_90d)) AS high_clv_threshold,
       quantile_cont(clv_expected_90d, 0.25) FILTER (WHERE NOT isnan(clv_expected_90d)) AS low_clv_threshold,
       quantile_cont(total_revenue, 0.5) FILTER (WHERE NOT isnan(total_revenue)) AS median_revenue
FROM snap
"""

PORTFOLIO_KPIS_SQL = f"""WITH {ANNOTATED_LINES_CTE}, {SNAPSHOT_CTE}
SELECT (SELECT count(*) FROM snap) AS customers, (SELECT count(*) FROM clean) AS clean_transactions,
    (SELECT avg(clv_expected_90d) FILTER (WHERE NOT isnan(clv_expected_90d)) FROM snap) AS mean_clv_90d,
    (SELECT count(*) FILTER (WHERE inactivity_prob_90d >= 0.60) FROM snap) AS high_risk_customers,
    (SELECT avg(p_alive) FILTER (WHERE NOT isnan(p_alive)) FROM snap) AS mean_p_alive
"""

INACTIVITY_SPELLS_FROM_FEATURES_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT customer_id,
    least(coalesce(customer_tenure_days, 1), greatest(1, coalesce(days_since_last_purchase, 0) + 1)) AS duration,
    CAST(CASE WHEN coalesce(days_since_last_purchase, 0) >= 90 THEN 1 ELSE 0 END AS INT) AS event
FROM snap
"""

REFERENCE_SQL = {
    "validate_extracts": VALIDATE_EXTRACTS_SQL,
    "annotate_lines": ANNOTATE_LINES_SQL,
    "cleaning_audit": CLEANING_AUDIT_SQL,
    "quality_summary": QUALITY_SUMMARY_SQL,
    "split_audit": SPLIT_AUDIT_SQL,
    "pseudonymize_customers": PSEUDONYMIZE_CUSTOMERS_SQL,
    "order_rollup": ORDER_ROLLUP_SQL,
    "customer_lifetimes": CUSTOMER_LIFETIMES_SQL,
    "customer_spend": CUSTOMER_SPEND_SQL,
    "customer_activity": CUSTOMER_ACTIVITY_SQL,
    "cohort_summary": COHORT_SUMMARY_SQL,
    "p_alive": P_ALIVE_SQL,
    "inactivity_risk": INACTIVITY_RISK_SQL,
    "segment_thresholds": SEGMENT_THRESHOLDS_SQL,
    "portfolio_kpis": PORTFOLIO_KPIS_SQL,
    "inactivity_spells_from_features": INACTIVITY_SPELLS_FROM_FEATURES_SQL,
}


def _round(expr: str, k: int) -> str:
    return f"(round_even(({expr}) * {10 ** k}, 0) / {10 ** k})"


# Saved customers of the first snapshot with their action segment.
SEGMENTS_CTE = f"""{SNAPSHOT_CTE},
th AS (
    SELECT quantile_cont(clv_expected_90d, 0.75) FILTER (WHERE NOT isnan(clv_expected_90d)) AS hi,
           quantile_cont(clv_expected_90d, 0.25) FILTER (WHERE NOT isnan(clv_expected_90d)) AS lo,
           quantile_cont(total_revenue, 0.5) FILTER (WHERE NOT isnan(total_revenue)) AS med
    FROM snap
),
filled AS (
    SELECT s.*,
        CASE WHEN clv_expected_90d IS NULL THEN 0.5 ELSE clv_expected_90d END AS clv,
        CASE WHEN inactivity_prob_90d IS NULL OR isnan(inactivity_prob_90d) THEN 0.5 ELSE inactivity_prob_90d END AS risk,
        CASE WHEN p_alive IS NULL OR isnan(p_alive) THEN 0.5 ELSE p_alive END AS alive
    FROM snap s
),
seg AS (
    SELECT f.*, CASE
        WHEN customer_tenure_days <= 60 AND frequency <= 1 THEN 'New Customer'
        WHEN NOT isnan(clv) AND clv >= hi AND risk < 0.60 AND alive >= 0.50 THEN 'Champions / High Value Active'
        WHEN NOT isnan(clv) AND clv >= hi AND (risk >= 0.60 OR alive < 0.50) THEN 'High Value At Risk'
        WHEN NOT isnan(clv) AND clv >= lo AND clv < hi AND frequency >= 2 AND risk < 0.35 THEN 'Growing Customer'
        WHEN NOT isnan(clv) AND clv >= lo AND clv < hi AND frequency >= 1 AND risk < 0.60 THEN 'Loyal Mid Value'
        WHEN total_revenue >= med AND (risk >= 0.60 OR alive < 0.35) AND days_since_last_purchase <= 300 THEN 'Reactivation Candidate'
        WHEN NOT isnan(clv) AND clv < lo AND risk < 0.60 THEN 'Low Value Active'
        ELSE 'Dormant' END AS action_segment
    FROM filled f, th
)
"""

ACTION_SEGMENTS_SQL = f"WITH {SEGMENTS_CTE} SELECT customer_id, action_segment FROM seg"

NBA_CTE = f"""{SEGMENTS_CTE},
acted AS (
    SELECT seg.*,
        CASE action_segment
            WHEN 'Champions / High Value Active' THEN CASE WHEN clv > 500 THEN 'direct_mail' ELSE 'email' END
            WHEN 'High Value At Risk' THEN CASE WHEN clv > 300 THEN 'sms' ELSE 'email' END
            WHEN 'Low Value Active' THEN CASE WHEN EXISTS (SELECT 1 FROM contact_channels WHERE channel = 'push') THEN 'push' ELSE 'email' END
            ELSE 'email' END AS nba_channel,
        CASE action_segment
            WHEN 'Champions / High Value Active' THEN 'LOYALTY_REWARD' WHEN 'High Value At Risk' THEN 'RETENTION'
            WHEN 'Growing Customer' THEN 'UPSELL' WHEN 'Loyal Mid Value' THEN 'CROSS_SELL'
            WHEN 'New Customer' THEN 'LOW_COST_ENGAGEMENT' WHEN 'Reactivation Candidate' THEN 'REACTIVATION'
            WHEN 'Low Value Active' THEN 'LOW_COST_ENGAGEMENT' ELSE 'NO_ACTION' END AS nba_recommended_action,
        CASE WHEN action_segment IN ('Champions / High Value Active', 'High Value At Risk') THEN 'HIGH'
             WHEN action_segment IN ('Low Value Active', 'Dormant') THEN 'LOW' ELSE 'MEDIUM' END AS nba_priority,
        CASE action_segment
            WHEN 'Champions / High Value Active' THEN 0.08 WHEN 'High Value At Risk' THEN 0.18 WHEN 'Growing Customer' THEN 0.12
            WHEN 'Loyal Mid Value' THEN 0.10 WHEN 'New Customer' THEN 0.15 WHEN 'Reactivation Candidate' THEN 0.10
            WHEN 'Low Value Active' THEN 0.05 ELSE 0.0 END AS uplift
    FROM seg
),
nba AS (
SELECT customer_id, action_segment, nba_recommended_action, nba_priority, a.nba_channel,
    coalesce(c.cost_per_contact, 0.05) AS nba_estimated_cost,
    CASE WHEN isnan(clv) THEN NULL ELSE {_round("clv * uplift", 2)} END AS nba_expected_incremental_value,
    CASE WHEN risk >= 0.60 OR alive < 0.40 THEN 'HIGH' WHEN risk >= 0.35 THEN 'MEDIUM' ELSE 'LOW' END AS nba_risk_level,
    CASE WHEN coalesce(clv_uncertainty_spread, 1.5) < 1 THEN 'HIGH' WHEN coalesce(clv_uncertainty_spread, 1.5) < 2.5 THEN 'MEDIUM' ELSE 'LOW' END
        AS nba_confidence
FROM acted a LEFT JOIN contact_channels c ON a.nba_channel = c.channel
)
"""

NEXT_BEST_ACTION_SQL = f"WITH {NBA_CTE} SELECT * FROM nba"

_AUDIENCE_CTE = f"""{SEGMENTS_CTE},
ranked AS (
    SELECT customer_id, action_segment, clv_expected_90d,
        row_number() OVER (PARTITION BY action_segment
                           ORDER BY CASE WHEN isnan(clv_expected_90d) THEN NULL ELSE clv_expected_90d END DESC NULLS LAST, customer_id) AS rank
    FROM seg
),
aud AS (
    SELECT sc.scenario_id, r.customer_id, CAST(r.rank AS INT) AS rank, r.clv_expected_90d
    FROM campaign_scenarios sc JOIN ranked r ON r.action_segment = sc.target_segment AND r.rank <= sc.campaign_size
)
"""

CAMPAIGN_AUDIENCE_SQL = f"WITH {_AUDIENCE_CTE} SELECT * FROM aud"


def _num(col: str, default: float) -> str:
    return f"coalesce(CASE WHEN isnan({col}) THEN NULL ELSE {col} END, {default})"


CAMPAIGN_ROI_SQL = f"""WITH {_AUDIENCE_CTE},
per AS (SELECT scenario_id, count(*) AS targeted,
               avg(clv_expected_90d) FILTER (WHERE NOT isnan(clv_expected_90d)) AS avg_clv FROM aud GROUP BY scenario_id),
pools AS (SELECT action_segment, count(*) AS available FROM seg GROUP BY action_segment),
base AS (
    SELECT sc.*, coalesce(p.available, 0) AS available_customers, coalesce(per.targeted, 0) AS targeted_customers,
        coalesce(per.avg_clv, 0.0) AS avg_clv, coalesce(ch.cost_per_contact, 0.05) AS contact,
        CAST(round_even(coalesce(per.targeted, 0) * {_num('base_response_rate', 0.12)}, 0) AS BIGINT) AS responders
    FROM campaign_scenarios sc
    LEFT JOIN pools p ON p.action_segment = sc.target_segment
    LEFT JOIN per ON per.scenario_id = sc.scenario_id
    LEFT JOIN contact_channels ch ON ch.channel = sc.channel
),
money AS (
    SELECT *, responders * {_num('avg_incremental_aov', 45.0)} AS gross,
        {_num('fixed_creative_cost', 250.0)} + targeted_customers * contact
            + responders * {_num('avg_incremental_aov', 45.0)} * {_num('discount_pct', 0.10)} AS cost
    FROM base
)
SELECT scenario_id, target_segment, action, channel, available_customers, targeted_customers,
    {_round("avg_clv", 2)} AS avg_clv_targeted, responders AS expected_responders,
    {_round("gross", 2)} AS gross_revenue, {_round("cost", 2)} AS total_cost, {_round("gross - cost", 2)} AS net_return,
    {_round("100.0 * (gross - cost) / greatest(1.0, cost)", 2)} AS roi_pct
FROM money
"""

TOP_CUSTOMERS_SQL = f"""WITH {SEGMENTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN isnan(clv_expected_90d) THEN NULL ELSE clv_expected_90d END DESC NULLS LAST, customer_id) AS INT)
    AS rank, customer_id, action_segment, clv_expected_90d, p_alive, inactivity_prob_90d
FROM seg
QUALIFY rank <= 100
"""

_LABELS_CTE = f"""{ANNOTATED_LINES_CTE}, {SNAPSHOT_CTE},
buyers AS (SELECT DISTINCT customer_id FROM clean
           WHERE transaction_date > TIMESTAMP '2010-12-09' AND transaction_date <= TIMESTAMP '2011-03-09'),
cal AS (
    SELECT least(1.0, greatest(0.0, CASE WHEN inactivity_prob_90d IS NULL OR isnan(inactivity_prob_90d) THEN 0.5 ELSE inactivity_prob_90d END)) AS p,
        CASE WHEN b.customer_id IS NULL THEN 1.0 ELSE 0.0 END AS y
    FROM snap s LEFT JOIN buyers b ON s.customer_id = b.customer_id
)
"""

BRIER_SCORE_SQL = f"WITH {_LABELS_CTE} SELECT count(*) AS n_customers, {_round('avg((p - y) * (p - y))', 4)} AS brier FROM cal"

RELIABILITY_BINS_SQL = f"""WITH {_LABELS_CTE},
binned AS (
    SELECT p, y, 1 + CAST(p >= 0.2 AS INT) + CAST(p >= 0.4 AS INT) + CAST(p >= 0.6000000000000001 AS INT) + CAST(p >= 0.8 AS INT) AS bin_index
    FROM cal
)
SELECT CAST(bin_index AS INT) AS bin_index,
    ['0.00-0.20', '0.20-0.40', '0.40-0.60', '0.60-0.80', '0.80-1.00'][bin_index] AS bin,
    count(*) AS count, {_round('avg(p)', 3)} AS mean_predicted_prob, {_round('avg(y)', 3)} AS observed_inactivity_rate,
    {_round('abs(avg(p) - avg(y))', 3)} AS abs_calibration_gap
FROM binned GROUP BY bin_index
"""

BOTH_SNAPSHOTS_CTE = f"""{SEGMENTS_CTE},
snap2 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score_id DESC) AS rn
        FROM customer_scores WHERE snapshot_date = DATE '2011-12-09'
    ) WHERE rn = 1
),
th2 AS (
    SELECT quantile_cont(clv_expected_90d, 0.75) FILTER (WHERE NOT isnan(clv_expected_90d)) AS hi,
           quantile_cont(clv_expected_90d, 0.25) FILTER (WHERE NOT isnan(clv_expected_90d)) AS lo,
           quantile_cont(total_revenue, 0.5) FILTER (WHERE NOT isnan(total_revenue)) AS med
    FROM snap2
),
filled2 AS (
    SELECT s.*,
        CASE WHEN clv_expected_90d IS NULL THEN 0.5 ELSE clv_expected_90d END AS clv,
        CASE WHEN inactivity_prob_90d IS NULL OR isnan(inactivity_prob_90d) THEN 0.5 ELSE inactivity_prob_90d END AS risk,
        CASE WHEN p_alive IS NULL OR isnan(p_alive) THEN 0.5 ELSE p_alive END AS alive
    FROM snap2 s
),
seg2 AS (
    SELECT f.customer_id, CASE
        WHEN customer_tenure_days <= 60 AND frequency <= 1 THEN 'New Customer'
        WHEN NOT isnan(clv) AND clv >= hi AND risk < 0.60 AND alive >= 0.50 THEN 'Champions / High Value Active'
        WHEN NOT isnan(clv) AND clv >= hi AND (risk >= 0.60 OR alive < 0.50) THEN 'High Value At Risk'
        WHEN NOT isnan(clv) AND clv >= lo AND clv < hi AND frequency >= 2 AND risk < 0.35 THEN 'Growing Customer'
        WHEN NOT isnan(clv) AND clv >= lo AND clv < hi AND frequency >= 1 AND risk < 0.60 THEN 'Loyal Mid Value'
        WHEN total_revenue >= med AND (risk >= 0.60 OR alive < 0.35) AND days_since_last_purchase <= 300 THEN 'Reactivation Candidate'
        WHEN NOT isnan(clv) AND clv < lo AND risk < 0.60 THEN 'Low Value Active'
        ELSE 'Dormant' END AS to_segment
    FROM filled2 f, th2
)
"""

SEGMENT_TRANSITIONS_SQL = f"""WITH {BOTH_SNAPSHOTS_CTE},
pairs AS (
    SELECT a.action_segment AS from_segment, b.to_segment, count(*) AS customers
    FROM seg a JOIN seg2 b ON a.customer_id = b.customer_id GROUP BY ALL
)
SELECT from_segment, to_segment, customers,
    {_ratio("customers", "sum(customers) OVER (PARTITION BY from_segment)", 4)} AS row_share,
    CAST(sum(customers) OVER () AS BIGINT) AS evaluated_customers,
    {_ratio("sum(CASE WHEN from_segment = to_segment THEN customers ELSE 0 END) OVER ()", "sum(customers) OVER ()", 4)} AS agreement_rate
FROM pairs
"""

RECENT_TRANSACTIONS_SQL = f"""WITH {ANNOTATED_LINES_CTE}, {SNAPSHOT_CTE},
picked AS (
    SELECT c.*, row_number() OVER (PARTITION BY c.customer_id
                                   ORDER BY transaction_date DESC NULLS LAST, sheet_source DESC, line_no DESC) AS rank
    FROM clean c WHERE c.customer_id IN (SELECT customer_id FROM snap)
)
SELECT customer_id, CAST(rank AS INT) AS rank, invoice_id, transaction_date, stock_code, description, quantity, unit_price, revenue
FROM picked WHERE rank <= 30
"""

REFERENCE_SQL.update(
    {
        "action_segments": ACTION_SEGMENTS_SQL,
        "next_best_action": NEXT_BEST_ACTION_SQL,
        "campaign_audience": CAMPAIGN_AUDIENCE_SQL,
        "campaign_roi": CAMPAIGN_ROI_SQL,
        "top_customers": TOP_CUSTOMERS_SQL,
        "segment_transitions": SEGMENT_TRANSITIONS_SQL,
        "recent_transactions": RECENT_TRANSACTIONS_SQL,
    }
)


COHORT_CUMULATIVE_VALUE_SQL = f"""WITH {ANNOTATED_LINES_CTE}, {COHORT_GRID_CTE},
run AS (
    SELECT cohort_month, cohort_period, cohort_size,
        CAST(sum(total_revenue) OVER (PARTITION BY cohort_month ORDER BY cohort_period) AS DECIMAL(28,4)) AS cumulative_revenue
    FROM summary
)
SELECT *, {_ratio(_units("cumulative_revenue"), "cohort_size * 10000", 2)} AS cumulative_clv FROM run
"""

COHORT_STABILITY_SQL = f"""WITH {ANNOTATED_LINES_CTE}, {COHORT_GRID_CTE},
a AS (
    SELECT count(*) FILTER (WHERE cohort_period = 0) AS total_cohorts,
        sum(cohort_size) FILTER (WHERE cohort_period = 0) AS size_sum,
        min(cohort_size) FILTER (WHERE cohort_period = 0) AS min_cohort_size,
        max(cohort_size) FILTER (WHERE cohort_period = 0) AS max_cohort_size,
        avg(retention_rate) FILTER (WHERE cohort_period = 1) AS r_avg,
        stddev_samp(retention_rate) FILTER (WHERE cohort_period = 1) AS r_sd,
        min(retention_rate) FILTER (WHERE cohort_period = 1) AS r_min,
        max(retention_rate) FILTER (WHERE cohort_period = 1) AS r_max,
        count(*) FILTER (WHERE cohort_period = 1) AS r_n
    FROM summary
)
SELECT total_cohorts, {_ratio("size_sum", "total_cohorts", 1)} AS avg_cohort_size, min_cohort_size, max_cohort_size,
    coalesce({_round("r_avg", 4)}, 0.0) AS avg_period_1_retention,
    CASE WHEN r_n >= 2 THEN {_round("r_sd", 4)} ELSE 0.0 END AS std_period_1_retention,
    coalesce({_round("r_min", 4)}, 0.0) AS period_1_retention_min,
    coalesce({_round("r_max", 4)}, 0.0) AS period_1_retention_max
FROM a
"""

SEGMENT_PROFILE_SQL = f"""WITH {SEGMENTS_CTE}
SELECT action_segment, count(*) AS customers,
    avg(clv_expected_90d) FILTER (WHERE NOT isnan(clv_expected_90d)) AS mean_clv,
    avg(inactivity_prob_90d) FILTER (WHERE NOT isnan(inactivity_prob_90d)) AS mean_risk,
    avg(p_alive) FILTER (WHERE NOT isnan(p_alive)) AS mean_p_alive,
    sum(total_revenue) AS total_revenue
FROM seg GROUP BY action_segment
"""

CUSTOMER_SEARCH_SQL = f"""WITH {SEGMENTS_CTE}
SELECT customer_id, action_segment, country, clv_expected_90d, p_alive, inactivity_prob_90d, days_since_last_purchase, total_revenue,
    CASE WHEN inactivity_prob_90d >= 0.60 THEN 'High' WHEN inactivity_prob_90d >= 0.30 THEN 'Medium' ELSE 'Low' END AS risk_label
FROM seg
"""

_HOLDOUT_CTE = f"""{ANNOTATED_LINES_CTE}, {SNAPSHOT_CTE},
hold AS (SELECT customer_id, sum(revenue) AS rev FROM clean
         WHERE transaction_date > TIMESTAMP '2010-12-09' AND transaction_date <= TIMESTAMP '2011-03-09' GROUP BY customer_id),
ev AS (
    SELECT s.*, CAST(coalesce(h.rev, 0) AS DOUBLE) AS y,
        CASE WHEN clv_expected_90d IS NULL OR isnan(clv_expected_90d) OR isinf(clv_expected_90d) THEN 0.0 ELSE clv_expected_90d END AS pred
    FROM snap s LEFT JOIN hold h ON s.customer_id = h.customer_id
)
"""

INTERVAL_COVERAGE_SQL = f"""WITH {_HOLDOUT_CTE},
a AS (
    SELECT count(*) AS n, avg(CASE WHEN y >= clv_lower_80pct AND y <= clv_upper_80pct THEN 1.0 ELSE 0.0 END) AS cov,
        avg(CASE WHEN y < clv_lower_80pct THEN 1.0 ELSE 0.0 END) AS below, avg(CASE WHEN y > clv_upper_80pct THEN 1.0 ELSE 0.0 END) AS above
    FROM ev
)
SELECT n AS n_customers, {_round("cov", 4)} AS coverage, {_round("below", 4)} AS below, {_round("above", 4)} AS above,
    0.8 AS nominal_level, coalesce(abs(cov - 0.8) <= 0.05, false) AS within_tolerance
FROM a
"""

HISTORY_DEPTH_ERRORS_SQL = f"""WITH {_HOLDOUT_CTE},
b AS (
    SELECT CASE WHEN frequency <= 0 THEN '1 Purchase (Zero Repeat, Sparse)' WHEN frequency = 1 THEN '2 Purchases (1 Repeat)'
                WHEN frequency = 2 THEN '3 Purchases (2 Repeats)' ELSE '4+ Purchases (Rich History)' END AS history_bucket,
        CAST(y AS DECIMAL(38,4)) AS yd, CAST(pred AS DECIMAL(38,4)) AS pd, abs(y - pred) AS err
    FROM ev
)
SELECT history_bucket, count(*) AS customers,
    {_ratio(_units("sum(yd)"), "count(*) * 10000", 2)} AS mean_actual,
    {_ratio(_units("sum(pd)"), "count(*) * 10000", 2)} AS mean_predicted,
    {_ratio(_units("sum(abs(yd - pd))"), "count(*) * 10000", 2)} AS mae,
    {_round("sqrt(avg(err * err))", 2)} AS rmse
FROM b GROUP BY history_bucket
"""

_SPEND_CTE = f"""{SNAPSHOT_CTE},
gg AS (
    SELECT max(value) FILTER (WHERE param = 'p') AS p, max(value) FILTER (WHERE param = 'q') AS q, max(value) FILTER (WHERE param = 'v') AS v
    FROM model_params WHERE model = 'gamma_gamma' AND cutoff_date = DATE '2010-12-09'
),
pop AS (SELECT avg(monetary_value) AS m FROM snap WHERE frequency > 0 AND monetary_value > 0),
sp AS (
    SELECT customer_id, {_round("greatest(1.0, CASE WHEN frequency > 0 AND monetary_value > 0 THEN p * (v + frequency * monetary_value) / (p * frequency + q - 1) ELSE 0.7 * coalesce(CASE WHEN isnan(average_order_value) THEN NULL ELSE average_order_value END, m) + 0.3 * m END)", 2)} AS exp_avg_monetary
    FROM snap, gg, pop
)
"""

EXPECTED_SPEND_SQL = f"WITH {_SPEND_CTE} SELECT * FROM sp"

SPEND_DISPERSION_SQL = f"""WITH {_SPEND_CTE},
pos AS (SELECT least(20000.0, exp_avg_monetary) AS s FROM sp WHERE least(20000.0, exp_avg_monetary) > 0),
a AS (SELECT count(*) AS n_positive, avg(s) AS m, var_pop(s) AS v FROM pos)
SELECT n_positive, CASE WHEN n_positive > 20 AND v > 0 THEN least(20.0, greatest(0.5, m * m / v)) ELSE 4.0 END AS shape FROM a
"""

REFERENCE_SQL.update(
    {
        "cohort_cumulative_value": COHORT_CUMULATIVE_VALUE_SQL,
        "cohort_stability": COHORT_STABILITY_SQL,
        "segment_profile": SEGMENT_PROFILE_SQL,
        "customer_search": CUSTOMER_SEARCH_SQL,
        "expected_spend": EXPECTED_SPEND_SQL,
        "spend_dispersion": SPEND_DISPERSION_SQL,
    }
)

ACTION_SUMMARY_SQL = f"""WITH {NBA_CTE}
SELECT nba_recommended_action, count(*) AS customers,
    coalesce(sum(nba_expected_incremental_value), 0.0) AS expected_incremental_value,
    coalesce(sum(nba_estimated_cost), 0.0) AS contact_cost,
    coalesce(sum(nba_expected_incremental_value), 0.0) - coalesce(sum(nba_estimated_cost), 0.0) AS net_expected_value
FROM nba GROUP BY nba_recommended_action
"""

SEGMENT_DRIFT_SQL = f"""WITH {BOTH_SNAPSHOTS_CTE},
b AS (SELECT action_segment, count(*) * CAST(100 AS DOUBLE) / (SELECT count(*) FROM seg) AS pct FROM seg GROUP BY action_segment),
t AS (SELECT to_segment AS action_segment, count(*) * CAST(100 AS DOUBLE) / (SELECT count(*) FROM seg2) AS pct FROM seg2 GROUP BY to_segment)
SELECT coalesce(b.action_segment, t.action_segment) AS action_segment,
    {_round("coalesce(b.pct, 0.0)", 2)} AS baseline_pct, {_round("coalesce(t.pct, 0.0)", 2)} AS target_pct,
    {_round("coalesce(t.pct, 0.0) - coalesce(b.pct, 0.0)", 2)} AS drift_pct_points
FROM b FULL OUTER JOIN t ON b.action_segment = t.action_segment
"""

REFERENCE_SQL.update({"action_summary": ACTION_SUMMARY_SQL, "segment_drift": SEGMENT_DRIFT_SQL})
