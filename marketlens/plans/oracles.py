"""DuckDB SQL restating what each report returns, over views named like the
source tables (``shop_orders``, ``customers``, ``order_items``, ...).

Each statement is written from the report's definition, independently of
the Spark plans, and the tests compare the two. DuckDB's ``AVG`` and
division return doubles, so every rounded ratio goes through
:func:`_div`, the same exact integer rounding (half away from zero) that
the Spark side uses.
"""

from __future__ import annotations


def _div(n: str, d: str, s: int, n_scale: int = 0, d_scale: int = 0) -> str:
    """SQL for ``n / d`` rounded half away from zero to ``s`` decimals;
    ``n_scale``/``d_scale`` are the decimals of the inputs; NULL when d = 0."""
    shift = d_scale - n_scale
    big_n = f"CAST(({n}) * {10 ** n_scale} AS HUGEINT)" + (f" * {10 ** shift}" if shift > 0 else "")
    big_d = f"CAST(({d}) * {10 ** d_scale} AS HUGEINT)" + (f" * {10 ** -shift}" if shift < 0 else "")
    unit = "1" if s == 0 else "0." + "0" * (s - 1) + "1"
    q = f"((2 * abs({big_n}) * {10 ** s} + abs({big_d})) // (2 * abs({big_d})))"
    sign = f"(CASE WHEN ({big_n} < 0) <> ({big_d} < 0) THEN -1 ELSE 1 END)"
    return f"(CASE WHEN {big_d} <> 0 THEN CAST({sign} * {q} AS HUGEINT) * {unit} END)"


def _days(later: str, earlier: str) -> str:
    """Whole 24-hour periods of later - earlier, truncated toward zero."""
    return f"CAST(trunc((epoch_us({later}) - epoch_us({earlier})) / 86400000000.0) AS INTEGER)"


def _month(ts: str) -> str:
    return f"CAST(date_trunc('month', {ts}) AS DATE)"


DELIVERED = "o.order_status = 'delivered'"

def _revenue_by_period(grain: str, period: str, prev: str) -> str:
    return f"""
WITH lines AS (
    SELECT o.order_id, c.customer_unique_id AS person,
           CAST(date_trunc('{grain}', o.order_purchase_timestamp) AS DATE) AS period, i.price + i.freight_value AS v
    FROM shop_orders o
    JOIN customers c ON o.customer_id = c.customer_id
    JOIN order_items i ON i.order_id = o.order_id
    WHERE {DELIVERED}),
m AS (SELECT period, COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT person) AS customers,
             SUM(v) AS revenue FROM lines GROUP BY period),
g AS (SELECT *, LAG(revenue) OVER (ORDER BY period) AS prev,
             SUM(revenue) OVER (ORDER BY period ROWS UNBOUNDED PRECEDING) AS run FROM m)
SELECT period AS {period}, CAST(orders AS BIGINT) AS orders, CAST(customers AS BIGINT) AS customers,
       CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(prev AS DECIMAL(18,2)) AS {prev},
       CAST({_div('100 * (revenue - prev)', 'prev', 1, 2, 2)} AS DECIMAL(12,1)) AS revenue_growth_pct,
       CAST(run AS DECIMAL(20,2)) AS running_total
FROM g ORDER BY period
"""


MONTHLY_REVENUE = _revenue_by_period("month", "month", "prev_month_revenue")
WEEKLY_REVENUE_GROWTH = _revenue_by_period("week", "week_start", "prev_week_revenue")

PREVIEW_REPORT = f"SELECT * FROM ({MONTHLY_REVENUE}) ORDER BY month LIMIT 5"

COHORT_RETENTION = f"""
WITH active AS (
    SELECT DISTINCT c.customer_unique_id AS person, {_month('o.order_purchase_timestamp')} AS month
    FROM shop_orders o JOIN customers c USING (customer_id) WHERE {DELIVERED}),
placed AS (SELECT month, MIN(month) OVER (PARTITION BY person) AS cohort_month FROM active),
counted AS (SELECT cohort_month, datediff('month', cohort_month, month) AS period, COUNT(*) AS n
            FROM placed GROUP BY ALL)
SELECT cohort_month, CAST(period AS INTEGER) AS period_number, CAST(n AS BIGINT) AS retained_customers,
       CAST(MAX(n) OVER cohort AS BIGINT) AS cohort_size,
       CAST({_div('100 * n', 'MAX(n) OVER cohort', 2)} AS DECIMAL(5,2)) AS retention_pct
FROM counted WINDOW cohort AS (PARTITION BY cohort_month) ORDER BY ALL
"""

_PERSON_ITEMS = f"""
    FROM shop_orders o
    JOIN customers c ON o.customer_id = c.customer_id
    JOIN order_items i ON i.order_id = o.order_id
    WHERE {DELIVERED}"""

RFM_METRICS = f"""
WITH ref AS (SELECT MAX(order_purchase_timestamp) + INTERVAL 1 DAY AS ref_date
             FROM shop_orders o WHERE {DELIVERED}),
per AS (SELECT c.customer_unique_id AS person, MAX(o.order_purchase_timestamp) AS last_p,
               COUNT(DISTINCT o.order_id) AS frequency, SUM(i.price + i.freight_value) AS monetary
        {_PERSON_ITEMS} GROUP BY 1)
SELECT person AS customer_unique_id, ref_date, last_p AS last_purchase,
       {_days('ref_date', 'last_p')} AS recency, CAST(frequency AS BIGINT) AS frequency,
       CAST(monetary AS DECIMAL(18,2)) AS monetary
FROM per, ref
"""

RFM_SEGMENTS = f"""
WITH rfm AS ({RFM_METRICS}),
sc AS (SELECT *, NTILE(5) OVER (ORDER BY recency DESC, customer_unique_id) AS r,
              NTILE(5) OVER (ORDER BY frequency ASC, customer_unique_id) AS f,
              NTILE(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_unique_id) AS m
       FROM rfm)
SELECT customer_unique_id, recency, frequency, monetary,
       CAST(r AS INTEGER) AS r_score, CAST(f AS INTEGER) AS f_score, CAST(m AS INTEGER) AS m_score,
       CAST(r + f + m AS INTEGER) AS total_score,
       CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champion'
            WHEN r >= 3 AND f >= 3 THEN 'Loyal'
            WHEN r >= 4 AND f <= 2 THEN 'New Customer'
            WHEN r >= 3 AND f <= 2 AND m >= 3 THEN 'Potential Loyalist'
            WHEN r <= 2 AND f >= 3 THEN 'At Risk'
            WHEN r <= 2 AND m >= 3 THEN 'Cannot Lose Them'
            WHEN r <= 2 THEN 'Churned'
            ELSE 'Needs Attention' END AS segment
FROM sc ORDER BY total_score DESC, customer_unique_id
"""

RFM_SEGMENT_SUMMARY = f"""
WITH s AS ({RFM_SEGMENTS}),
g AS (SELECT segment, COUNT(*) AS persons, SUM(recency) AS rs, COUNT(recency) AS rc,
             SUM(frequency) AS fs, COUNT(frequency) AS fc, SUM(monetary) AS ms, COUNT(monetary) AS mc
      FROM s GROUP BY segment)
SELECT segment, CAST(persons AS BIGINT) AS persons,
       CAST({_div('rs', 'rc', 2)} AS DECIMAL(10,2)) AS avg_recency,
       CAST({_div('fs', 'fc', 2)} AS DECIMAL(10,2)) AS avg_frequency,
       CAST({_div('ms', 'mc', 2, 2)} AS DECIMAL(18,2)) AS avg_monetary,
       CAST(ms AS DECIMAL(20,2)) AS total_monetary,
       CAST({_div('100 * persons', 'SUM(persons) OVER ()', 2)} AS DECIMAL(5,2)) AS pct_of_persons,
       CAST({_div('100 * ms', 'SUM(ms) OVER ()', 2, 2, 2)} AS DECIMAL(5,2)) AS pct_of_monetary
FROM g
"""

CUSTOMER_LIFETIME = f"""
WITH per AS (SELECT c.customer_unique_id AS person, COUNT(DISTINCT o.order_id) AS orders,
                    SUM(i.price + i.freight_value) AS spend,
                    MIN(o.order_purchase_timestamp) AS first_p, MAX(o.order_purchase_timestamp) AS last_p
             {_PERSON_ITEMS} GROUP BY 1),
x AS (SELECT *, {_days('last_p', 'first_p')} AS lifespan FROM per)
SELECT person AS customer_unique_id, CAST(orders AS BIGINT) AS order_count,
       CAST(spend AS DECIMAL(18,2)) AS total_spend, first_p AS first_purchase, last_p AS last_purchase,
       lifespan AS customer_lifespan_days,
       CAST({_div('spend', 'orders', 2, 2)} AS DECIMAL(18,2)) AS avg_order_value,
       CAST({_div('orders * 365', 'GREATEST(lifespan, 1)', 2)} AS DECIMAL(10,2)) AS orders_per_year
FROM x
"""

LIFETIME_VALUE_TIERS = f"""
WITH x AS (SELECT *, NTILE(4) OVER (ORDER BY total_spend ASC NULLS FIRST, customer_unique_id) AS q
           FROM ({CUSTOMER_LIFETIME})),
g AS (SELECT q, COUNT(*) AS n, SUM(total_spend) AS ss, COUNT(total_spend) AS sc,
             SUM(avg_order_value) AS av, COUNT(avg_order_value) AS ac, SUM(order_count) AS os,
             SUM(customer_lifespan_days) AS ls FROM x GROUP BY q)
SELECT CASE q WHEN 4 THEN 'Platinum (Top 25%)' WHEN 3 THEN 'Gold' WHEN 2 THEN 'Silver'
              ELSE 'Bronze (Bottom 25%)' END AS clv_segment,
       CAST(n AS BIGINT) AS customers,
       CAST({_div('ss', 'sc', 2, 2)} AS DECIMAL(18,2)) AS avg_lifetime_spend,
       CAST({_div('av', 'ac', 2, 2)} AS DECIMAL(18,2)) AS avg_order_value,
       CAST({_div('os', 'n', 2)} AS DECIMAL(10,2)) AS avg_orders,
       CAST({_div('ls', 'n', 0)} AS DECIMAL(10,0)) AS avg_lifespan_days,
       CAST(ss AS DECIMAL(20,2)) AS segment_total_revenue,
       CAST({_div('100 * ss', 'SUM(ss) OVER ()', 1, 2, 2)} AS DECIMAL(5,1)) AS pct_of_total_revenue
FROM g ORDER BY q DESC
"""

SPEND_DECILES = f"""
WITH x AS (SELECT *, NTILE(10) OVER (ORDER BY total_spend ASC NULLS FIRST, customer_unique_id) AS q
           FROM ({CUSTOMER_LIFETIME})),
g AS (SELECT q, COUNT(*) AS n, MIN(total_spend) AS lo, MAX(total_spend) AS hi, SUM(total_spend) AS ss
      FROM x GROUP BY q)
SELECT CAST(q AS INTEGER) AS decile, CAST(n AS BIGINT) AS customers,
       CAST(lo AS DECIMAL(18,2)) AS min_spend, CAST(hi AS DECIMAL(18,2)) AS max_spend,
       CAST(ss AS DECIMAL(20,2)) AS total_spend,
       CAST({_div('100 * ss', 'SUM(ss) OVER ()', 2, 2, 2)} AS DECIMAL(5,2)) AS pct_of_total_revenue
FROM g ORDER BY q
"""

REPEAT_FUNNEL = f"""
WITH totals AS (SELECT COUNT(*) AS orders FROM shop_orders o JOIN customers c USING (customer_id)
                WHERE {DELIVERED} GROUP BY c.customer_unique_id),
reached AS (SELECT step, (SELECT COUNT(*) FROM totals WHERE orders >= step) AS k,
                   (SELECT COUNT(*) FROM totals WHERE orders >= step - 1) AS before,
                   (SELECT COUNT(*) FROM totals) AS everyone
            FROM range(1, 11) AS steps(step))
SELECT CAST(step AS INTEGER) AS order_number, CAST(k AS BIGINT) AS customers_at_this_order,
       CAST({_div('100 * k', 'everyone', 2)} AS DECIMAL(5,2)) AS pct_of_all_customers,
       CASE WHEN step > 1 THEN CAST({_div('100 * (before - k)', 'before', 2)} AS DECIMAL(5,2)) END AS step_dropoff_pct
FROM reached WHERE k > 0 ORDER BY step
"""

CUSTOMER_COHORTS = f"""
SELECT c.customer_unique_id, MIN(o.order_purchase_timestamp) AS first_purchase,
       {_month('MIN(o.order_purchase_timestamp)')} AS cohort_month,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS delivered_orders
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id WHERE {DELIVERED}
GROUP BY 1
"""

_CATEGORY_ROWS = """
    SELECT COALESCE(t.product_category_name_english, p.product_category_name, 'Unknown') AS category,
           i.order_id, o.customer_id, i.price, r.review_score AS s
    FROM order_items i
    JOIN products p ON i.product_id = p.product_id
    JOIN shop_orders o ON i.order_id = o.order_id
    JOIN order_reviews r ON i.order_id = r.order_id
    LEFT JOIN product_category_name_translation t ON p.product_category_name = t.product_category_name
    WHERE o.order_status = 'delivered'"""

CATEGORY_METRICS = f"""
WITH rows AS ({_CATEGORY_ROWS}),
g AS (SELECT category, COUNT(DISTINCT order_id) AS total_orders, COUNT(DISTINCT customer_id) AS uc,
             SUM(price) AS rev, COUNT(*) AS n, SUM(s) AS ss, COUNT(s) AS sc,
             COUNT(*) FILTER (WHERE s <= 2) AS low FROM rows GROUP BY category)
SELECT category, CAST(total_orders AS BIGINT) AS total_orders, CAST(uc AS BIGINT) AS unique_customers,
       CAST(rev AS DECIMAL(18,2)) AS total_revenue,
       CAST({_div('rev', 'n', 2, 2)} AS DECIMAL(18,2)) AS avg_item_price,
       CAST({_div('ss', 'sc', 2)} AS DECIMAL(5,2)) AS avg_review_score,
       CAST(low AS BIGINT) AS low_score_count,
       CAST({_div('100 * low', 'sc', 1)} AS DECIMAL(5,1)) AS low_score_pct
FROM g
"""

CATEGORY_QUADRANTS = f"""
WITH cm AS (SELECT * FROM ({CATEGORY_METRICS}) WHERE total_orders > 100),
med AS (SELECT quantile_cont(CAST(total_revenue AS DOUBLE), 0.5) AS mr,
               quantile_cont(CAST(avg_review_score AS DOUBLE), 0.5) AS ms FROM cm)
SELECT category, total_orders, total_revenue, avg_review_score, low_score_pct,
       CAST(RANK() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       CAST(RANK() OVER (ORDER BY avg_review_score DESC NULLS LAST) AS INTEGER) AS satisfaction_rank,
       CASE WHEN total_revenue >= mr AND avg_review_score >= ms THEN 'Star (High Revenue, High Satisfaction)'
            WHEN total_revenue >= mr AND avg_review_score < ms THEN 'Problem (High Revenue, Low Satisfaction)'
            WHEN total_revenue < mr AND avg_review_score >= ms THEN 'Niche (Low Revenue, High Satisfaction)'
            ELSE 'Laggard (Low Revenue, Low Satisfaction)' END AS quadrant
FROM cm, med ORDER BY total_revenue DESC
"""

_DELAYS = f"""
    SELECT order_id, order_purchase_timestamp,
           {_days('order_delivered_customer_date', 'order_estimated_delivery_date')} AS delay,
           GREATEST(0, {_days('order_estimated_delivery_date', 'order_delivered_customer_date')}) AS early,
           {_days('order_estimated_delivery_date', 'order_purchase_timestamp')} AS promised
    FROM shop_orders o
    WHERE {DELIVERED} AND order_delivered_customer_date IS NOT NULL
      AND order_estimated_delivery_date IS NOT NULL"""

_BUCKET = """CASE WHEN early >= 3 THEN '3+ days early' WHEN early BETWEEN 1 AND 2 THEN '1-2 days early'
                  ELSE 'Exactly on time' END"""
_BUCKET_SPLIT = """CASE WHEN delay <= -3 THEN '3+ days early' WHEN delay BETWEEN -2 AND -1 THEN '1-2 days early'
                        WHEN delay = 0 THEN 'Exactly on time' WHEN delay BETWEEN 1 AND 3 THEN '1-3 days late'
                        WHEN delay BETWEEN 4 AND 7 THEN '4-7 days late' ELSE 'Over a week late' END"""


def _delivery_impact(bucket: str) -> str:
    return f"""
WITH d AS ({_DELAYS}),
b AS (SELECT {bucket} AS delivery_bucket, r.review_score AS s FROM d JOIN order_reviews r ON d.order_id = r.order_id),
g AS (SELECT delivery_bucket, COUNT(*) AS n, SUM(s) AS ss, COUNT(s) AS sc,
             COUNT(*) FILTER (WHERE s >= 4) AS hi, COUNT(*) FILTER (WHERE s <= 2) AS lo FROM b GROUP BY 1)
SELECT delivery_bucket, CAST(n AS BIGINT) AS orders,
       CAST({_div('ss', 'sc', 2)} AS DECIMAL(5,2)) AS avg_review_score,
       CAST({_div('100 * hi', 'n', 1)} AS DECIMAL(5,1)) AS positive_review_pct,
       CAST({_div('100 * lo', 'n', 1)} AS DECIMAL(5,1)) AS negative_review_pct
FROM g ORDER BY avg_review_score DESC NULLS LAST
"""


DELIVERY_IMPACT = _delivery_impact(_BUCKET)
DELIVERY_IMPACT_SPLIT_LATE = _delivery_impact(_BUCKET_SPLIT)

ORDER_DELIVERY_DELAYS = f"""
WITH d AS ({_DELAYS})
SELECT order_id, delay AS delay_days, early AS delivered_early_days, {_BUCKET} AS bucket,
       {_BUCKET_SPLIT} AS bucket_split
FROM d
"""

REVIEW_SCORE_BY_DELAY_DAYS = f"""
WITH d AS ({_DELAYS}),
b AS (SELECT delay, r.review_score AS s FROM d JOIN order_reviews r ON d.order_id = r.order_id),
g AS (SELECT delay, COUNT(*) AS n, SUM(s) AS ss, COUNT(s) AS sc, COUNT(*) FILTER (WHERE s <= 2) AS lo
      FROM b GROUP BY 1)
SELECT delay AS delay_days, CAST(n AS BIGINT) AS orders,
       CAST({_div('ss', 'sc', 2)} AS DECIMAL(5,2)) AS avg_review_score,
       CAST({_div('100 * lo', 'n', 1)} AS DECIMAL(5,1)) AS negative_review_pct
FROM g ORDER BY delay
"""

DELIVERY_ESTIMATE_ACCURACY = f"""
WITH d AS ({_DELAYS}),
g AS (SELECT {_month('order_purchase_timestamp')} AS month, COUNT(*) AS n, SUM(promised) AS ps,
             COUNT(promised) AS pc, COUNT(*) FILTER (WHERE delay >= 1) AS late,
             SUM(delay) FILTER (WHERE delay >= 1) AS late_days FROM d GROUP BY 1)
SELECT month, CAST(n AS BIGINT) AS orders, CAST({_div('ps', 'pc', 1)} AS DECIMAL(8,1)) AS avg_promised_days,
       CAST({_div('100 * late', 'n', 2)} AS DECIMAL(5,2)) AS late_pct,
       CAST({_div('late_days', 'late', 1)} AS DECIMAL(8,1)) AS avg_days_late
FROM g ORDER BY month
"""

MONTHLY_RATING_PROFILE = f"""
WITH b AS (SELECT {_month('o.order_purchase_timestamp')} AS month, r.review_score AS s
           FROM shop_orders o JOIN order_reviews r ON o.order_id = r.order_id WHERE {DELIVERED}),
g AS (SELECT month, COUNT(*) AS n, SUM(s) AS ss, COUNT(s) AS sc,
             COUNT(*) FILTER (WHERE s >= 4) AS hi, COUNT(*) FILTER (WHERE s <= 2) AS lo FROM b GROUP BY 1)
SELECT month, CAST(n AS BIGINT) AS reviews, CAST({_div('ss', 'sc', 2)} AS DECIMAL(5,2)) AS avg_review_score,
       CAST({_div('100 * hi', 'n', 1)} AS DECIMAL(5,1)) AS positive_review_pct,
       CAST({_div('100 * lo', 'n', 1)} AS DECIMAL(5,1)) AS negative_review_pct
FROM g ORDER BY month
"""

_SELLER_ROWS = f"""
    SELECT i.seller_id, i.order_id, o.customer_id, i.price, r.review_score AS s,
           {_days('o.order_delivered_customer_date', 'o.order_purchase_timestamp')} AS d
    FROM order_items i
    JOIN shop_orders o ON i.order_id = o.order_id
    JOIN order_reviews r ON i.order_id = r.order_id
    WHERE {DELIVERED} AND o.order_delivered_customer_date IS NOT NULL"""

SELLER_METRICS = f"""
WITH rows AS ({_SELLER_ROWS}),
g AS (SELECT seller_id, COUNT(DISTINCT order_id) AS total_orders, COUNT(DISTINCT customer_id) AS uc,
             SUM(price) AS rev, COUNT(*) AS n, SUM(s) AS ss, COUNT(s) AS sc, SUM(d) AS ds, COUNT(d) AS dc,
             COUNT(*) FILTER (WHERE s <= 2) AS low FROM rows GROUP BY seller_id)
SELECT seller_id, CAST(total_orders AS BIGINT) AS total_orders, CAST(uc AS BIGINT) AS unique_customers,
       CAST(rev AS DECIMAL(18,2)) AS total_revenue,
       CAST({_div('rev', 'n', 2, 2)} AS DECIMAL(18,2)) AS avg_item_price,
       CAST({_div('ss', 'sc', 2)} AS DECIMAL(5,2)) AS avg_review_score,
       CAST({_div('ds', 'dc', 1)} AS DECIMAL(8,1)) AS avg_delivery_days,
       CAST(low AS BIGINT) AS negative_reviews
FROM g
"""

SELLER_SCORECARD = f"""
WITH sm AS (SELECT * FROM ({SELLER_METRICS}) WHERE total_orders >= 20),
rk AS (SELECT *, DENSE_RANK() OVER (ORDER BY total_revenue DESC) AS rr,
              DENSE_RANK() OVER (ORDER BY avg_review_score DESC NULLS LAST) AS sr,
              RANK() OVER (ORDER BY total_revenue ASC) - 1 AS lower_n, COUNT(*) OVER () - 1 AS others
       FROM sm)
SELECT seller_id, total_orders, total_revenue, avg_review_score, avg_delivery_days, negative_reviews,
       CAST(rr AS INTEGER) AS revenue_rank, CAST(sr AS INTEGER) AS satisfaction_rank,
       CAST(CASE WHEN others > 0 THEN {_div('100 * lower_n', 'others', 1)} ELSE 0 END AS DECIMAL(4,1))
           AS revenue_percentile,
       CASE WHEN avg_review_score >= 4.5 AND total_revenue >= 10000 THEN 'Elite Seller'
            WHEN avg_review_score >= 4.0 AND total_revenue >= 5000 THEN 'Top Performer'
            WHEN avg_review_score >= 3.5 THEN 'Solid Seller'
            WHEN avg_review_score < 3.0 THEN 'At Risk'
            ELSE 'Standard' END AS seller_tier
FROM rk ORDER BY total_revenue DESC
"""

SELLER_QUADRANTS = f"""
WITH sm AS (SELECT seller_id, total_revenue, avg_review_score FROM ({SELLER_METRICS}) WHERE total_orders >= 20),
med AS (SELECT quantile_cont(CAST(total_revenue AS DOUBLE), 0.5) AS med_rev,
               quantile_cont(CAST(avg_review_score AS DOUBLE), 0.5) AS med_sat FROM sm)
SELECT seller_id, total_revenue, avg_review_score, med_rev, med_sat,
       CASE WHEN total_revenue >= med_rev AND avg_review_score >= med_sat THEN 'Star (High Revenue, High Satisfaction)'
            WHEN total_revenue >= med_rev AND avg_review_score < med_sat THEN 'Problem (High Revenue, Low Satisfaction)'
            WHEN total_revenue < med_rev AND avg_review_score >= med_sat THEN 'Niche (Low Revenue, High Satisfaction)'
            ELSE 'Laggard (Low Revenue, Low Satisfaction)' END AS quadrant
FROM sm, med
"""

STATE_SCORECARD = f"""
WITH rows AS (
    SELECT c.customer_state AS state, c.customer_unique_id AS person, o.order_id,
           i.price + i.freight_value AS v, r.review_score AS s,
           {_days('o.order_delivered_customer_date', 'o.order_purchase_timestamp')} AS d
    FROM shop_orders o
    JOIN customers c ON o.customer_id = c.customer_id
    JOIN order_items i ON i.order_id = o.order_id
    JOIN order_reviews r ON r.order_id = o.order_id
    WHERE {DELIVERED} AND o.order_delivered_customer_date IS NOT NULL),
g AS (SELECT state, COUNT(DISTINCT person) AS customers, COUNT(DISTINCT order_id) AS orders,
             SUM(v) AS revenue, COUNT(v) AS vc, SUM(s) AS ss, COUNT(s) AS sc, SUM(d) AS ds, COUNT(d) AS dc
      FROM rows GROUP BY state),
m AS (SELECT state, customers, orders, CAST(revenue AS DECIMAL(18,2)) AS revenue,
             CAST({_div('revenue', 'vc', 2, 2)} AS DECIMAL(18,2)) AS avg_order_value,
             CAST({_div('ss', 'sc', 2)} AS DECIMAL(5,2)) AS avg_review_score,
             CAST({_div('ds', 'dc', 1)} AS DECIMAL(8,1)) AS avg_delivery_days FROM g)
SELECT state, CAST(customers AS BIGINT) AS customers, CAST(orders AS BIGINT) AS orders, revenue,
       avg_order_value, avg_review_score, avg_delivery_days,
       CAST(RANK() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       CAST(RANK() OVER (ORDER BY avg_review_score DESC NULLS LAST) AS INTEGER) AS satisfaction_rank,
       CAST({_div('100 * revenue', 'SUM(revenue) OVER ()', 2, 2, 2)} AS DECIMAL(5,2)) AS pct_of_total_revenue,
       CASE WHEN avg_delivery_days > 20 AND avg_review_score < 4.0 THEN 'Fulfilment Risk'
            WHEN avg_review_score >= 4.3 THEN 'High Satisfaction' ELSE 'Standard' END AS state_flag
FROM m ORDER BY revenue DESC
"""

PAYMENT_MIX = f"""
WITH rows AS (
    SELECT p.payment_type,
           CASE WHEN p.payment_installments = 1 THEN 'Single payment'
                WHEN p.payment_installments <= 3 THEN '2-3 instalments'
                WHEN p.payment_installments <= 6 THEN '4-6 instalments'
                WHEN p.payment_installments <= 12 THEN '7-12 instalments'
                ELSE '12+ instalments' END AS band,
           p.order_id, p.payment_value AS v, p.payment_installments AS k, r.review_score AS s
    FROM order_payments p
    JOIN shop_orders o ON p.order_id = o.order_id
    JOIN order_reviews r ON p.order_id = r.order_id
    WHERE {DELIVERED}),
g AS (SELECT payment_type, band, COUNT(DISTINCT order_id) AS orders, SUM(v) AS total, COUNT(v) AS vc,
             SUM(k) AS ks, COUNT(k) AS kc, SUM(s) AS ss, COUNT(s) AS sc FROM rows GROUP BY 1, 2)
SELECT payment_type, band AS instalment_band, CAST(orders AS BIGINT) AS orders,
       CAST(total AS DECIMAL(18,2)) AS total_payment_value,
       CAST({_div('total', 'vc', 2, 2)} AS DECIMAL(18,2)) AS avg_payment_value,
       CAST({_div('ks', 'kc', 1)} AS DECIMAL(6,1)) AS avg_instalments,
       CAST({_div('ss', 'sc', 2)} AS DECIMAL(5,2)) AS avg_review_score,
       CAST({_div('100 * orders', 'SUM(orders) OVER (PARTITION BY payment_type)', 1)} AS DECIMAL(5,1))
           AS pct_within_payment_type,
       CAST({_div('100 * total', 'SUM(total) OVER ()', 2, 2, 2)} AS DECIMAL(5,2)) AS pct_of_total_revenue
FROM g ORDER BY payment_type, avg_payment_value DESC
"""

DELIVERED_ORDER_LINES = f"""
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value, o.customer_id,
       o.order_purchase_timestamp, c.customer_unique_id, c.customer_state,
       CAST(i.price + i.freight_value AS DECIMAL(19,2)) AS gross_value
{_PERSON_ITEMS}
"""

PRODUCT_CATEGORY_LABELS = """
SELECT p.product_id, p.product_category_name,
       COALESCE(t.product_category_name_english, p.product_category_name, 'Unknown') AS category
FROM products p
LEFT JOIN product_category_name_translation t ON p.product_category_name = t.product_category_name
"""

_DELIVERED_ITEMS = f"""
    FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id WHERE {DELIVERED}"""

PRODUCT_LEADERBOARD = f"""
WITH g AS (SELECT i.product_id, COUNT(DISTINCT i.order_id) AS orders, COUNT(*) AS items,
                  CAST(SUM(i.price) AS DECIMAL(18,2)) AS revenue {_DELIVERED_ITEMS} GROUP BY 1),
r AS (SELECT *, RANK() OVER (ORDER BY revenue DESC) AS rk, DENSE_RANK() OVER (ORDER BY revenue DESC) AS dr,
             RANK() OVER (ORDER BY revenue ASC) - 1 AS lower_n, COUNT(*) OVER () - 1 AS others FROM g)
SELECT product_id, CAST(orders AS BIGINT) AS orders, CAST(items AS BIGINT) AS items, revenue,
       CAST(rk AS BIGINT) AS revenue_rank, CAST(dr AS BIGINT) AS revenue_dense_rank,
       CAST(CASE WHEN others > 0 THEN {_div('100 * lower_n', 'others', 1)} ELSE 0 END AS DECIMAL(4,1))
           AS revenue_percentile
FROM r
"""

CATEGORY_REVENUE_SHARE_BY_MONTH = f"""
WITH rows AS (
    SELECT {_month('o.order_purchase_timestamp')} AS month,
           COALESCE(t.product_category_name_english, p.product_category_name, 'Unknown') AS category, i.price
    FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
    LEFT JOIN products p ON i.product_id = p.product_id
    LEFT JOIN product_category_name_translation t ON p.product_category_name = t.product_category_name
    WHERE {DELIVERED}),
g AS (SELECT month, category, COUNT(*) AS items, SUM(price) AS revenue FROM rows GROUP BY 1, 2)
SELECT month, category, CAST(items AS BIGINT) AS items, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST({_div('100 * revenue', 'SUM(revenue) OVER (PARTITION BY month)', 2, 2, 2)} AS DECIMAL(5,2))
           AS share_of_month_pct
FROM g
"""

PRICE_BAND_MIX = f"""
WITH rows AS (
    SELECT CASE WHEN i.price < 50 THEN 'under 50' WHEN i.price < 100 THEN '50-100'
                WHEN i.price < 200 THEN '100-200' WHEN i.price < 500 THEN '200-500' ELSE '500+' END AS band,
           i.order_id, i.price, i.freight_value {_DELIVERED_ITEMS}),
g AS (SELECT band, COUNT(*) AS items, COUNT(DISTINCT order_id) AS orders, SUM(price) AS revenue,
             SUM(freight_value) AS fs, COUNT(freight_value) AS fc FROM rows GROUP BY 1)
SELECT band AS price_band, CAST(items AS BIGINT) AS items, CAST(orders AS BIGINT) AS orders,
       CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST({_div('fs', 'fc', 2, 2)} AS DECIMAL(18,2)) AS avg_freight,
       CAST({_div('100 * revenue', 'SUM(revenue) OVER ()', 2, 2, 2)} AS DECIMAL(5,2)) AS pct_of_revenue
FROM g
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH g AS (
    SELECT COALESCE(t.product_category_name_english, p.product_category_name, 'Unknown') AS category,
           i.product_id, SUM(i.price) AS revenue, COUNT(*) AS items
    FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
    JOIN products p ON i.product_id = p.product_id
    LEFT JOIN product_category_name_translation t ON p.product_category_name = t.product_category_name
    WHERE {DELIVERED} GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS pos FROM g)
SELECT category, CAST(pos AS INTEGER) AS position, product_id, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(items AS BIGINT) AS items
FROM r WHERE pos <= 3
"""

MONTHLY_STATE_REVENUE_RANK = f"""
WITH g AS (SELECT {_month('o.order_purchase_timestamp')} AS month, c.customer_state AS state,
                  COUNT(DISTINCT o.order_id) AS orders, CAST(SUM(i.price + i.freight_value) AS DECIMAL(18,2)) AS revenue
           {_PERSON_ITEMS} GROUP BY 1, 2)
SELECT month, state, CAST(orders AS BIGINT) AS orders, revenue,
       CAST(RANK() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS state_rank
FROM g
"""

STATE_CATEGORY_ROLLUP = f"""
WITH rows AS (
    SELECT c.customer_state AS state,
           COALESCE(t.product_category_name_english, p.product_category_name, 'Unknown') AS category,
           o.order_id, i.price + i.freight_value AS v
    FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
    JOIN order_items i ON i.order_id = o.order_id
    LEFT JOIN products p ON i.product_id = p.product_id
    LEFT JOIN product_category_name_translation t ON p.product_category_name = t.product_category_name
    WHERE {DELIVERED})
SELECT 'detail' AS level, state, category, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(SUM(v) AS DECIMAL(20,2)) AS revenue FROM rows GROUP BY state, category
UNION ALL
SELECT 'state', state, NULL, CAST(COUNT(DISTINCT order_id) AS BIGINT), CAST(SUM(v) AS DECIMAL(20,2))
FROM rows GROUP BY state
UNION ALL
SELECT 'total', NULL, NULL, CAST(COUNT(DISTINCT order_id) AS BIGINT), CAST(SUM(v) AS DECIMAL(20,2)) FROM rows
"""

SELLER_STATE_FLOWS = f"""
WITH rows AS (
    SELECT s.seller_state, c.customer_state, o.order_id, i.price + i.freight_value AS v,
           {_days('o.order_delivered_customer_date', 'o.order_purchase_timestamp')} AS d
    FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
    JOIN customers c ON o.customer_id = c.customer_id
    JOIN sellers s ON i.seller_id = s.seller_id
    WHERE {DELIVERED}),
g AS (SELECT seller_state, customer_state, COUNT(*) AS items, COUNT(DISTINCT order_id) AS orders,
             SUM(v) AS revenue, SUM(d) AS ds, COUNT(d) AS dc FROM rows GROUP BY 1, 2)
SELECT seller_state, customer_state, CAST(items AS BIGINT) AS items, CAST(orders AS BIGINT) AS orders,
       CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST({_div('ds', 'dc', 1)} AS DECIMAL(8,1)) AS avg_delivery_days,
       seller_state = customer_state AS same_state
FROM g
"""

LATE_DELIVERY_BY_SELLER = f"""
WITH d AS ({_DELAYS}),
pairs AS (SELECT DISTINCT i.seller_id, d.order_id, d.delay FROM d JOIN order_items i ON i.order_id = d.order_id),
g AS (SELECT seller_id, COUNT(*) AS orders, COUNT(*) FILTER (WHERE delay >= 1) AS late, MAX(delay) AS mx
      FROM pairs GROUP BY 1)
SELECT seller_id, CAST(orders AS BIGINT) AS orders, CAST(late AS BIGINT) AS late_orders,
       CAST({_div('100 * late', 'orders', 2)} AS DECIMAL(5,2)) AS late_pct, CAST(mx AS INTEGER) AS max_delay_days
FROM g
"""

REVIEW_RESPONSE_TIMES = f"""
WITH rows AS (
    SELECT {_month('review_creation_date')} AS month,
           epoch_us(review_answer_timestamp) - epoch_us(review_creation_date) AS us,
           regexp_matches(review_comment_message, '[^\\s]') AS commented
    FROM order_reviews),
g AS (SELECT month, COUNT(*) AS n, COUNT(*) FILTER (WHERE us < 86400000000) AS quick,
             SUM(us) AS su, COUNT(us) AS cu, COUNT(*) FILTER (WHERE commented) AS wc FROM rows GROUP BY 1)
SELECT month, CAST(n AS BIGINT) AS reviews, CAST({_div('100 * quick', 'n', 2)} AS DECIMAL(5,2)) AS answered_within_day_pct,
       CAST({_div('su', 'cu * 3600000000', 2)} AS DECIMAL(12,2)) AS avg_response_hours,
       CAST({_div('100 * wc', 'n', 2)} AS DECIMAL(5,2)) AS with_comment_pct
FROM g ORDER BY month
"""

PAYMENT_RECONCILIATION = """
WITH it AS (SELECT order_id, SUM(price + freight_value) AS items_total FROM order_items GROUP BY 1),
pa AS (SELECT order_id, SUM(payment_value) AS payments_total FROM order_payments GROUP BY 1),
j AS (SELECT o.order_id, o.order_status, CAST(it.items_total AS DECIMAL(20,2)) AS items_total,
             CAST(pa.payments_total AS DECIMAL(20,2)) AS payments_total
      FROM shop_orders o LEFT JOIN it ON o.order_id = it.order_id LEFT JOIN pa ON o.order_id = pa.order_id)
SELECT order_id, order_status, items_total, payments_total,
       CAST(payments_total - items_total AS DECIMAL(21,2)) AS difference,
       CASE WHEN items_total IS NULL AND payments_total IS NULL THEN 'no_items_no_payment'
            WHEN payments_total IS NULL THEN 'no_payment'
            WHEN items_total IS NULL THEN 'no_items'
            WHEN payments_total - items_total = 0 THEN 'match'
            ELSE 'mismatch' END AS result
FROM j
"""

DISTINCT_REVIEWS = """
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp, CAST(COUNT(*) AS BIGINT) AS copies
FROM order_reviews GROUP BY ALL
"""

ORDER_STATUS_MIX = f"""
WITH g AS (SELECT {_month('order_purchase_timestamp')} AS month, order_status, COUNT(*) AS n,
                  COUNT(order_delivered_customer_date) AS wd FROM shop_orders GROUP BY 1, 2)
SELECT month, order_status, CAST(n AS BIGINT) AS orders, CAST(wd AS BIGINT) AS with_delivery_date,
       CAST({_div('100 * n', 'SUM(n) OVER (PARTITION BY month)', 2)} AS DECIMAL(5,2)) AS share_of_month_pct
FROM g ORDER BY month, order_status
"""

VALIDATE_SOURCE_TABLES = """
SELECT 'dup_order_id' AS rule, 'shop_orders' AS table_name, CAST(COUNT(*) AS BIGINT) AS bad_rows
FROM shop_orders WHERE order_id IN (SELECT order_id FROM shop_orders GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL
SELECT 'repeated_review_row', 'order_reviews', CAST(COALESCE(SUM(n - 1), 0) AS BIGINT)
FROM (SELECT COUNT(*) AS n FROM order_reviews
      GROUP BY review_id, order_id, review_score, review_comment_title, review_comment_message,
               review_creation_date, review_answer_timestamp)
UNION ALL
SELECT 'repeated_payment_row', 'order_payments', CAST(COALESCE(SUM(n - 1), 0) AS BIGINT)
FROM (SELECT COUNT(*) AS n FROM order_payments
      GROUP BY order_id, payment_sequential, payment_type, payment_installments, payment_value)
UNION ALL
SELECT 'item_without_order', 'order_items', CAST(COUNT(*) AS BIGINT)
FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'review_without_order', 'order_reviews', CAST(COUNT(*) AS BIGINT)
FROM order_reviews r WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = r.order_id)
UNION ALL
SELECT 'payment_without_order', 'order_payments', CAST(COUNT(*) AS BIGINT)
FROM order_payments p WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id)
UNION ALL
SELECT 'order_without_customer', 'shop_orders', CAST(COUNT(*) AS BIGINT)
FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'bad_review_score', 'order_reviews', CAST(COUNT(*) AS BIGINT)
FROM order_reviews WHERE review_score IS NULL OR review_score NOT BETWEEN 1 AND 5
UNION ALL
SELECT 'delivered_before_purchase', 'shop_orders', CAST(COUNT(*) AS BIGINT)
FROM shop_orders WHERE order_delivered_customer_date < order_purchase_timestamp
"""

SELLER_COHORT_RETENTION = f"""
WITH p AS (SELECT i.seller_id AS person, {_month('o.order_purchase_timestamp')} AS m {_DELIVERED_ITEMS}),
f AS (SELECT person, MIN(m) AS cohort FROM p GROUP BY person),
a AS (SELECT f.cohort, (year(p.m) - year(f.cohort)) * 12 + month(p.m) - month(f.cohort) AS period,
             COUNT(DISTINCT p.person) AS n FROM p JOIN f ON p.person = f.person GROUP BY 1, 2),
s AS (SELECT cohort, n AS size FROM a WHERE period = 0)
SELECT a.cohort AS cohort_month, CAST(period AS INTEGER) AS period_number, CAST(n AS BIGINT) AS active_sellers,
       CAST(size AS BIGINT) AS cohort_size, CAST({_div('100 * n', 'size', 2)} AS DECIMAL(5,2)) AS retention_pct
FROM a JOIN s ON a.cohort = s.cohort ORDER BY 1, 2
"""

SELLER_REVENUE_CONCENTRATION = f"""
WITH g AS (SELECT i.seller_id, CAST(SUM(i.price) AS DECIMAL(18,2)) AS revenue {_DELIVERED_ITEMS} GROUP BY 1),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY revenue DESC, seller_id) AS pos,
             SUM(revenue) OVER (ORDER BY revenue DESC, seller_id ROWS UNBOUNDED PRECEDING) AS cum,
             SUM(revenue) OVER () AS total FROM g)
SELECT seller_id, CAST(pos AS BIGINT) AS position, revenue, CAST(cum AS DECIMAL(20,2)) AS cumulative_revenue,
       CAST({_div('100 * cum', 'total', 2, 2, 2)} AS DECIMAL(5,2)) AS cumulative_pct
FROM r
"""

FREIGHT_SHARE_BY_STATE = f"""
WITH g AS (SELECT c.customer_state AS state, COUNT(*) AS items, SUM(i.price) AS pt, SUM(i.freight_value) AS ft,
                  COUNT(*) FILTER (WHERE i.freight_value = 0) AS zf, COUNT(*) FILTER (WHERE i.freight_value IS NULL) AS mf
           {_PERSON_ITEMS} GROUP BY 1)
SELECT state, CAST(items AS BIGINT) AS items, CAST(pt AS DECIMAL(20,2)) AS price_total,
       CAST(ft AS DECIMAL(20,2)) AS freight_total,
       CAST({_div('100 * ft', 'pt', 2, 2, 2)} AS DECIMAL(8,2)) AS freight_share_pct,
       CAST(zf AS BIGINT) AS zero_freight_items, CAST(mf AS BIGINT) AS missing_freight_items
FROM g
"""

BASKET_SIZE_DISTRIBUTION = f"""
WITH per AS (SELECT o.order_id, COUNT(i.order_id) AS basket, COUNT(DISTINCT i.product_id) AS products,
                    SUM(i.price + i.freight_value) AS v
             FROM shop_orders o LEFT JOIN order_items i ON i.order_id = o.order_id WHERE {DELIVERED} GROUP BY 1),
g AS (SELECT basket, COUNT(*) AS n, SUM(products) AS ps, SUM(v) AS vs, COUNT(v) AS vc FROM per GROUP BY 1)
SELECT CAST(basket AS INTEGER) AS basket_size, CAST(n AS BIGINT) AS orders,
       CAST({_div('ps', 'n', 2)} AS DECIMAL(8,2)) AS distinct_products_avg,
       CAST({_div('vs', 'vc', 2, 2)} AS DECIMAL(18,2)) AS avg_order_value
FROM g ORDER BY basket_size
"""

PERSON_STATE_CONFLICTS = """
SELECT customer_unique_id, CAST(COUNT(*) AS BIGINT) AS records,
       CAST(COUNT(DISTINCT customer_state) AS BIGINT) AS states,
       array_to_string(list_sort(list_distinct(list(customer_state))), ',') AS state_list
FROM customers GROUP BY 1 HAVING COUNT(DISTINCT customer_state) >= 2
"""

ORDER_SEQUENCE = f"""
WITH s AS (
    SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp,
           ROW_NUMBER() OVER (PARTITION BY c.customer_unique_id
                              ORDER BY o.order_purchase_timestamp, o.order_id) AS n,
           LAG(o.order_purchase_timestamp) OVER (PARTITION BY c.customer_unique_id
                                                 ORDER BY o.order_purchase_timestamp, o.order_id) AS prev
    FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id WHERE {DELIVERED})
SELECT customer_unique_id, order_id, order_purchase_timestamp, CAST(n AS INTEGER) AS order_number,
       {_days('order_purchase_timestamp', 'prev')} AS days_since_previous
FROM s
"""

TIME_TO_SECOND_ORDER = f"""
WITH s AS ({ORDER_SEQUENCE}),
p AS (SELECT customer_unique_id,
             MIN(order_purchase_timestamp) FILTER (WHERE order_number = 1) AS first_p,
             MAX(days_since_previous) FILTER (WHERE order_number = 2) AS d2
      FROM s GROUP BY 1),
g AS (SELECT {_month('first_p')} AS cohort_month, COUNT(*) AS n, COUNT(d2) AS k,
             quantile_cont(d2, 0.5) AS med FROM p GROUP BY 1)
SELECT cohort_month, CAST(n AS BIGINT) AS cohort_size, CAST(k AS BIGINT) AS repeat_buyers,
       CAST({_div('100 * k', 'n', 2)} AS DECIMAL(5,2)) AS repeat_pct,
       CAST(med AS DECIMAL(8,1)) AS median_days_to_second
FROM g ORDER BY cohort_month
"""

FULFILMENT_LATENCY_BY_MONTH = f"""
WITH o AS (SELECT {_month('order_purchase_timestamp')} AS month, order_approved_at,
                  order_delivered_carrier_date AS carrier, order_delivered_customer_date AS delivered,
                  epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp) AS us,
                  {_days('order_delivered_carrier_date', 'order_approved_at')} AS hd
           FROM shop_orders),
g AS (SELECT month, COUNT(*) AS n, COUNT(order_approved_at) AS approved, SUM(us) AS su, COUNT(us) AS cu,
             COUNT(carrier) AS carried, SUM(hd) AS sh, COUNT(hd) AS ch,
             COUNT(*) FILTER (WHERE carrier IS NOT NULL AND delivered IS NOT NULL) AS cd FROM o GROUP BY 1)
SELECT month, CAST(n AS BIGINT) AS orders, CAST(approved AS BIGINT) AS approved_orders,
       CAST({_div('su', 'cu * 3600000000', 2)} AS DECIMAL(12,2)) AS avg_hours_to_approval,
       CAST(carried AS BIGINT) AS carrier_orders, CAST({_div('sh', 'ch', 1)} AS DECIMAL(8,1)) AS avg_days_to_carrier,
       CAST({_div('100 * cd', 'carried', 2)} AS DECIMAL(5,2)) AS carrier_delivered_pct
FROM g ORDER BY month
"""

SELLER_SHIPPING_COMPLIANCE = f"""
WITH rows AS (SELECT i.seller_id, i.order_id, o.order_delivered_carrier_date > i.shipping_limit_date AS late
              FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
              WHERE {DELIVERED} AND o.order_delivered_carrier_date IS NOT NULL),
po AS (SELECT seller_id, order_id, COUNT(*) AS items, COUNT(*) FILTER (WHERE late) AS late_items
       FROM rows GROUP BY 1, 2),
sc AS (SELECT order_id, SUM(review_score) AS ss, COUNT(review_score) AS c FROM order_reviews GROUP BY 1),
j AS (SELECT po.*, sc.ss, sc.c FROM po LEFT JOIN sc ON po.order_id = sc.order_id),
g AS (SELECT seller_id, SUM(items) AS items, SUM(late_items) AS late_items,
             SUM(ss) FILTER (WHERE late_items > 0) AS ls, SUM(c) FILTER (WHERE late_items > 0) AS lc,
             SUM(ss) FILTER (WHERE late_items = 0) AS os, SUM(c) FILTER (WHERE late_items = 0) AS oc
      FROM j GROUP BY 1)
SELECT seller_id, CAST(items AS BIGINT) AS items, CAST(late_items AS BIGINT) AS late_items,
       CAST({_div('100 * late_items', 'items', 2)} AS DECIMAL(5,2)) AS late_item_pct,
       CAST({_div('ls', 'lc', 2)} AS DECIMAL(5,2)) AS avg_score_late_orders,
       CAST({_div('os', 'oc', 2)} AS DECIMAL(5,2)) AS avg_score_on_time_orders
FROM g
"""

FREIGHT_BY_WEIGHT_BAND = f"""
WITH rows AS (
    SELECT CASE WHEN p.product_weight_g IS NULL THEN 'unknown'
                WHEN p.product_weight_g < 500 THEN 'under 0.5 kg' WHEN p.product_weight_g < 2000 THEN '0.5-2 kg'
                WHEN p.product_weight_g < 5000 THEN '2-5 kg' WHEN p.product_weight_g < 10000 THEN '5-10 kg'
                ELSE '10 kg+' END AS band, i.price, i.freight_value
    FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
    LEFT JOIN products p ON i.product_id = p.product_id WHERE {DELIVERED}),
g AS (SELECT band, COUNT(*) AS n, SUM(price) AS sp, COUNT(price) AS cp, SUM(freight_value) AS sf,
             COUNT(freight_value) AS cf, SUM(price) FILTER (WHERE freight_value IS NOT NULL) AS spf
      FROM rows GROUP BY 1)
SELECT band AS weight_band, CAST(n AS BIGINT) AS items, CAST({_div('sp', 'cp', 2, 2)} AS DECIMAL(18,2)) AS avg_price,
       CAST({_div('sf', 'cf', 2, 2)} AS DECIMAL(18,2)) AS avg_freight,
       CAST({_div('100 * sf', 'spf', 2, 2, 2)} AS DECIMAL(8,2)) AS freight_pct_of_price
FROM g
"""

CATEGORY_REPEAT_RATE = f"""
WITH s AS ({ORDER_SEQUENCE}),
cats AS (SELECT DISTINCT i.order_id,
                COALESCE(t.product_category_name_english, p.product_category_name, 'Unknown') AS category
         FROM order_items i LEFT JOIN products p ON i.product_id = p.product_id
         LEFT JOIN product_category_name_translation t ON p.product_category_name = t.product_category_name),
f AS (SELECT s.customer_unique_id, c.category FROM s JOIN cats c ON s.order_id = c.order_id WHERE order_number = 1),
r AS (SELECT DISTINCT customer_unique_id FROM s WHERE order_number = 2),
sc AS (SELECT s.customer_unique_id, c.category FROM s JOIN cats c ON s.order_id = c.order_id WHERE order_number = 2),
g AS (SELECT f.category, COUNT(*) AS n, COUNT(r.customer_unique_id) AS k, COUNT(sc.customer_unique_id) AS same
      FROM f LEFT JOIN r ON f.customer_unique_id = r.customer_unique_id
      LEFT JOIN sc ON f.customer_unique_id = sc.customer_unique_id AND f.category = sc.category
      GROUP BY 1)
SELECT category, CAST(n AS BIGINT) AS first_order_persons, CAST(k AS BIGINT) AS repeat_persons,
       CAST(same AS BIGINT) AS same_category_persons,
       CAST({_div('100 * same', 'k', 2)} AS DECIMAL(5,2)) AS same_category_pct
FROM g
"""

REVIEW_RESPONSE_BY_STATE = f"""
WITH rows AS (
    SELECT c.customer_state AS state,
           {_days('r.review_creation_date', 'o.order_delivered_customer_date')} AS sd,
           epoch_us(r.review_answer_timestamp) - epoch_us(r.review_creation_date) AS us
    FROM order_reviews r JOIN shop_orders o ON r.order_id = o.order_id
    JOIN customers c ON o.customer_id = c.customer_id
    WHERE {DELIVERED} AND o.order_delivered_customer_date IS NOT NULL),
g AS (SELECT state, COUNT(*) AS n, SUM(sd) AS ss, COUNT(sd) AS sc,
             COUNT(*) FILTER (WHERE us < 86400000000) AS quick, SUM(us) AS su, COUNT(us) AS cu FROM rows GROUP BY 1)
SELECT state, CAST(n AS BIGINT) AS reviews, CAST({_div('ss', 'sc', 1)} AS DECIMAL(8,1)) AS avg_days_to_survey,
       CAST({_div('100 * quick', 'n', 2)} AS DECIMAL(5,2)) AS answered_within_day_pct,
       CAST({_div('su', 'cu * 3600000000', 2)} AS DECIMAL(12,2)) AS avg_response_hours
FROM g
"""

STREAMING_DAILY_REVENUE = f"""
SELECT CAST(o.order_purchase_timestamp AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS items,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(SUM(i.price + i.freight_value) AS DECIMAL(18,2)) AS revenue
{_PERSON_ITEMS}
GROUP BY 1 ORDER BY 1
"""

STREAMING_REVIEW_SCORES_BY_DAY = f"""
WITH g AS (SELECT CAST(review_creation_date AS DATE) AS day, COUNT(*) AS n, COUNT(review_score) AS sc,
                  SUM(review_score) AS ss, COUNT(*) FILTER (WHERE review_score <= 2) AS low
           FROM order_reviews GROUP BY 1)
SELECT day, CAST(n AS BIGINT) AS reviews, CAST(sc AS BIGINT) AS scored,
       CAST({_div('ss', 'sc', 2)} AS DECIMAL(5,2)) AS avg_review_score, CAST(low AS BIGINT) AS low_scores
FROM g ORDER BY day
"""

STREAMING_NEW_PERSONS_BY_MONTH = f"""
WITH c AS ({CUSTOMER_COHORTS})
SELECT cohort_month AS month, CAST(COUNT(*) AS BIGINT) AS new_persons FROM c GROUP BY 1 ORDER BY 1
"""

STREAMING_HOURLY_ORDERS = """
WITH it AS (SELECT order_id, SUM(price) AS v FROM order_items GROUP BY 1)
SELECT date_trunc('hour', o.order_purchase_timestamp) AS window_start, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(*) FILTER (WHERE o.order_status = 'delivered') AS BIGINT) AS delivered_orders,
       CAST(COALESCE(SUM(it.v), 0) AS DECIMAL(20,2)) AS item_value
FROM shop_orders o LEFT JOIN it ON o.order_id = it.order_id
GROUP BY 1 ORDER BY 1
"""

RUN_USER_SQL = "SELECT order_status, COUNT(*) AS orders FROM shop_orders GROUP BY order_status"

LOAD_SOURCE_TABLES = """
SELECT 'shop_orders' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, 8 AS columns FROM shop_orders
UNION ALL SELECT 'customers', COUNT(*), 5 FROM customers
UNION ALL SELECT 'order_items', COUNT(*), 7 FROM order_items
UNION ALL SELECT 'order_reviews', COUNT(*), 7 FROM order_reviews
UNION ALL SELECT 'order_payments', COUNT(*), 5 FROM order_payments
UNION ALL SELECT 'products', COUNT(*), 9 FROM products
UNION ALL SELECT 'sellers', COUNT(*), 4 FROM sellers
UNION ALL SELECT 'product_category_name_translation', COUNT(*), 2 FROM product_category_name_translation
"""

OVERDUE_OPEN_ORDERS = f"""
WITH late AS (
    SELECT *, (SELECT MAX(order_purchase_timestamp) FROM shop_orders) AS now FROM shop_orders
    WHERE order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped')
      AND order_delivered_customer_date IS NULL)
SELECT order_id, order_status,
       CASE WHEN order_delivered_carrier_date IS NOT NULL THEN 'with carrier'
            WHEN order_approved_at IS NOT NULL THEN 'with seller' ELSE 'awaiting approval' END AS stage,
       {_days('now', 'order_estimated_delivery_date')} AS days_overdue,
       (SELECT COUNT(DISTINCT seller_id) FROM order_items i WHERE i.order_id = late.order_id) AS sellers,
       CAST(COALESCE((SELECT SUM(price + freight_value) FROM order_items i WHERE i.order_id = late.order_id), 0)
            AS DECIMAL(18,2)) AS order_value
FROM late WHERE order_estimated_delivery_date < now
"""

COHORT_SPEND_CURVE = f"""
WITH bought AS (
    SELECT c.customer_unique_id AS person, o.order_id, {_month('o.order_purchase_timestamp')} AS month
    FROM shop_orders o JOIN customers c USING (customer_id) WHERE {DELIVERED}),
cohorts AS (SELECT person, MIN(month) AS cohort_month FROM bought GROUP BY person),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
spent AS (SELECT cohort_month, month, SUM(price + freight_value) AS spend
          FROM bought JOIN cohorts USING (person) JOIN order_items USING (order_id) GROUP BY ALL),
grid AS (SELECT cohort_month, cohort_size, UNNEST(range(
             datediff('month', cohort_month, (SELECT MAX(month) FROM bought)) + 1)) AS period FROM sizes),
filled AS (SELECT g.*, COALESCE(spend, 0) AS spend, SUM(COALESCE(spend, 0)) OVER (
               PARTITION BY g.cohort_month ORDER BY period) AS total
           FROM grid g LEFT JOIN spent s ON s.cohort_month = g.cohort_month
                AND datediff('month', s.cohort_month, s.month) = period)
SELECT cohort_month, CAST(period AS INTEGER) AS period_number, cohort_size, CAST(spend AS DECIMAL(18,2)) AS period_spend,
       CAST(total AS DECIMAL(20,2)) AS cumulative_spend,
       CAST({_div('total', 'cohort_size', 2, 2)} AS DECIMAL(18,2)) AS spend_per_person
FROM filled
"""

REVENUE_MATURITY = f"""
WITH lines AS (
    SELECT {_month('o.order_purchase_timestamp')} AS month, price + freight_value AS v,
           GREATEST(datediff('month', o.order_purchase_timestamp, o.order_delivered_customer_date), 0) AS later
    FROM shop_orders o JOIN customers USING (customer_id) JOIN order_items USING (order_id)
    WHERE {DELIVERED} AND o.order_delivered_customer_date IS NOT NULL),
grid AS (SELECT month, COALESCE(SUM(v), 0) AS total, UNNEST(range(MAX(later) + 1)) AS later FROM lines GROUP BY month),
known AS (SELECT g.*, COALESCE((SELECT SUM(v) FROM lines l WHERE l.month = g.month AND l.later <= g.later), 0) AS v
          FROM grid g)
SELECT month, CAST(later AS INTEGER) AS months_later, CAST(v AS DECIMAL(18,2)) AS known_revenue,
       CAST({_div('100 * v', 'total', 2, 2, 2)} AS DECIMAL(7,2)) AS known_pct
FROM known
"""

PAYMENT_METHOD_SWITCHING = f"""
WITH placed AS (
    SELECT c.customer_unique_id AS person, o.order_id,
           ROW_NUMBER() OVER (PARTITION BY person ORDER BY o.order_purchase_timestamp, o.order_id) AS n
    FROM shop_orders o JOIN customers c USING (customer_id) WHERE {DELIVERED}),
paid AS (SELECT DISTINCT ON (order_id) order_id, payment_type FROM order_payments
         ORDER BY order_id, payment_value DESC, payment_sequential),
pairs AS (SELECT a.payment_type AS first_type, b.payment_type AS second_type
          FROM placed p JOIN placed q ON p.person = q.person AND p.n = 1 AND q.n = 2
          JOIN paid a ON a.order_id = p.order_id JOIN paid b ON b.order_id = q.order_id)
SELECT first_type, second_type, COUNT(*) AS persons,
       CAST({_div('100 * COUNT(*)', '(SELECT COUNT(*) FROM pairs x WHERE x.first_type = pairs.first_type)', 2)}
            AS DECIMAL(5,2)) AS pct_of_first_type,
       CAST({_div('(SELECT 100 * COUNT(*) FROM pairs WHERE first_type <> second_type)', '(SELECT COUNT(*) FROM pairs)', 2)}
            AS DECIMAL(5,2)) AS switched_pct
FROM pairs GROUP BY first_type, second_type
"""

SELLER_REPUTATION_AT_PURCHASE = f"""
WITH sold AS (SELECT DISTINCT i.seller_id, o.order_id, o.order_purchase_timestamp AS at
              FROM shop_orders o JOIN order_items i USING (order_id) WHERE {DELIVERED}),
reviewed AS (SELECT seller_id, review_score AS score, review_answer_timestamp AS at
             FROM sold JOIN order_reviews USING (order_id)),
earlier AS (SELECT s.seller_id, s.order_id, COUNT(p.order_id) AS orders
            FROM sold s LEFT JOIN sold p ON p.seller_id = s.seller_id AND p.at < s.at GROUP BY ALL),
heard AS (SELECT s.seller_id, s.order_id, COUNT(r.at) AS reviews, COUNT(score) AS scored,
                 COALESCE(SUM(score), 0) AS total, COUNT(*) FILTER (score <= 2) AS low
          FROM sold s LEFT JOIN reviewed r ON r.seller_id = s.seller_id AND r.at < s.at GROUP BY ALL)
SELECT order_id, seller_id, orders AS prior_orders, reviews AS prior_reviews,
       CAST({_div('total', 'scored', 2)} AS DECIMAL(5,2)) AS prior_avg_score,
       CAST({_div('100 * low', 'scored', 1)} AS DECIMAL(5,1)) AS prior_low_pct
FROM earlier JOIN heard USING (seller_id, order_id)
"""

SELLER_REVIEW_RECOVERY = f"""
WITH scores AS (SELECT order_id, MIN(review_score) AS score FROM order_reviews GROUP BY order_id HAVING score IS NOT NULL),
sold AS (SELECT DISTINCT i.seller_id, c.customer_unique_id AS person, o.order_id, o.order_purchase_timestamp AS at, score
         FROM shop_orders o JOIN customers c USING (customer_id) JOIN order_items i USING (order_id)
         JOIN scores USING (order_id) WHERE {DELIVERED}),
next AS (SELECT s.seller_id, s.order_id, s.score, AVG(n.score) AS later FROM sold s
         LEFT JOIN sold n ON n.seller_id = s.seller_id AND n.person = s.person AND n.at > s.at GROUP BY ALL),
counted AS (SELECT seller_id, COUNT(*) AS scored_orders, COUNT(*) FILTER (score <= 2) AS low_orders,
                   COUNT(later) FILTER (score <= 2) AS followed, COUNT(*) FILTER (score <= 2 AND later > score) AS recovered,
                   AVG(later) FILTER (score <= 2) AS avg_next_score FROM next GROUP BY seller_id)
SELECT seller_id, scored_orders, low_orders, followed, recovered,
       CAST({_div('100 * recovered', 'followed', 2)} AS DECIMAL(5,2)) AS recovery_pct, avg_next_score
FROM counted
"""


ORACLES: dict[str, str] = {
    "overdue_open_orders": OVERDUE_OPEN_ORDERS,
    "cohort_spend_curve": COHORT_SPEND_CURVE,
    "revenue_maturity": REVENUE_MATURITY,
    "payment_method_switching": PAYMENT_METHOD_SWITCHING,
    "seller_reputation_at_purchase": SELLER_REPUTATION_AT_PURCHASE,
    "seller_review_recovery": SELLER_REVIEW_RECOVERY,
    "streaming_daily_revenue": STREAMING_DAILY_REVENUE,
    "streaming_review_scores_by_day": STREAMING_REVIEW_SCORES_BY_DAY,
    "streaming_new_persons_by_month": STREAMING_NEW_PERSONS_BY_MONTH,
    "streaming_hourly_orders": STREAMING_HOURLY_ORDERS,
    "run_user_sql": RUN_USER_SQL,
    "load_source_tables": LOAD_SOURCE_TABLES,
    "category_repeat_rate": CATEGORY_REPEAT_RATE,
    "review_response_by_state": REVIEW_RESPONSE_BY_STATE,
    "fulfilment_latency_by_month": FULFILMENT_LATENCY_BY_MONTH,
    "seller_shipping_compliance": SELLER_SHIPPING_COMPLIANCE,
    "freight_by_weight_band": FREIGHT_BY_WEIGHT_BAND,
    "order_sequence": ORDER_SEQUENCE,
    "time_to_second_order": TIME_TO_SECOND_ORDER,
    "monthly_revenue": MONTHLY_REVENUE,
    "weekly_revenue_growth": WEEKLY_REVENUE_GROWTH,
    "preview_report": PREVIEW_REPORT,
    "export_report": MONTHLY_REVENUE,
    "cohort_retention": COHORT_RETENTION,
    "rfm_metrics": RFM_METRICS,
    "rfm_segments": RFM_SEGMENTS,
    "rfm_segment_summary": RFM_SEGMENT_SUMMARY,
    "customer_lifetime": CUSTOMER_LIFETIME,
    "lifetime_value_tiers": LIFETIME_VALUE_TIERS,
    "spend_deciles": SPEND_DECILES,
    "repeat_funnel": REPEAT_FUNNEL,
    "customer_cohorts": CUSTOMER_COHORTS,
    "category_metrics": CATEGORY_METRICS,
    "category_quadrants": CATEGORY_QUADRANTS,
    "delivery_impact": DELIVERY_IMPACT,
    "delivery_impact_split_late": DELIVERY_IMPACT_SPLIT_LATE,
    "order_delivery_delays": ORDER_DELIVERY_DELAYS,
    "review_score_by_delay_days": REVIEW_SCORE_BY_DELAY_DAYS,
    "delivery_estimate_accuracy": DELIVERY_ESTIMATE_ACCURACY,
    "monthly_rating_profile": MONTHLY_RATING_PROFILE,
    "seller_metrics": SELLER_METRICS,
    "seller_scorecard": SELLER_SCORECARD,
    "seller_quadrants": SELLER_QUADRANTS,
    "state_scorecard": STATE_SCORECARD,
    "payment_mix": PAYMENT_MIX,
    "delivered_order_lines": DELIVERED_ORDER_LINES,
    "product_category_labels": PRODUCT_CATEGORY_LABELS,
    "product_leaderboard": PRODUCT_LEADERBOARD,
    "category_revenue_share_by_month": CATEGORY_REVENUE_SHARE_BY_MONTH,
    "price_band_mix": PRICE_BAND_MIX,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY,
    "monthly_state_revenue_rank": MONTHLY_STATE_REVENUE_RANK,
    "state_category_rollup": STATE_CATEGORY_ROLLUP,
    "seller_state_flows": SELLER_STATE_FLOWS,
    "late_delivery_by_seller": LATE_DELIVERY_BY_SELLER,
    "review_response_times": REVIEW_RESPONSE_TIMES,
    "payment_reconciliation": PAYMENT_RECONCILIATION,
    "distinct_reviews": DISTINCT_REVIEWS,
    "order_status_mix": ORDER_STATUS_MIX,
    "validate_source_tables": VALIDATE_SOURCE_TABLES,
    "seller_cohort_retention": SELLER_COHORT_RETENTION,
    "seller_revenue_concentration": SELLER_REVENUE_CONCENTRATION,
    "freight_share_by_state": FREIGHT_SHARE_BY_STATE,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION,
    "person_state_conflicts": PERSON_STATE_CONFLICTS,
}


SUITE_REPORTS = ("monthly_revenue", "cohort_retention", "rfm_segments", "category_quadrants", "delivery_impact",
                 "lifetime_value_tiers", "repeat_funnel", "seller_scorecard", "state_scorecard", "payment_mix")

RUN_REPORT_SUITE = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, CAST(COUNT(*) AS BIGINT) AS rows FROM ({ORACLES[name]})" for name in SUITE_REPORTS)
ORACLES["run_report_suite"] = RUN_REPORT_SUITE


def sql_for(name: str) -> str | None:
    return ORACLES.get(name)


def all_sql() -> dict[str, str]:
    return dict(ORACLES)
