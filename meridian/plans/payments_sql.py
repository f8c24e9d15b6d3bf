"""DuckDB SQL stating what the payment jobs return, over views named like the input tables.

Used by the tests as an independent statement of each result.
"""

CLEAN_PAYMENTS_CTE = """
p_parsed AS (
  SELECT *,
    coalesce(try_strptime(action_date, '%Y-%m-%d %H:%M:%S'), try_strptime(action_date, '%Y-%m-%d'),
             try_strptime(action_date, '%d.%m.%Y %H:%M')) AS ts,
    CASE status WHEN 'Завершена' THEN 'Completed' WHEN 'Отклонена' THEN 'Declined' ELSE status END AS st
  FROM payments),
clean AS (
  SELECT id, order_id, coalesce(customer, 'Unknown_1') AS customer, CAST(ts AS DATE) AS day,
    CAST(date_trunc('week', ts) AS DATE) AS week, CAST(date_trunc('month', ts) AS DATE) AS month,
    CAST(year(ts) AS INTEGER) AS year, st AS status, type, aim, operation_currency, operation_sum, final_sum,
    comission_sum, comission_perc,
    final_sum * CASE operation_currency WHEN 'USD' THEN 96.7821::DOUBLE WHEN 'EUR' THEN 100.4991::DOUBLE
                                        WHEN 'BYN' THEN 28.6227::DOUBLE ELSE 1.0::DOUBLE END AS amount_rub
  FROM p_parsed WHERE st = 'Completed' AND ts IS NOT NULL AND final_sum IS NOT NULL)
"""

PAYMENTS_CLEAN_SQL = f"WITH {CLEAN_PAYMENTS_CTE} SELECT * FROM clean"

ORDER_RECOVERY_SQL = f"""WITH {CLEAN_PAYMENTS_CTE},
attempt AS (
  SELECT DISTINCT order_id, id, ts, coalesce(st = 'Completed', false) AS ok,
    final_sum * CASE operation_currency WHEN 'USD' THEN 96.7821::DOUBLE WHEN 'EUR' THEN 100.4991::DOUBLE
                                        WHEN 'BYN' THEN 28.6227::DOUBLE ELSE 1.0::DOUBLE END AS amount
  FROM p_parsed WHERE order_id IS NOT NULL AND type IS DISTINCT FROM 'Возврат' AND ts IS NOT NULL),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts, id) AS no,
    row_number() OVER (PARTITION BY order_id ORDER BY NOT ok, ts, id) AS first_ok,
    row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, id DESC) AS from_last
  FROM attempt)
SELECT f.order_id, (SELECT count(*) FROM attempt a WHERE a.order_id = f.order_id) AS attempts, f.ts AS first_at,
  CASE WHEN f.ok THEN 'paid' WHEN s.ok THEN 'recovered' ELSE 'unpaid' END AS outcome,
  CASE WHEN s.ok THEN s.ts END AS paid_at, CASE WHEN s.ok THEN s.amount ELSE l.amount END AS amount_rub
FROM placed f JOIN placed s ON s.order_id = f.order_id AND s.first_ok = 1
JOIN placed l ON l.order_id = f.order_id AND l.from_last = 1
WHERE f.no = 1"""

PAYMENT_KPIS_SQL = f"""WITH {CLEAN_PAYMENTS_CTE}
SELECT count(DISTINCT customer) AS customers,
  count(DISTINCT CASE WHEN type = 'Оплата' THEN customer END) AS paying_customers,
  CAST(trunc(sum(CAST(final_sum AS DECIMAL(38,12)))) AS BIGINT) AS revenue,
  CAST(sum(CAST(comission_sum AS DECIMAL(38,12))) AS DOUBLE) AS commission,
  CAST(sum(CAST(operation_sum AS DECIMAL(38,12))) AS DOUBLE) AS operation_total,
  CAST(sum(CAST(operation_sum AS DECIMAL(38,12))) / count(operation_sum) AS DOUBLE) AS operation_mean,
  quantile_cont(operation_sum, 0.5) AS operation_median
FROM clean"""

ACTIVITY_CTE = CLEAN_PAYMENTS_CTE + """,
firsts AS (SELECT customer, min(day) AS first_day FROM clean GROUP BY customer),
aged AS (
  SELECT c.*, CAST(date_trunc('month', f.first_day) AS DATE) AS cohort,
    CAST((year(c.month) - year(f.first_day)) * 12 + (month(c.month) - month(f.first_day)) AS INTEGER) AS age
  FROM clean c JOIN firsts f USING (customer)),
cells AS (
  SELECT cohort, age, count(*) AS payments, count(DISTINCT customer) AS customers,
    sum(CAST(final_sum AS DECIMAL(38,12))) AS revenue
  FROM aged GROUP BY cohort, age),
sized AS (
  SELECT cells.*, s.cohort_size FROM cells
  JOIN (SELECT cohort, count(DISTINCT customer) AS cohort_size FROM aged GROUP BY cohort) s USING (cohort)),
report AS (
  SELECT cohort, age, payments, customers, CAST(revenue AS DOUBLE) AS revenue,
    CAST(revenue / payments AS DOUBLE) AS mean_payment, cohort_size,
    round_even(customers / cohort_size * 100, 0) / 100 AS retention,
    round_even((1 - round_even(customers / cohort_size * 100, 0) / 100) * 100, 0) / 100 AS churn,
    CAST(sum(revenue) OVER (PARTITION BY cohort ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS DOUBLE) AS running_revenue
  FROM sized)
"""

ACTIVITY_COHORT_REPORT_SQL = f"WITH {ACTIVITY_CTE} SELECT * FROM report"

COHORT_LTV_FORECAST_SQL = f"""WITH RECURSIVE {ACTIVITY_CTE},
spans AS (
  SELECT cohort, any_value(cohort_size) AS size,
    (SELECT max(year(cohort) * 12 + month(cohort) + age) FROM report) - year(cohort) * 12 - month(cohort) AS seen
  FROM report GROUP BY cohort),
known AS (
  SELECT s.cohort, s.size, s.seen, CAST(a.age AS INTEGER) AS age,
    (SELECT arg_max(r.running_revenue, r.age) FROM report r WHERE r.cohort = s.cohort AND r.age <= a.age) AS revenue
  FROM spans s, LATERAL (SELECT unnest(range(s.seen + 1)) AS age) a),
growth AS (
  SELECT b.age, CASE WHEN sum(CAST(a.revenue AS DECIMAL(38,12))) > 0
    THEN CAST(sum(CAST(b.revenue AS DECIMAL(38,12))) AS DOUBLE) / CAST(sum(CAST(a.revenue AS DECIMAL(38,12))) AS DOUBLE)
    ELSE 1 END AS rate
  FROM known a JOIN known b ON a.cohort = b.cohort AND b.age = a.age + 1 GROUP BY b.age),
ahead AS (
  SELECT cohort, size, age, revenue, false AS forecast FROM known WHERE age = seen
  UNION ALL
  SELECT f.cohort, f.size, g.age, f.revenue * g.rate, true FROM ahead f JOIN growth g ON g.age = f.age + 1)
SELECT cohort, age, revenue, forecast, revenue / size AS ltv
FROM (SELECT cohort, size, age, revenue, false AS forecast FROM known WHERE age < seen UNION ALL SELECT * FROM ahead)"""

COHORT_RETENTION_SQL = f"WITH {ACTIVITY_CTE} SELECT cohort, age, customers, cohort_size, retention FROM report"

VALIDATED_JOIN_SQL = f"WITH {ACTIVITY_CTE} SELECT cohort, age, customers, cohort_size FROM report"

LIFETIME_COHORT_REPORT_SQL = """
WITH prepared AS (
  SELECT CASE WHEN customer = 'nan' THEN NULL ELSE customer END AS customer,
    coalesce(try_strptime(action_date, '%Y-%m-%d %H:%M:%S'), try_strptime(action_date, '%Y-%m-%d'),
             try_strptime(action_date, '%d.%m.%Y %H:%M')) AS ts,
    CASE status WHEN 'Завершена' THEN 'Completed' WHEN 'Отклонена' THEN 'Declined' ELSE status END AS st,
    CAST(trunc(final_sum) AS BIGINT) AS amount
  FROM payments WHERE final_sum IS NOT NULL),
kept AS (SELECT * FROM prepared WHERE st = 'Completed' AND ts IS NOT NULL AND customer IS NOT NULL),
cust AS (
  SELECT customer, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS payments, sum(amount) AS revenue,
    CAST(date_trunc('month', min(ts)) AS DATE) AS cohort,
    CAST(floor(extract(day FROM (max(ts) - min(ts))) / 30) AS INTEGER) AS lifetime
  FROM kept GROUP BY customer),
axis AS (SELECT DISTINCT lifetime FROM (SELECT lifetime FROM cust UNION ALL SELECT 0)),
cohorts AS (
  SELECT cohort, count(*) AS cohort_size,
    (year((SELECT max(first_ts) FROM cust)) - year(cohort)) * 12
      + (month((SELECT max(first_ts) FROM cust)) - month(cohort)) AS horizon
  FROM cust GROUP BY cohort),
cells AS (SELECT cohort, lifetime, count(*) AS customers, sum(payments) AS payments, sum(revenue) AS revenue
          FROM cust GROUP BY cohort, lifetime),
grid AS (
  SELECT c.cohort, a.lifetime, c.cohort_size, c.horizon, coalesce(x.customers, 0) AS customers,
    coalesce(x.payments, 0) AS payments, coalesce(x.revenue, 0) AS revenue
  FROM cohorts c CROSS JOIN axis a LEFT JOIN cells x ON x.cohort = c.cohort AND x.lifetime = a.lifetime),
ret AS (
  SELECT *, round_even(sum(customers) OVER (PARTITION BY cohort ORDER BY lifetime DESC
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / cohort_size * 100, 0) / 100 AS retention,
    sum(revenue) OVER (PARTITION BY cohort ORDER BY lifetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spent
  FROM grid),
prev AS (SELECT *, lag(retention) OVER (PARTITION BY cohort ORDER BY lifetime) AS prev_ret FROM ret)
SELECT cohort, lifetime, CAST(cohort_size AS BIGINT) AS cohort_size, CAST(customers AS BIGINT) AS customers, retention,
  CASE WHEN prev_ret IS NULL OR prev_ret = 0 THEN 0.0 ELSE round_even((1 - retention / prev_ret) * 100, 0) / 100 END AS churn,
  CASE WHEN lifetime > horizon THEN 0.0 ELSE round_even(spent / cohort_size * 100, 0) / 100 END AS ltv,
  CASE WHEN payments > 0 THEN round_even(revenue / payments * 100, 0) / 100 ELSE 0.0 END AS mean_payment
FROM prev
"""

RFM_CTE = CLEAN_PAYMENTS_CTE + """,
metrics AS (
  SELECT customer, CAST((SELECT max(day) FROM clean) - max(day) AS DOUBLE) AS recency,
    CAST(count(*) AS DOUBLE) AS frequency, CAST(sum(CAST(amount_rub AS DECIMAL(38,12))) AS DOUBLE) AS monetary
  FROM clean GROUP BY customer),
long AS (UNPIVOT metrics ON recency, frequency, monetary INTO NAME metric VALUE value),
caps AS (SELECT metric, quantile_cont(value, 0.75) + 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS cap
         FROM long GROUP BY metric),
capped AS (SELECT l.customer, l.metric, CASE WHEN l.value > c.cap THEN c.cap ELSE l.value END AS value
           FROM long l JOIN caps c USING (metric)),
nbins AS (SELECT metric, least(3, count(DISTINCT value)) AS nb FROM capped GROUP BY metric),
edges AS (
  SELECT c.metric, list_sort(list_distinct(CASE n.nb
      WHEN 3 THEN [quantile_cont(value, 0.0), quantile_cont(value, 1/3), quantile_cont(value, 2/3), quantile_cont(value, 1.0)]
      WHEN 2 THEN [quantile_cont(value, 0.0), quantile_cont(value, 0.5), quantile_cont(value, 1.0)]
      ELSE [quantile_cont(value, 0.0), quantile_cont(value, 1.0)] END)) AS e
  FROM capped c JOIN nbins n USING (metric) GROUP BY c.metric, n.nb),
scored AS (
  SELECT c.customer, c.metric, c.value,
    CAST(greatest(len(e) - 1, 1) - len(list_filter(e[2:greatest(len(e) - 1, 1)], lambda x: c.value > x)) AS INTEGER) AS score
  FROM capped c JOIN edges USING (metric)),
segments AS (
  SELECT customer,
    max(CASE WHEN metric = 'recency' THEN value END) AS recency,
    max(CASE WHEN metric = 'frequency' THEN value END) AS frequency,
    max(CASE WHEN metric = 'monetary' THEN value END) AS monetary,
    max(CASE WHEN metric = 'recency' THEN score END) AS r,
    max(CASE WHEN metric = 'frequency' THEN score END) AS f,
    max(CASE WHEN metric = 'monetary' THEN score END) AS m
  FROM scored GROUP BY customer)
"""

RFM_SEGMENTATION_SQL = f"""WITH {RFM_CTE}
SELECT customer, recency, frequency, monetary, r, f, m, concat(r, f, m) AS rfm
FROM segments WHERE r IS NOT NULL AND f IS NOT NULL AND m IS NOT NULL"""

RFM_HISTOGRAMS_SQL = f"""WITH {RFM_CTE},
stats AS (SELECT metric, min(value) AS lo, max(value) AS hi FROM capped GROUP BY metric),
placed AS (
  SELECT c.metric, s.lo, s.hi, c.value,
    CASE WHEN s.hi = s.lo THEN 0
         ELSE least(CAST(floor((c.value - s.lo) * (30.0 / (s.hi - s.lo))) AS INTEGER), 29) END AS g
  FROM capped c JOIN stats s USING (metric)),
fixed AS (
  SELECT metric, CASE
      WHEN hi = lo THEN g
      WHEN value < lo + g * ((hi - lo) / 30.0) THEN g - 1
      WHEN g <> 29 AND value >= (CASE WHEN g + 1 >= 30 THEN hi ELSE lo + (g + 1) * ((hi - lo) / 30.0) END) THEN g + 1
      ELSE g END AS bin
  FROM placed),
counts AS (SELECT metric, bin, count(*) AS customers FROM fixed GROUP BY metric, bin),
axis AS (SELECT s.metric, s.lo, s.hi, CAST(b.bin AS INTEGER) AS bin FROM stats s, range(30) b(bin))
SELECT a.metric, a.bin,
  CASE WHEN a.hi = a.lo THEN a.lo ELSE a.lo + a.bin * ((a.hi - a.lo) / 30.0) END AS lower,
  CASE WHEN a.hi = a.lo THEN a.lo WHEN a.bin + 1 >= 30 THEN a.hi ELSE a.lo + (a.bin + 1) * ((a.hi - a.lo) / 30.0) END AS upper,
  CAST(coalesce(c.customers, 0) AS BIGINT) AS customers
FROM axis a LEFT JOIN counts c USING (metric, bin)"""

ACTIVE_USERS_SQL = f"""WITH {CLEAN_PAYMENTS_CTE},
d AS (SELECT CAST(trunc(avg(n)) AS BIGINT) AS v FROM (SELECT day, count(DISTINCT customer) n FROM clean GROUP BY day)),
w AS (SELECT CAST(trunc(avg(n)) AS BIGINT) AS v FROM (SELECT week, count(DISTINCT customer) n FROM clean GROUP BY week)),
m AS (SELECT CAST(trunc(avg(n)) AS BIGINT) AS v FROM (SELECT month, count(DISTINCT customer) n FROM clean GROUP BY month))
SELECT d.v AS dau, w.v AS wau, m.v AS mau,
  CASE WHEN w.v = 0 THEN NULL ELSE CAST(d.v AS DOUBLE) / w.v * 100 END AS stickiness
FROM d, w, m"""

MONTHLY_TREND_SQL = f"""WITH {CLEAN_PAYMENTS_CTE},
firsts AS (SELECT customer, CAST(date_trunc('month', min(day)) AS DATE) AS cohort FROM clean GROUP BY customer),
per_month AS (
  SELECT month, round_even(CAST(sum(CAST(final_sum AS DECIMAL(38,12))) / count(*) AS DOUBLE) * 100, 0) / 100 AS mean_payment
  FROM clean GROUP BY month),
acq AS (
  SELECT f.cohort AS month, count(DISTINCT c.customer) AS new_customers,
    round_even(CAST(sum(CAST(c.final_sum AS DECIMAL(38,12))) AS DOUBLE), 0) AS acquisition_revenue
  FROM clean c JOIN firsts f USING (customer) GROUP BY f.cohort),
j AS (SELECT p.month, p.mean_payment, coalesce(a.new_customers, 0) AS new_customers,
        coalesce(a.acquisition_revenue, 0.0) AS acquisition_revenue
      FROM per_month p LEFT JOIN acq a USING (month))
SELECT month, mean_payment, (mean_payment + lag(mean_payment) OVER (ORDER BY month)) / 2 AS rolling_mean,
  CAST(new_customers AS BIGINT) AS new_customers,
  CAST(sum(new_customers) OVER (ORDER BY month) AS BIGINT) AS cumulative_customers,
  acquisition_revenue, sum(acquisition_revenue) OVER (ORDER BY month) AS cumulative_revenue
FROM j"""

CUSTOMER_360_SQL = f"""WITH {RFM_CTE}
SELECT c.customer, min(day) AS first_day, max(day) AS last_day, CAST(date_trunc('month', min(day)) AS DATE) AS cohort,
  CAST(floor((max(day) - min(day)) / 30) AS INTEGER) AS lifetime, count(*) AS payments,
  CAST(sum(CAST(final_sum AS DECIMAL(38,12))) AS DOUBLE) AS revenue,
  CAST(sum(CAST(amount_rub AS DECIMAL(38,12))) AS DOUBLE) AS revenue_rub,
  list_sort(list_distinct(list(operation_currency))) AS currencies,
  any_value(concat(s.r, s.f, s.m)) AS rfm
FROM clean c LEFT JOIN segments s ON s.customer = c.customer AND s.r IS NOT NULL AND s.f IS NOT NULL AND s.m IS NOT NULL
GROUP BY c.customer"""

SORT_ROWS_SQL = f"""WITH {CLEAN_PAYMENTS_CTE}
SELECT id, customer, day, final_sum, amount_rub FROM clean ORDER BY customer NULLS LAST, day NULLS LAST, id NULLS LAST"""

NULL_COUNTS_SQL = """
SELECT column_name AS "column", CAST(position AS INTEGER) AS position, CAST(nulls AS BIGINT) AS nulls FROM (
  SELECT 'id' AS column_name, 1 AS position, count(*) - count(id) AS nulls FROM payments UNION ALL
  SELECT 'order_id', 2, count(*) - count(order_id) FROM payments UNION ALL
  SELECT 'customer', 3, count(*) - count(customer) FROM payments UNION ALL
  SELECT 'action_date', 4, count(*) - count(action_date) FROM payments UNION ALL
  SELECT 'status', 5, count(*) - count(status) FROM payments UNION ALL
  SELECT 'type', 6, count(*) - count(type) FROM payments UNION ALL
  SELECT 'aim', 7, count(*) - count(aim) FROM payments UNION ALL
  SELECT 'operation_currency', 8, count(*) - count(operation_currency) FROM payments UNION ALL
  SELECT 'operation_sum', 9, count(*) - count(operation_sum) FROM payments UNION ALL
  SELECT 'final_sum', 10, count(*) - count(final_sum) FROM payments UNION ALL
  SELECT 'comission_sum', 11, count(*) - count(comission_sum) FROM payments UNION ALL
  SELECT 'comission_perc', 12, count(*) - count(comission_perc) FROM payments)"""

NULL_BREAKDOWN_SQL = """
SELECT "column", status, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT 'action_date' AS "column", status FROM payments WHERE action_date IS NULL UNION ALL
  SELECT 'order_id', status FROM payments WHERE order_id IS NULL UNION ALL
  SELECT 'final_sum', status FROM payments WHERE final_sum IS NULL UNION ALL
  SELECT 'aim', status FROM payments WHERE aim IS NULL)
WHERE status IS NOT NULL GROUP BY 1, 2"""

VALUE_COUNTS_SQL = """
WITH v AS (
  SELECT 'action_date' AS "column", action_date AS value FROM payments UNION ALL
  SELECT 'status', status FROM payments UNION ALL
  SELECT 'type', type FROM payments),
c AS (SELECT "column", value, count(*) AS rows FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT "column", value, CAST(rows AS BIGINT) AS rows,
  CAST(row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value) AS INTEGER) AS rank
FROM c"""

PATTERN_COUNTS_SQL = """
SELECT contains(customer, 'nan') AS contains, count(*) AS rows FROM payments WHERE customer IS NOT NULL GROUP BY 1"""

DISTINCT_COUNT_SQL = """
SELECT count(DISTINCT customer) AS customers, count(*) AS rows FROM payments WHERE status IN ('Завершена', 'Completed')"""

PAYMENT_DASHBOARD_SQL = """
WITH p AS (
  SELECT coalesce(try_strptime(action_date, '%Y-%m-%d %H:%M:%S'), try_strptime(action_date, '%Y-%m-%d'),
                  try_strptime(action_date, '%d.%m.%Y %H:%M')) AS ts,
    CASE status WHEN 'Завершена' THEN 'Completed' WHEN 'Отклонена' THEN 'Declined' ELSE status END AS st, final_sum
  FROM payments)
SELECT CASE WHEN st IS DISTINCT FROM 'Completed' THEN 'not_completed' WHEN ts IS NULL THEN 'no_date'
            WHEN final_sum IS NULL THEN 'no_final_sum' ELSE 'kept' END AS reason, count(*) AS rows
FROM p GROUP BY 1"""

REJECTED_PAYMENTS_SQL = """
WITH p AS (
  SELECT *, coalesce(try_strptime(action_date, '%Y-%m-%d %H:%M:%S'), try_strptime(action_date, '%Y-%m-%d'),
                     try_strptime(action_date, '%d.%m.%Y %H:%M')) AS ts,
    CASE status WHEN 'Завершена' THEN 'Completed' WHEN 'Отклонена' THEN 'Declined' ELSE status END AS st
  FROM payments),
r AS (
  SELECT *, CASE WHEN st IS DISTINCT FROM 'Completed' THEN 'not_completed' WHEN ts IS NULL THEN 'no_date'
                 WHEN final_sum IS NULL THEN 'no_final_sum' ELSE 'kept' END AS reason
  FROM p)
SELECT id, order_id, customer, action_date, status, type, aim, operation_currency, operation_sum, final_sum,
  comission_sum, comission_perc, reason
FROM r WHERE reason <> 'kept'"""
