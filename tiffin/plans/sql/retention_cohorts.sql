WITH dated AS (
  SELECT DISTINCT customerid, date_trunc('month', CASE
    WHEN regexp_full_match(orderdate, '\d{4}-\d{2}-\d{2}') THEN try_strptime(orderdate, '%Y-%m-%d')
    WHEN regexp_full_match(orderdate, '\d{2}-\d{2}-\d{4}') THEN try_strptime(orderdate, '%d-%m-%Y')
    WHEN regexp_full_match(orderdate, '\d{2}/\d{2}/\d{4}') THEN try_strptime(orderdate, '%d/%m/%Y') END)::DATE AS m
  FROM food_orders
), cohorts AS (
  SELECT customerid, min(m) AS cohort_month FROM dated WHERE m IS NOT NULL GROUP BY customerid
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month, datediff('month', cohort_month, m)::INT AS months_since, cohort_size,
       count(*) AS active_customers, count(*) / cohort_size AS retention_share
FROM dated JOIN cohorts USING (customerid) JOIN sizes USING (cohort_month)
WHERE m IS NOT NULL GROUP BY cohort_month, m, cohort_size
