-- Churn label per ordering customer: last order more than 60 days before the latest order day.
WITH d AS (SELECT customerid, coalesce(CASE WHEN regexp_full_match(o.orderdate, '\d{4}-\d{2}-\d{2}') THEN try_strptime(o.orderdate, '%Y-%m-%d') END, CASE WHEN regexp_full_match(o.orderdate, '\d{2}-\d{2}-\d{4}') THEN try_strptime(o.orderdate, '%d-%m-%Y') END, CASE WHEN regexp_full_match(o.orderdate, '\d{2}/\d{2}/\d{4}') THEN try_strptime(o.orderdate, '%d/%m/%Y') END)::DATE AS day FROM food_orders o)
SELECT customerid, max(day) AS last_order_date, ((SELECT max(day) FROM d) - max(day))::INT AS days_inactive,
       CASE WHEN (SELECT max(day) FROM d) - max(day) > 60 THEN 1 ELSE 0 END AS churn
FROM d WHERE day IS NOT NULL AND customerid IS NOT NULL GROUP BY customerid
