-- Last order day, days to 2025-01-01 and staleness rank per customer.
WITH l AS (SELECT customerid, max(coalesce(CASE WHEN regexp_full_match(o.orderdate, '\d{4}-\d{2}-\d{2}') THEN try_strptime(o.orderdate, '%Y-%m-%d') END, CASE WHEN regexp_full_match(o.orderdate, '\d{2}-\d{2}-\d{4}') THEN try_strptime(o.orderdate, '%d-%m-%Y') END, CASE WHEN regexp_full_match(o.orderdate, '\d{2}/\d{2}/\d{4}') THEN try_strptime(o.orderdate, '%d/%m/%Y') END)::DATE) AS last_order_date FROM food_orders o GROUP BY customerid)
SELECT customerid, last_order_date, (DATE '2025-01-01' - last_order_date)::INT AS days_since_last_order,
       rank() OVER (ORDER BY last_order_date NULLS LAST)::INT AS recency_rank
FROM l
