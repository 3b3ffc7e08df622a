-- Delivered revenue per calendar year and quarter.
WITH o AS (SELECT *, coalesce(CASE WHEN regexp_full_match(o.orderdate, '\d{4}-\d{2}-\d{2}') THEN try_strptime(o.orderdate, '%Y-%m-%d') END, CASE WHEN regexp_full_match(o.orderdate, '\d{2}-\d{2}-\d{4}') THEN try_strptime(o.orderdate, '%d-%m-%Y') END, CASE WHEN regexp_full_match(o.orderdate, '\d{2}/\d{2}/\d{4}') THEN try_strptime(o.orderdate, '%d/%m/%Y') END)::DATE AS order_day FROM food_orders o WHERE o.orderstatus = 'Delivered')
SELECT year(order_day)::INT AS order_year, quarter(order_day)::INT AS order_quarter,
       CAST(sum(finalamount) AS DECIMAL(20,2)) AS revenue
FROM o GROUP BY order_year, order_quarter
