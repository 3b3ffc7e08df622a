-- Order rows and revenue per weekday of the order day.
WITH o AS (SELECT *, coalesce(CASE WHEN regexp_full_match(o.orderdate, '\d{4}-\d{2}-\d{2}') THEN try_strptime(o.orderdate, '%Y-%m-%d') END, CASE WHEN regexp_full_match(o.orderdate, '\d{2}-\d{2}-\d{4}') THEN try_strptime(o.orderdate, '%d-%m-%Y') END, CASE WHEN regexp_full_match(o.orderdate, '\d{2}/\d{2}/\d{4}') THEN try_strptime(o.orderdate, '%d/%m/%Y') END)::DATE AS order_day FROM food_orders o)
SELECT dayname(order_day) AS day_of_week, isodow(order_day)::INT AS weekday_number, count(*)::BIGINT AS order_count,
       CAST(sum(finalamount) AS DECIMAL(20,2)) AS total_revenue
FROM o GROUP BY day_of_week, weekday_number
