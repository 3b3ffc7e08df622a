-- Delivered revenue per city and month with the previous month that has data.
WITH o AS (SELECT *, coalesce(CASE WHEN regexp_full_match(o.orderdate, '\d{4}-\d{2}-\d{2}') THEN try_strptime(o.orderdate, '%Y-%m-%d') END, CASE WHEN regexp_full_match(o.orderdate, '\d{2}-\d{2}-\d{4}') THEN try_strptime(o.orderdate, '%d-%m-%Y') END, CASE WHEN regexp_full_match(o.orderdate, '\d{2}/\d{2}/\d{4}') THEN try_strptime(o.orderdate, '%d/%m/%Y') END)::DATE AS order_day FROM food_orders o),
m AS (
  SELECT r.city, date_trunc('month', o.order_day)::DATE AS order_month, sum(o.finalamount) AS revenue
  FROM o JOIN restaurants r ON r.restaurantid = o.restaurantid
  WHERE o.orderstatus = 'Delivered'
  GROUP BY r.city, order_month)
SELECT city, order_month, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(lag(revenue) OVER (PARTITION BY city ORDER BY order_month NULLS LAST) AS DECIMAL(20,2)) AS prev_month_revenue
FROM m
