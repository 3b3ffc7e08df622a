-- Top ten restaurants by delivered revenue from 2024-07-01 (2025-01-01 minus six months) on.
WITH o AS (SELECT *, coalesce(CASE WHEN regexp_full_match(o.orderdate, '\d{4}-\d{2}-\d{2}') THEN try_strptime(o.orderdate, '%Y-%m-%d') END, CASE WHEN regexp_full_match(o.orderdate, '\d{2}-\d{2}-\d{4}') THEN try_strptime(o.orderdate, '%d-%m-%Y') END, CASE WHEN regexp_full_match(o.orderdate, '\d{2}/\d{2}/\d{4}') THEN try_strptime(o.orderdate, '%d/%m/%Y') END)::DATE AS order_day FROM food_orders o)
SELECT r.restaurantid, r.restaurantname, r.city,
       CAST(sum(o.finalamount) AS DECIMAL(20,2)) AS total_revenue, count(o.orderid)::BIGINT AS total_orders
FROM o JOIN restaurants r ON r.restaurantid = o.restaurantid
WHERE o.orderstatus = 'Delivered' AND o.order_day >= DATE '2024-07-01'
GROUP BY r.restaurantid, r.restaurantname, r.city
ORDER BY total_revenue DESC NULLS LAST, r.restaurantid, r.restaurantname NULLS LAST, r.city NULLS LAST
LIMIT 10
