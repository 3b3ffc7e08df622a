-- Mean minutes and joined rows per traffic level of the order's city and day.
WITH o AS (SELECT *, coalesce(CASE WHEN regexp_full_match(o.orderdate, '\d{4}-\d{2}-\d{2}') THEN try_strptime(o.orderdate, '%Y-%m-%d') END, CASE WHEN regexp_full_match(o.orderdate, '\d{2}-\d{2}-\d{4}') THEN try_strptime(o.orderdate, '%d-%m-%Y') END, CASE WHEN regexp_full_match(o.orderdate, '\d{2}/\d{2}/\d{4}') THEN try_strptime(o.orderdate, '%d/%m/%Y') END)::DATE AS order_day FROM food_orders o)
SELECT w.trafficlevel,
       CASE WHEN count(o.deliverytimeminutes) > 0 THEN
         ((200 * sum(o.deliverytimeminutes)::HUGEINT + count(o.deliverytimeminutes)) // (2 * count(o.deliverytimeminutes))) / 100.0
       END AS avg_delivery_time,
       count(*)::BIGINT AS order_count
FROM o JOIN restaurants r ON r.restaurantid = o.restaurantid
JOIN traffic w ON w.city = r.city AND w.date = o.order_day
GROUP BY w.trafficlevel
