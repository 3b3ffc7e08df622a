-- Per restaurant: orders, cancellations, cancellation rate and mean minutes (half-up, 2 decimals).
SELECT r.restaurantid, r.restaurantname, r.city, r.rating,
       count(o.orderid)::BIGINT AS total_orders,
       count(*) FILTER (WHERE o.orderstatus = 'Cancelled')::BIGINT AS cancelled_orders,
       CASE WHEN count(o.orderid) > 0 THEN
         ((20000 * count(*) FILTER (WHERE o.orderstatus = 'Cancelled')::HUGEINT + count(o.orderid)) // (2 * count(o.orderid))) / 100.0
       END AS cancellation_rate_pct,
       CASE WHEN count(o.deliverytimeminutes) > 0 THEN
         ((200 * sum(o.deliverytimeminutes)::HUGEINT + count(o.deliverytimeminutes)) // (2 * count(o.deliverytimeminutes))) / 100.0
       END AS avg_delivery_time
FROM restaurants r LEFT JOIN food_orders o ON o.restaurantid = r.restaurantid
GROUP BY r.restaurantid, r.restaurantname, r.city, r.rating
