-- City KPI summary: orders, revenue and mean minutes (half-up, 2 decimals) per restaurant city.
SELECT r.city, count(o.orderid)::BIGINT AS totalorders, CAST(sum(o.finalamount) AS DECIMAL(20,2)) AS totalrevenue,
       CAST(CASE WHEN count(o.deliverytimeminutes) > 0 THEN
         ((200 * sum(o.deliverytimeminutes)::HUGEINT + count(o.deliverytimeminutes)) // (2 * count(o.deliverytimeminutes))) / 100.0
       END AS DECIMAL(6,2)) AS avgdeliverytime,
       TIMESTAMP '2025-01-01 00:00:00' AS lastrefreshed
FROM restaurants r JOIN food_orders o ON o.restaurantid = r.restaurantid
GROUP BY r.city
