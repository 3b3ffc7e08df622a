-- Mean delivery minutes (half-up, 2 decimals) and order rows per restaurant city.
SELECT r.city,
       ((200 * sum(o.deliverytimeminutes)::HUGEINT + count(*)) // (2 * count(*))) / 100.0 AS avg_delivery_time,
       count(*)::BIGINT AS order_count
FROM food_orders o JOIN restaurants r ON r.restaurantid = o.restaurantid
WHERE o.deliverytimeminutes IS NOT NULL
GROUP BY r.city
