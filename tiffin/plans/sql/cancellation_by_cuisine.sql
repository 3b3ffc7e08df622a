-- Cancelled orders, all orders and cancellation rate (half-up, 2 decimals) per cuisine.
SELECT r.cuisine,
       count(*) FILTER (WHERE o.orderstatus = 'Cancelled')::BIGINT AS cancelled_orders,
       count(*)::BIGINT AS total_orders,
       ((20000 * count(*) FILTER (WHERE o.orderstatus = 'Cancelled')::HUGEINT + count(*)) // (2 * count(*))) / 100.0
           AS cancellation_rate_pct
FROM food_orders o JOIN restaurants r ON r.restaurantid = o.restaurantid
GROUP BY r.cuisine
