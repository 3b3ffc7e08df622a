-- Revenue and joined order rows per cuisine, NULL cuisine dropped.
SELECT r.cuisine, CAST(sum(o.finalamount) AS DECIMAL(20,2)) AS revenue, count(*)::BIGINT AS order_rows
FROM food_orders o JOIN restaurants r ON r.restaurantid = o.restaurantid
WHERE r.cuisine IS NOT NULL
GROUP BY r.cuisine
