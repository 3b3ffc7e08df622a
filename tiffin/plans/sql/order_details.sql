-- First 100 joined order rows with customer and restaurant names.
SELECT o.orderid, c.name AS customer_name, r.restaurantname, o.finalamount, o.orderstatus
FROM food_orders o
JOIN customers c ON c.customerid = o.customerid
JOIN restaurants r ON r.restaurantid = o.restaurantid
ORDER BY o.orderid, customer_name NULLS LAST, r.restaurantname NULLS LAST, o.finalamount NULLS LAST, o.orderstatus NULLS LAST
LIMIT 100
