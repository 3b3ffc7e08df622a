-- Wide order view with customer and restaurant context.
SELECT o.orderid, o.customerid, o.restaurantid, o.deliverypartnerid, o.orderdate, o.ordertime, o.deliverytimeminutes,
       o.finalamount, o.orderstatus, c.city AS customer_city, r.city AS restaurant_city, r.cuisine,
       r.rating AS restaurant_rating, d.vehicletype, d.rating AS partner_rating
FROM food_orders o
JOIN customers c ON c.customerid = o.customerid
JOIN restaurants r ON r.restaurantid = o.restaurantid
JOIN delivery_partners d ON d.deliverypartnerid = o.deliverypartnerid
