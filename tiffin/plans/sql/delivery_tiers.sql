-- Delivery tier of every order row.
SELECT orderid, deliverytimeminutes,
       CASE WHEN deliverytimeminutes IS NULL THEN 'Unknown' WHEN deliverytimeminutes <= 20 THEN 'Fast'
            WHEN deliverytimeminutes <= 40 THEN 'On Time' WHEN deliverytimeminutes <= 60 THEN 'Delayed'
            ELSE 'Severely Delayed' END AS delivery_tier
FROM food_orders
