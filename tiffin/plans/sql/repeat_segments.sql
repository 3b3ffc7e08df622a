-- Customers (NULL id is one) with exactly one order row against those with more.
SELECT CASE WHEN n = 1 THEN 'One-Time' ELSE 'Repeat' END AS segment, count(*)::BIGINT AS num_customers
FROM (SELECT customerid, count(*) AS n FROM food_orders GROUP BY customerid)
GROUP BY segment
