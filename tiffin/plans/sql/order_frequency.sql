-- Customers per order count with repeat and one-time shares.
WITH c AS (SELECT customerid, count(*) AS n FROM food_orders WHERE customerid IS NOT NULL GROUP BY customerid),
d AS (SELECT n AS orders_per_customer, count(*) AS num_customers FROM c GROUP BY n)
SELECT orders_per_customer::BIGINT AS orders_per_customer, num_customers::BIGINT AS num_customers,
       (SELECT count(*) FILTER (WHERE n > 1) * 100.0 / count(*) FROM c)::DOUBLE AS repeat_share_pct,
       (SELECT count(*) FILTER (WHERE n = 1) * 100.0 / count(*) FROM c)::DOUBLE AS one_time_share_pct,
       (SELECT sum(n)::DOUBLE / count(*) FROM c) AS avg_orders_per_customer
FROM d
