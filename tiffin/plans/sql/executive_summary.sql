-- One row of seventeen headline KPIs over the raw tables.
WITH c AS (SELECT customerid, count(*) AS n FROM food_orders WHERE customerid IS NOT NULL GROUP BY customerid)
SELECT CAST(sum(finalamount) AS DECIMAL(20,2)) AS total_revenue, avg(finalamount::DOUBLE) AS avg_order_value,
       max(finalamount) AS max_order_value,
       (SELECT count(*) FROM restaurants)::BIGINT AS restaurant_count,
       (SELECT avg(rating::DOUBLE) FROM restaurants) AS avg_restaurant_rating,
       (SELECT count(DISTINCT cuisine) FROM restaurants)::BIGINT AS cuisine_count,
       (SELECT count(*) FROM customers)::BIGINT AS customer_count,
       count(*)::BIGINT AS order_count,
       (SELECT count(*) FILTER (WHERE n > 1) * 100.0 / count(*) FROM c)::DOUBLE AS repeat_customer_rate_pct,
       (SELECT sum(n)::DOUBLE / count(*) FROM c) AS avg_orders_per_customer,
       avg(deliverytimeminutes::DOUBLE) AS avg_delivery_time,
       quantile_cont(deliverytimeminutes::DOUBLE, 0.5) AS median_delivery_time,
       min(deliverytimeminutes)::INT AS min_delivery_time, max(deliverytimeminutes)::INT AS max_delivery_time,
       (SELECT avg(customerrating::DOUBLE) FROM customer_feedback) AS avg_customer_rating,
       (SELECT avg(deliveryrating::DOUBLE) FROM customer_feedback) AS avg_delivery_rating,
       (SELECT avg(foodrating::DOUBLE) FROM customer_feedback) AS avg_food_rating
FROM food_orders
