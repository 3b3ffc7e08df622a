-- Mean, median and maximum spend per ordering customer.
WITH s AS (SELECT customerid, coalesce(sum(finalamount), 0)::DOUBLE AS spend FROM food_orders
           WHERE customerid IS NOT NULL GROUP BY customerid)
SELECT count(*)::BIGINT AS customers, avg(spend) AS mean_spend, quantile_cont(spend, 0.5) AS median_spend,
       max(spend) AS max_spend
FROM s
