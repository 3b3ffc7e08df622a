-- Order rows, share and revenue per order payment method.
SELECT paymentmethod, count(*)::BIGINT AS order_count, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct,
       CAST(sum(finalamount) AS DECIMAL(20,2)) AS revenue
FROM food_orders WHERE paymentmethod IS NOT NULL GROUP BY paymentmethod
