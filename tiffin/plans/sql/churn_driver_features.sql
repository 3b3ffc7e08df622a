WITH dated AS (
  SELECT orderid, customerid, finalamount, CASE
    WHEN regexp_full_match(orderdate, '\d{4}-\d{2}-\d{2}') THEN try_strptime(orderdate, '%Y-%m-%d')
    WHEN regexp_full_match(orderdate, '\d{2}-\d{2}-\d{4}') THEN try_strptime(orderdate, '%d-%m-%Y')
    WHEN regexp_full_match(orderdate, '\d{2}/\d{2}/\d{4}') THEN try_strptime(orderdate, '%d/%m/%Y') END::DATE AS d
  FROM food_orders
), trend AS (
  SELECT customerid, CASE WHEN count(DISTINCT d) > 1
    THEN regr_slope(customerrating::DOUBLE, datediff('day', DATE '2023-01-01', d)) END AS rating_trend
  FROM dated JOIN customer_feedback USING (orderid)
  WHERE d IS NOT NULL AND customerrating IS NOT NULL GROUP BY customerid
), latest AS (SELECT max(d) AS latest FROM dated)
SELECT customerid, datediff('day', max(d), any_value(latest))::INT AS recency_days,
       count(*) / (datediff('month', min(d), any_value(latest)) + 1) AS orders_per_month,
       sum(finalamount)::DECIMAL(20,2) AS customer_lifetime_value,
       stddev_samp(finalamount::DOUBLE) AS basket_value_volatility, any_value(rating_trend) AS rating_trend
FROM dated CROSS JOIN latest LEFT JOIN trend USING (customerid)
WHERE d IS NOT NULL GROUP BY customerid
