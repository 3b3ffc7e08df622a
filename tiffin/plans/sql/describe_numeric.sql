-- Count, mean, sample std, min, quartiles and max of minutes and amount.
SELECT 'deliverytimeminutes' AS column_name, count(deliverytimeminutes)::BIGINT AS count,
       avg(deliverytimeminutes::DOUBLE) AS mean, stddev_samp(deliverytimeminutes::DOUBLE) AS std,
       min(deliverytimeminutes)::DOUBLE AS min, quantile_cont(deliverytimeminutes::DOUBLE, 0.25) AS p25,
       quantile_cont(deliverytimeminutes::DOUBLE, 0.5) AS p50, quantile_cont(deliverytimeminutes::DOUBLE, 0.75) AS p75,
       max(deliverytimeminutes)::DOUBLE AS max
FROM food_orders
UNION ALL
SELECT 'finalamount', count(finalamount)::BIGINT, avg(finalamount::DOUBLE), stddev_samp(finalamount::DOUBLE),
       min(finalamount)::DOUBLE, quantile_cont(finalamount::DOUBLE, 0.25), quantile_cont(finalamount::DOUBLE, 0.5),
       quantile_cont(finalamount::DOUBLE, 0.75), max(finalamount)::DOUBLE
FROM food_orders
