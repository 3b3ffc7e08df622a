-- Least-squares line of delivery minutes on order value and their correlation.
SELECT regr_count(deliverytimeminutes::DOUBLE, finalamount::DOUBLE)::BIGINT AS n,
       regr_slope(deliverytimeminutes::DOUBLE, finalamount::DOUBLE) AS slope,
       regr_intercept(deliverytimeminutes::DOUBLE, finalamount::DOUBLE) AS intercept,
       corr(deliverytimeminutes::DOUBLE, finalamount::DOUBLE) AS correlation
FROM food_orders
