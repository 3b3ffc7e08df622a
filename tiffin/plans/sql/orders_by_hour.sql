-- Order rows per hour of HH:mm:ss order times, and the peak hour.
WITH h AS (
  SELECT substr(ordertime, 1, 2)::INT AS hour, count(*)::BIGINT AS order_count
  FROM food_orders WHERE regexp_full_match(ordertime, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
  GROUP BY hour)
SELECT hour, order_count, CASE WHEN row_number() OVER (ORDER BY order_count DESC, hour) = 1 THEN 1 ELSE 0 END AS is_peak
FROM h
