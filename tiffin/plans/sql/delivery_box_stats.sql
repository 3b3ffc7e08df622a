-- Box-plot statistics of delivery minutes per restaurant city.
WITH j AS (
  SELECT r.city, o.deliverytimeminutes::DOUBLE AS m
  FROM food_orders o JOIN restaurants r ON r.restaurantid = o.restaurantid
  WHERE o.deliverytimeminutes IS NOT NULL AND r.city IS NOT NULL),
q AS (
  SELECT city, count(*)::BIGINT AS n, avg(m) AS mean, quantile_cont(m, 0.25) AS q1, quantile_cont(m, 0.5) AS median,
         quantile_cont(m, 0.75) AS q3
  FROM j GROUP BY city)
SELECT q.city, q.n, q.mean, q.q1, q.median, q.q3,
       min(j.m) FILTER (WHERE j.m >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(j.m) FILTER (WHERE j.m <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE j.m < q.q1 - 1.5 * (q.q3 - q.q1) OR j.m > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS outliers
FROM q JOIN j ON j.city = q.city
GROUP BY q.city, q.n, q.mean, q.q1, q.median, q.q3
