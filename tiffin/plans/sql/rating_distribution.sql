-- Rows per customer rating with the mean and the smallest most frequent rating.
WITH d AS (SELECT customerrating AS rating, count(*)::BIGINT AS count FROM customer_feedback
           WHERE customerrating IS NOT NULL GROUP BY customerrating)
SELECT rating, count, (SELECT avg(customerrating::DOUBLE) FROM customer_feedback) AS mean_rating,
       (SELECT rating FROM d ORDER BY count DESC, rating LIMIT 1) AS mode_rating
FROM d
