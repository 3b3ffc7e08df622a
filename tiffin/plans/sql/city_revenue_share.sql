-- Revenue per restaurant city and percent of the total over these cities.
WITH c AS (
  SELECT r.city, sum(o.finalamount) AS revenue
  FROM food_orders o JOIN restaurants r ON r.restaurantid = o.restaurantid
  WHERE r.city IS NOT NULL GROUP BY r.city)
SELECT city, CAST(revenue AS DECIMAL(20,2)) AS revenue, revenue::DOUBLE / (sum(revenue) OVER ())::DOUBLE * 100 AS revenue_pct
FROM c
