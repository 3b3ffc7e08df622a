-- Restaurants ranked in the top three of their city by delivered revenue, ties included.
WITH g AS (
  SELECT r.restaurantid, r.restaurantname, r.city, CAST(sum(o.finalamount) AS DECIMAL(20,2)) AS total_revenue
  FROM restaurants r JOIN food_orders o ON o.restaurantid = r.restaurantid
  WHERE o.orderstatus = 'Delivered'
  GROUP BY r.restaurantid, r.restaurantname, r.city),
k AS (SELECT *, rank() OVER (PARTITION BY city ORDER BY total_revenue DESC NULLS FIRST)::INT AS city_rank FROM g)
SELECT * FROM k WHERE city_rank <= 3
