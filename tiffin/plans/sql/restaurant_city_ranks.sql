-- Delivered revenue per restaurant with row number, rank and dense rank within its city.
WITH g AS (
  SELECT r.restaurantid, r.restaurantname, r.city, CAST(sum(o.finalamount) AS DECIMAL(20,2)) AS total_revenue
  FROM restaurants r JOIN food_orders o ON o.restaurantid = r.restaurantid
  WHERE o.orderstatus = 'Delivered'
  GROUP BY r.restaurantid, r.restaurantname, r.city)
SELECT *,
  row_number() OVER (PARTITION BY city ORDER BY total_revenue DESC NULLS FIRST, restaurantid, restaurantname)::INT AS row_num,
  rank() OVER (PARTITION BY city ORDER BY total_revenue DESC NULLS FIRST)::INT AS rank_num,
  dense_rank() OVER (PARTITION BY city ORDER BY total_revenue DESC NULLS FIRST)::INT AS dense_rank_num
FROM g
