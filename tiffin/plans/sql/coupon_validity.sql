-- Every order is compared with every promotion here; the job itself never does that.
WITH placed AS (
  SELECT couponcode, discount, coalesce(
    CASE WHEN regexp_full_match(orderdate, '\d{4}-\d{2}-\d{2}') THEN try_strptime(orderdate, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(orderdate, '\d{2}-\d{2}-\d{4}') THEN try_strptime(orderdate, '%d-%m-%Y') END,
    CASE WHEN regexp_full_match(orderdate, '\d{2}/\d{2}/\d{4}') THEN try_strptime(orderdate, '%d/%m/%Y') END)::DATE AS day
  FROM food_orders
), counted AS (
  SELECT p.promotionid, p.couponcode,
    count(*) FILTER (o.couponcode = p.couponcode AND o.day BETWEEN startdate AND enddate) AS valid_uses,
    count(*) FILTER (o.couponcode = p.couponcode AND o.day NOT BETWEEN startdate AND enddate) AS invalid_uses,
    coalesce(sum(o.discount) FILTER (o.couponcode = p.couponcode AND o.day NOT BETWEEN startdate AND enddate), 0) AS invalid_discount,
    count(*) FILTER (o.day BETWEEN startdate AND enddate) AS window_orders
  FROM promotions p LEFT JOIN placed o ON o.day IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN window_orders > 0 THEN valid_uses / window_orders END AS uptake FROM counted
