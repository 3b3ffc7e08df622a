WITH baskets AS (SELECT DISTINCT orderid, fooditemid FROM order_items),
total AS (SELECT count(DISTINCT orderid) AS n FROM order_items),
sold AS (SELECT fooditemid, count(*) AS n FROM baskets GROUP BY fooditemid),
pairs AS (
  SELECT a.fooditemid AS item_a, b.fooditemid AS item_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.orderid = b.orderid AND a.fooditemid < b.fooditemid
  GROUP BY ALL HAVING count(*) >= 2
)
SELECT item_a, item_b, orders_together, orders_together / total.n AS support,
       (orders_together / total.n) / ((sa.n / total.n) * (sb.n / total.n)) AS lift
FROM pairs JOIN sold sa ON sa.fooditemid = item_a JOIN sold sb ON sb.fooditemid = item_b CROSS JOIN total
