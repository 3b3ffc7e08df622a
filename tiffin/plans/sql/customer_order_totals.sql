-- Stored order counter of every customer row plus the orders of its id.
SELECT c.customerid, c.totalorders AS totalorders_before,
       (c.totalorders + coalesce(n.added, 0))::BIGINT AS totalorders_after
FROM customers c LEFT JOIN (SELECT customerid, count(*) AS added FROM food_orders GROUP BY customerid) n
  ON n.customerid = c.customerid
