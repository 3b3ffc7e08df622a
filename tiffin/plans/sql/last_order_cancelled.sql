-- Customer rows whose latest order (day, time, id; NULL first, descending) is Cancelled.
WITH o AS (SELECT *, coalesce(CASE WHEN regexp_full_match(o.orderdate, '\d{4}-\d{2}-\d{2}') THEN try_strptime(o.orderdate, '%Y-%m-%d') END, CASE WHEN regexp_full_match(o.orderdate, '\d{2}-\d{2}-\d{4}') THEN try_strptime(o.orderdate, '%d-%m-%Y') END, CASE WHEN regexp_full_match(o.orderdate, '\d{2}/\d{2}/\d{4}') THEN try_strptime(o.orderdate, '%d/%m/%Y') END)::DATE AS order_day FROM food_orders o),
latest AS (
  SELECT customerid, orderstatus, row_number() OVER (PARTITION BY customerid
      ORDER BY order_day DESC NULLS FIRST, ordertime DESC NULLS FIRST, orderid DESC, orderstatus DESC) AS rn
  FROM o)
SELECT c.customerid, c.name FROM customers c
JOIN latest l ON l.customerid = c.customerid AND l.rn = 1 AND l.orderstatus = 'Cancelled'
