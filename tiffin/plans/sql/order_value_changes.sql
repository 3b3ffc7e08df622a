-- Previous and next delivered order amounts per customer.
WITH o AS (SELECT customerid, orderid, coalesce(CASE WHEN regexp_full_match(o.orderdate, '\d{4}-\d{2}-\d{2}') THEN try_strptime(o.orderdate, '%Y-%m-%d') END, CASE WHEN regexp_full_match(o.orderdate, '\d{2}-\d{2}-\d{4}') THEN try_strptime(o.orderdate, '%d-%m-%Y') END, CASE WHEN regexp_full_match(o.orderdate, '\d{2}/\d{2}/\d{4}') THEN try_strptime(o.orderdate, '%d/%m/%Y') END)::DATE AS order_day, finalamount FROM food_orders o WHERE o.orderstatus = 'Delivered'),
w AS (
  SELECT *,
    lag(finalamount) OVER (PARTITION BY customerid ORDER BY order_day NULLS LAST, orderid, finalamount) AS previous_order_amount,
    lead(finalamount) OVER (PARTITION BY customerid ORDER BY order_day NULLS LAST, orderid, finalamount) AS next_order_amount
  FROM o)
SELECT customerid, orderid, order_day, finalamount, previous_order_amount, next_order_amount,
       CAST(finalamount - previous_order_amount AS DECIMAL(11,2)) AS change_vs_previous
FROM w
