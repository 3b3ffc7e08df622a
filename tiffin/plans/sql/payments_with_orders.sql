-- First 100 payments with their order's amount and status, orphans kept.
SELECT p.paymentid, p.orderid, p.paymentstatus, o.finalamount, o.orderstatus
FROM payments p LEFT JOIN food_orders o ON o.orderid = p.orderid
ORDER BY p.paymentid, o.finalamount NULLS LAST, o.orderstatus NULLS LAST, p.paymentstatus NULLS LAST
LIMIT 100
