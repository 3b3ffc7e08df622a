-- Orders, discount and revenue per campaign and exact coupon code.
SELECT p.campaignname, p.couponcode, count(o.orderid)::BIGINT AS orders_using_coupon,
       CAST(sum(o.discount) AS DECIMAL(18,2)) AS total_discount_value,
       CAST(sum(o.finalamount) AS DECIMAL(20,2)) AS revenue_from_coupon_orders
FROM promotions p JOIN food_orders o ON o.couponcode = p.couponcode
GROUP BY p.campaignname, p.couponcode
