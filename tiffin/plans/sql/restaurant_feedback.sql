-- Every restaurant with its feedback rows and mean customer rating (half-up, 2 decimals).
SELECT r.restaurantid, r.restaurantname, count(f.feedbackid)::BIGINT AS feedback_count,
       CASE WHEN count(f.customerrating) > 0 THEN
         ((200 * sum(f.customerrating)::HUGEINT + count(f.customerrating)) // (2 * count(f.customerrating))) / 100.0 END
           AS avg_customer_rating
FROM restaurants r
LEFT JOIN food_orders o ON o.restaurantid = r.restaurantid
LEFT JOIN customer_feedback f ON f.orderid = o.orderid
GROUP BY r.restaurantid, r.restaurantname
