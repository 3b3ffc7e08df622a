-- First 100 same-city partner pairs whose mean delivery times differ by more than 20 minutes.
SELECT a.deliverypartnerid AS partner_a, b.deliverypartnerid AS partner_b, a.city,
       a.averagedeliverytime AS a_avg_time, b.averagedeliverytime AS b_avg_time
FROM delivery_partners a JOIN delivery_partners b
  ON a.city = b.city AND a.deliverypartnerid < b.deliverypartnerid
 AND abs(a.averagedeliverytime - b.averagedeliverytime) > 20
ORDER BY partner_a, partner_b, a_avg_time, b_avg_time
LIMIT 100
