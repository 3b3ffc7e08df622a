-- First tenth of partners by completed deliveries, then rating (both descending, NULL first).
WITH t AS (
  SELECT deliverypartnerid, name, city, rating, completeddeliveries,
         ntile(10) OVER (ORDER BY completeddeliveries DESC NULLS FIRST, rating DESC NULLS FIRST, deliverypartnerid,
                         name, city)::INT AS decile
  FROM delivery_partners)
SELECT * FROM t WHERE decile = 1
