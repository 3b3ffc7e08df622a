WITH trips AS (
  SELECT orderid, CASE WHEN pickuplatitude BETWEEN -90 AND 90 AND droplatitude BETWEEN -90 AND 90
      AND pickuplongitude BETWEEN -180 AND 180 AND droplongitude BETWEEN -180 AND 180
    THEN 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(droplatitude::DOUBLE - pickuplatitude::DOUBLE) / 2), 2)
      + cos(radians(pickuplatitude::DOUBLE)) * cos(radians(droplatitude::DOUBLE))
        * pow(sin(radians(droplongitude::DOUBLE - pickuplongitude::DOUBLE) / 2), 2)))) END AS km
  FROM delivery_trips
), longest AS (SELECT orderid, max(km) AS distance_km FROM trips GROUP BY orderid),
kitchen AS (SELECT restaurantid, avg(preparationminutes) AS restaurant_prep_time FROM delivery_trips GROUP BY restaurantid)
SELECT o.orderid, o.restaurantid, distance_km, restaurant_prep_time
FROM food_orders o LEFT JOIN longest USING (orderid) LEFT JOIN kitchen ON kitchen.restaurantid = o.restaurantid
