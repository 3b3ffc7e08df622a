-- Restaurant rows whose cost for two is above the mean over all rows.
SELECT restaurantid, restaurantname, averagecost FROM restaurants
WHERE averagecost * (SELECT count(averagecost) FROM restaurants) > (SELECT sum(averagecost) FROM restaurants)
