-- Class counts, shares, balanced weights and churn rate of the churn label.
WITH d AS (SELECT customerid, coalesce(CASE WHEN regexp_full_match(o.orderdate, '\d{4}-\d{2}-\d{2}') THEN try_strptime(o.orderdate, '%Y-%m-%d') END, CASE WHEN regexp_full_match(o.orderdate, '\d{2}-\d{2}-\d{4}') THEN try_strptime(o.orderdate, '%d-%m-%Y') END, CASE WHEN regexp_full_match(o.orderdate, '\d{2}/\d{2}/\d{4}') THEN try_strptime(o.orderdate, '%d/%m/%Y') END)::DATE AS day FROM food_orders o),
l AS (SELECT customerid, CASE WHEN (SELECT max(day) FROM d) - max(day) > 60 THEN 1 ELSE 0 END AS churn
      FROM d WHERE day IS NOT NULL AND customerid IS NOT NULL GROUP BY customerid),
c AS (SELECT churn AS label, count(*) AS count FROM l GROUP BY churn)
SELECT label::INT AS label, count::BIGINT AS count, count::DOUBLE / (SELECT sum(count) FROM c) AS share,
       (SELECT sum(count) FROM c)::DOUBLE / ((SELECT count(*) FROM c) * count) AS weight,
       coalesce((SELECT count FROM c WHERE label = 1), 0)::DOUBLE / (SELECT sum(count) FROM c) AS churn_rate
FROM c
