WITH d AS (
    SELECT flower_id,
           (sepal_length - 5.0) ^ 2 + (sepal_width - 3.5) ^ 2 + (petal_length - 1.5) ^ 2 + (petal_width - 0.2) ^ 2 AS d0,
           (sepal_length - 6.0) ^ 2 + (sepal_width - 2.8) ^ 2 + (petal_length - 4.5) ^ 2 + (petal_width - 1.4) ^ 2 AS d1,
           (sepal_length - 6.8) ^ 2 + (sepal_width - 3.0) ^ 2 + (petal_length - 5.7) ^ 2 + (petal_width - 2.1) ^ 2 AS d2
    FROM flowers
)
SELECT flower_id,
       CASE WHEN d0 IS NULL THEN NULL WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END::INTEGER AS cluster,
       sqrt(CASE WHEN d0 <= d1 AND d0 <= d2 THEN d0 WHEN d1 <= d2 THEN d1 ELSE d2 END) AS distance
FROM d
