WITH k AS (
    SELECT CASE WHEN lower(trim(gender)) IN ('female', 'male') THEN lower(trim(gender)) END AS gender,
           CASE WHEN age > 0 AND age <= 33 THEN '(0, 33]'
                WHEN age > 33 AND age <= 40 THEN '(33, 40]'
                WHEN age > 40 AND age <= 80 THEN '(40, 80]' END AS age_bin,
           CASE WHEN annual_income > 0 AND annual_income <= 40 THEN '(0, 40]'
                WHEN annual_income > 40 AND annual_income <= 66 THEN '(40, 66]'
                WHEN annual_income > 66 AND annual_income <= 140 THEN '(66, 140]' END AS income_bin,
           spending_score
    FROM mall_shoppers
)
SELECT gender, age_bin, income_bin, count(*)::BIGINT AS n,
       min(spending_score) AS min_score, max(spending_score) AS max_score,
       max(spending_score) - min(spending_score) AS score_range
FROM k
WHERE gender IS NOT NULL AND age_bin IS NOT NULL AND income_bin IS NOT NULL
GROUP BY gender, age_bin, income_bin
