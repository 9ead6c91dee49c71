WITH f AS (
    SELECT quantile_cont(age, 0.25) AS a1, quantile_cont(age, 0.75) AS a3,
           quantile_cont(annual_income, 0.25) AS i1, quantile_cont(annual_income, 0.75) AS i3,
           quantile_cont(spending_score, 0.25) AS s1, quantile_cont(spending_score, 0.75) AS s3
    FROM mall_shoppers
), b AS (
    SELECT a1 - 1.5 * (a3 - a1) AS alo, a3 + 1.5 * (a3 - a1) AS ahi,
           i1 - 1.5 * (i3 - i1) AS ilo, i3 + 1.5 * (i3 - i1) AS ihi,
           s1 - 1.5 * (s3 - s1) AS slo, s3 + 1.5 * (s3 - s1) AS shi
    FROM f
)
SELECT customer_id, age, annual_income, spending_score,
       CASE WHEN age > ahi THEN age - ahi WHEN age < alo THEN age - alo ELSE 0.0 END::DOUBLE AS age_outlier,
       CASE WHEN annual_income > ihi THEN annual_income - ihi
            WHEN annual_income < ilo THEN annual_income - ilo ELSE 0.0 END::DOUBLE AS annual_income_outlier,
       CASE WHEN spending_score > shi THEN spending_score - shi
            WHEN spending_score < slo THEN spending_score - slo ELSE 0.0 END::DOUBLE AS spending_score_outlier
FROM mall_shoppers, b
