WITH q AS (
    SELECT quantile_cont(taxvaluedollarcnt, 0.75)
           + 1.5 * (quantile_cont(taxvaluedollarcnt, 0.75) - quantile_cont(taxvaluedollarcnt, 0.25)) AS upper
    FROM parcels
    WHERE taxvaluedollarcnt IS NOT NULL AND NOT isnan(taxvaluedollarcnt)
), v AS (
    SELECT regionidzip,
           CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS value
    FROM parcels
)
SELECT regionidzip, count(*)::BIGINT AS parcels, count(value)::BIGINT AS valued,
       coalesce(count_if(value > (SELECT upper FROM q)), 0)::BIGINT AS high,
       CASE WHEN count(value) > 0
            THEN coalesce(count_if(value > (SELECT upper FROM q)), 0) / count(value) END AS high_share
FROM v
GROUP BY regionidzip
