WITH v AS (
    UNPIVOT (
        SELECT bathroomcnt, bedroomcnt, calculatedbathnbr, calculatedfinishedsquarefeet,
               finishedsquarefeet12, lotsizesquarefeet, unitcnt, structuretaxvaluedollarcnt,
               taxvaluedollarcnt, landtaxvaluedollarcnt, taxamount
        FROM parcels
    ) ON COLUMNS(*) INTO NAME column_name VALUE value
)
SELECT column_name, count(*)::BIGINT AS n,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
       quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
FROM v
WHERE NOT isnan(value)
GROUP BY column_name
