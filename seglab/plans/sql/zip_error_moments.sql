WITH latest AS (
    SELECT parcelid, logerror, max(transactiondate) AS transactiondate
    FROM parcel_sales GROUP BY parcelid, logerror
), located AS (
    SELECT p.regionidzip, s.logerror
    FROM parcels p
    JOIN latest s ON s.parcelid = p.parcelid
    WHERE s.transactiondate BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'
      AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL
)
SELECT CASE WHEN GROUPING(regionidzip) = 1 THEN NULL ELSE regionidzip END AS regionidzip,
       GROUPING(regionidzip) = 1 AS is_total,
       count(logerror)::BIGINT AS n, avg(logerror) AS mean,
       CASE WHEN count(logerror) >= 2 THEN stddev_samp(logerror) END AS std,
       avg(logerror) - 3 * (CASE WHEN count(logerror) >= 2 THEN stddev_samp(logerror) END) AS low3,
       avg(logerror) + 3 * (CASE WHEN count(logerror) >= 2 THEN stddev_samp(logerror) END) AS high3
FROM located
GROUP BY ROLLUP (regionidzip)
