WITH latest AS (
    SELECT parcelid, logerror, max(transactiondate) AS transactiondate
    FROM parcel_sales GROUP BY parcelid, logerror
), located AS (
    SELECT p.regionidzip, s.logerror, landuse.propertylandusedesc
    FROM parcels p
    JOIN latest s ON s.parcelid = p.parcelid
    LEFT JOIN land_use_types landuse ON landuse.propertylandusetypeid = p.propertylandusetypeid
    WHERE s.transactiondate BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'
      AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL
)
SELECT propertylandusedesc AS value, count(*)::BIGINT AS count
FROM located
WHERE propertylandusedesc IS NOT NULL
GROUP BY propertylandusedesc
