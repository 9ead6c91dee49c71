SELECT parcelid, logerror, max(transactiondate) AS transactiondate
FROM parcel_sales
GROUP BY parcelid, logerror
