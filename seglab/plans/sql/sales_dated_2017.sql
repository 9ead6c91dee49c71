SELECT parcelid, logerror, transactiondate, recorded_at
FROM parcel_sales
WHERE transactiondate BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'
