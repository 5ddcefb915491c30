SELECT *, CAST(pickup_datetime AS DATE) AS pickup_day FROM fhv_typed_table
