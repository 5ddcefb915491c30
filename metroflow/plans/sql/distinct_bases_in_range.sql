SELECT count(DISTINCT affiliated_base_number) AS bases
FROM fhv_typed_table
WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-03-01' AND DATE '2019-03-31'
