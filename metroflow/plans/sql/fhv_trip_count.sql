SELECT count(*) AS trips FROM fhv_typed_table
