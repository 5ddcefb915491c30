SELECT count(*) FILTER (WHERE pulocationid IS NULL AND dolocationid IS NULL) AS trips FROM fhv_typed_table
