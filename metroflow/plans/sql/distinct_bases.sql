SELECT
    (SELECT count(DISTINCT affiliated_base_number) FROM fhv_typed_table) AS bases_typed,
    (SELECT count(DISTINCT affiliated_base_number) FROM fhv_trips) AS bases_external
