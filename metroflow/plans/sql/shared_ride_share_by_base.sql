SELECT
    affiliated_base_number,
    count(*) AS trips,
    count(*) FILTER (WHERE sr_flag = 1) AS shared,
    CAST(count(*) FILTER (WHERE sr_flag = 1) AS DOUBLE) / count(*) AS share
FROM fhv_typed_table
GROUP BY 1
