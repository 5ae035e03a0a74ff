WITH chosen AS (
    SELECT status_alumni_sk AS status, kesesuaian_bidang_sk AS field_fit, kesesuaian_level_sk AS level_fit
    FROM fact_outcome
)
SELECT question, split_part(kode_field, ':', 3) AS code, count(DISTINCT item_sk) AS options, count(*) AS responses
FROM (UNPIVOT chosen ON COLUMNS(*) INTO NAME question VALUE item_sk)
JOIN dim_kuesioner USING (item_sk)
GROUP BY ALL
