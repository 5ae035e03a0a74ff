WITH latest AS (
    FROM dim_waktu WHERE tanggal_refresh IS NOT NULL ORDER BY tanggal_refresh DESC, id_waktu DESC LIMIT 1
), facts(fact_table, fact_key, id_waktu) AS (
    SELECT 'fact_outcome', id_fact, id_waktu FROM fact_outcome
    UNION ALL
    SELECT 'fact_range_evaluasi', id_range_evaluasi, id_waktu FROM fact_range_evaluasi
    UNION ALL
    SELECT 'fact_multi_select', id_multi_select, id_waktu FROM fact_multi_select
)
SELECT fact_table, (SELECT tanggal_refresh FROM latest) AS refresh_key, count(fact_key) AS fact_rows,
       count(latest.id_waktu) AS latest_rows, count(fact_key) - count(w.tanggal_refresh) AS undated_rows
FROM (VALUES ('fact_outcome'), ('fact_range_evaluasi'), ('fact_multi_select')) names(fact_table)
LEFT JOIN facts USING (fact_table)
LEFT JOIN latest ON latest.id_waktu = facts.id_waktu
LEFT JOIN dim_waktu w ON w.id_waktu = facts.id_waktu
GROUP BY 1
