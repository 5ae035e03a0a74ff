WITH facts(fact_table, id_alumni) AS (
    SELECT 'fact_outcome', id_alumni FROM fact_outcome
    UNION ALL
    SELECT 'fact_range_evaluasi', id_alumni FROM fact_range_evaluasi
    UNION ALL
    SELECT 'fact_multi_select', id_alumni FROM fact_multi_select
)
SELECT fact_table, tahun_lulus, label_sumber_biaya, count(*) AS fact_rows
FROM facts LEFT JOIN dim_alumni USING (id_alumni)
GROUP BY ALL
