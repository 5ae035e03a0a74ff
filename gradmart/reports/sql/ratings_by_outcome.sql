WITH outcomes AS (
    SELECT id_alumni, id_waktu, coalesce(split_part(kode_field, ':', 3), '0') AS code
    FROM fact_outcome LEFT JOIN dim_kuesioner ON item_sk = status_alumni_sk
    QUALIFY id_fact = max(id_fact) OVER (PARTITION BY id_alumni, id_waktu)
)
SELECT CASE WHEN code IS NULL THEN 'no_outcome'
            WHEN code = '0' THEN 'unclassified'
            WHEN code IN ('1', '3', '4', '6', '7') THEN 'absorbed'
            ELSE 'not_absorbed'
       END AS outcome,
       kode_field, count(*) AS rating_count, avg(skor) AS rating_avg
FROM fact_range_evaluasi
LEFT JOIN outcomes USING (id_alumni, id_waktu)
LEFT JOIN dim_kuesioner ON item_sk = id_indikator_evaluasi
GROUP BY ALL
