WITH selections(selection, minggu_snapshot) AS (
    SELECT 'named', '2025-W50'
    UNION ALL
    (SELECT 'latest', minggu_snapshot FROM dim_waktu WHERE tanggal_refresh IS NOT NULL
     ORDER BY tanggal_refresh DESC, id_waktu DESC LIMIT 1)
)
SELECT selection, minggu_snapshot, p.jenjang, s.label AS status_label,
       count(*) AS responses, count(DISTINCT f.id_alumni) AS graduates
FROM selections
JOIN dim_waktu w USING (minggu_snapshot)
JOIN fact_outcome f ON f.id_waktu = w.id_waktu
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_kuesioner s ON s.item_sk = f.status_alumni_sk
GROUP BY ALL
