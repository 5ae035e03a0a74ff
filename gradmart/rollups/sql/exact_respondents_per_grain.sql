SELECT CASE grouping(i.kode_field, p.jenjang, w.minggu_snapshot)
           WHEN 3 THEN 'option' WHEN 5 THEN 'level' WHEN 6 THEN 'week' ELSE 'all'
       END AS grain,
       coalesce(i.kode_field, p.jenjang, w.minggu_snapshot) AS member,
       count(*) AS choice_count, count(DISTINCT f.id_alumni) AS respondents
FROM fact_multi_select f
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_waktu w ON w.id_waktu = f.id_waktu
LEFT JOIN dim_kuesioner i ON i.item_sk = f.id_indikator_evaluasi
GROUP BY GROUPING SETS ((i.kode_field), (p.jenjang), (w.minggu_snapshot), ())
