SELECT CASE grouping(i.kode_field, p.jenjang) WHEN 1 THEN 'option' WHEN 2 THEN 'level' ELSE 'all' END AS grain,
       coalesce(i.kode_field, p.jenjang) AS member,
       count(*) AS choice_count, count(DISTINCT f.id_alumni) AS choice_respondents
FROM fact_multi_select f
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_kuesioner i ON i.item_sk = f.id_indikator_evaluasi
GROUP BY GROUPING SETS ((i.kode_field), (p.jenjang), ())
