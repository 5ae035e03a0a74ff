SELECT a.tahun_lulus, i.kode_field, count(*) AS choice_count, count(DISTINCT f.id_alumni) AS choice_respondents
FROM fact_multi_select f
LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
LEFT JOIN dim_kuesioner i ON i.item_sk = f.id_indikator_evaluasi
GROUP BY ALL
