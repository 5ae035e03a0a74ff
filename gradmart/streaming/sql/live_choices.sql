SELECT kode_field, bulan_snapshot, count(*) AS choice_count, count(DISTINCT id_alumni) AS choice_respondents
FROM fact_multi_select
LEFT JOIN dim_waktu USING (id_waktu)
LEFT JOIN dim_kuesioner ON item_sk = id_indikator_evaluasi
GROUP BY ALL
