SELECT i.kode_field, p.jenjang, w.minggu_snapshot, count(*) AS rating_count,
       count(*) FILTER (f.skor = 1) AS score_1,
       count(*) FILTER (f.skor = 2) AS score_2,
       count(*) FILTER (f.skor = 3) AS score_3,
       count(*) FILTER (f.skor = 4) AS score_4,
       count(*) FILTER (f.skor = 5) AS score_5,
       count(*) FILTER (f.skor IS NULL) AS unscored,
       count(*) FILTER (f.skor NOT BETWEEN 1 AND 5) AS out_of_range,
       sum(f.skor)::BIGINT AS rating_sum
FROM fact_range_evaluasi f
LEFT JOIN dim_kuesioner i ON i.item_sk = f.id_indikator_evaluasi
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_waktu w ON w.id_waktu = f.id_waktu
GROUP BY ALL
