SELECT p.jurusan, i.kategori_pertanyaan, count(*) AS rating_count, avg(f.skor) AS rating_avg,
       min(f.skor) AS rating_min, max(f.skor) AS rating_max, sum(f.skor)::BIGINT AS rating_sum
FROM fact_range_evaluasi f
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_kuesioner i ON i.item_sk = f.id_indikator_evaluasi
GROUP BY ALL
