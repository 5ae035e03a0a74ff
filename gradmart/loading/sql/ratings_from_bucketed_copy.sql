SELECT a.tahun_lulus, a.label_sumber_biaya, i.kategori_pertanyaan, count(*) AS rating_count,
       avg(f.skor) AS rating_avg, min(f.skor) AS rating_min, max(f.skor) AS rating_max
FROM fact_range_evaluasi f
LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
LEFT JOIN dim_kuesioner i ON i.item_sk = f.id_indikator_evaluasi
GROUP BY ALL
