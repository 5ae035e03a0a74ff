SELECT i.label AS label_pertanyaan, i.kategori_pertanyaan, avg(f.skor) AS rating_avg,
       row_number() OVER (ORDER BY i.kategori_pertanyaan NULLS LAST, i.label NULLS LAST) AS position
FROM fact_range_evaluasi f
JOIN dim_kuesioner i ON i.item_sk = f.id_indikator_evaluasi
WHERE i.jenis_skala = 'range'
GROUP BY 1, 2
