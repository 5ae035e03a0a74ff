SELECT p.jenjang, p.nama_prodi, a.tahun_lulus, i.grup_gap,
       count(f.skor) FILTER (i.kategori_pertanyaan = 'Kompetensi_A') AS a_count,
       avg(f.skor) FILTER (i.kategori_pertanyaan = 'Kompetensi_A') AS a_avg,
       count(f.skor) FILTER (i.kategori_pertanyaan = 'Kompetensi_B') AS b_count,
       avg(f.skor) FILTER (i.kategori_pertanyaan = 'Kompetensi_B') AS b_avg,
       b_avg - a_avg AS gap
FROM fact_range_evaluasi f
JOIN dim_kuesioner i ON i.item_sk = f.id_indikator_evaluasi
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
WHERE i.grup_gap IS NOT NULL AND i.kategori_pertanyaan IN ('Kompetensi_A', 'Kompetensi_B')
GROUP BY 1, 2, 3, 4
