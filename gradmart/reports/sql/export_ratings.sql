SELECT f.id_range_evaluasi AS id_fact, f.id_alumni, a.tahun_lulus, a.label_sumber_biaya, w.minggu_snapshot,
       p.jenjang, p.nama_prodi, i.kode_field, i.kategori_pertanyaan, i.grup_gap, f.skor
FROM fact_range_evaluasi f
LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
LEFT JOIN dim_waktu w ON w.id_waktu = f.id_waktu
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_kuesioner i ON i.item_sk = f.id_indikator_evaluasi
