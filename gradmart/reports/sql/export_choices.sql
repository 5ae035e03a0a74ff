SELECT f.id_multi_select, f.id_alumni, a.nim, a.tahun_lulus, w.minggu_snapshot, w.tanggal_refresh,
       p.jenjang, p.jurusan, p.nama_prodi, i.kode_field, i.label AS label_pertanyaan
FROM fact_multi_select f
LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
LEFT JOIN dim_waktu w ON w.id_waktu = f.id_waktu
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_kuesioner i ON i.item_sk = f.id_indikator_evaluasi
