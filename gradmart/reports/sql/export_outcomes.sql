SELECT f.id_fact, f.id_alumni, a.nim, a.tahun_lulus, w.minggu_snapshot, p.jenjang, p.jurusan, p.nama_prodi,
       s.label AS status_label, b.label AS field_fit_label, l.label AS level_fit_label,
       e.company_name, e.nama_provinsi AS employer_province, o.jabatan, o.nama_provinsi AS business_province,
       t.perguruan_tinggi, t.program_studi, f.masa_tunggu_bekerja, f.take_home_pay
FROM fact_outcome f
LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
LEFT JOIN dim_waktu w ON w.id_waktu = f.id_waktu
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_kuesioner s ON s.item_sk = f.status_alumni_sk
LEFT JOIN dim_kuesioner b ON b.item_sk = f.kesesuaian_bidang_sk
LEFT JOIN dim_kuesioner l ON l.item_sk = f.kesesuaian_level_sk
LEFT JOIN dim_perusahaan e ON e.perusahaan_sk = f.perusahaan_sk AND e.flag_perusahaan
LEFT JOIN dim_wirausaha o ON o.wirausaha_sk = f.wirausaha_sk AND o.flag_wirausaha
LEFT JOIN dim_studi_lanjut t ON t.id_studi_lanjut = f.id_studi_lanjut
