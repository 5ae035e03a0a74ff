SELECT p.jenjang, p.jurusan, p.nama_prodi, a.tahun_lulus, w.minggu_snapshot,
       e.label_jenis_perusahaan, e.label_tingkat_instansi, e.nama_kota, e.nama_provinsi, count(*) AS responses
FROM fact_outcome f
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
LEFT JOIN dim_waktu w ON w.id_waktu = f.id_waktu
LEFT JOIN dim_perusahaan e ON e.perusahaan_sk = f.perusahaan_sk AND e.flag_perusahaan
GROUP BY ALL
