SELECT p.jenjang, p.jurusan, p.nama_prodi, a.tahun_lulus, w.minggu_snapshot,
       t.perguruan_tinggi, t.program_studi, t.sumber_biaya, count(*) AS responses
FROM fact_outcome f
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
LEFT JOIN dim_waktu w ON w.id_waktu = f.id_waktu
LEFT JOIN dim_studi_lanjut t ON t.id_studi_lanjut = f.id_studi_lanjut
GROUP BY ALL
