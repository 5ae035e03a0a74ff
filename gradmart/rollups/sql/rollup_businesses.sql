SELECT p.jenjang, p.jurusan, p.nama_prodi, a.tahun_lulus, w.minggu_snapshot,
       o.label_tingkat_instansi, o.jabatan, o.nama_provinsi, o.nama_kota,
       count(*) AS responses,
       sum(f.masa_tunggu_wirausaha)::DOUBLE / count(f.masa_tunggu_wirausaha) AS business_wait_avg,
       min(f.masa_tunggu_wirausaha) AS business_wait_min,
       max(f.masa_tunggu_wirausaha) AS business_wait_max
FROM fact_outcome f
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
LEFT JOIN dim_waktu w ON w.id_waktu = f.id_waktu
LEFT JOIN dim_wirausaha o ON o.wirausaha_sk = f.wirausaha_sk AND o.flag_wirausaha
GROUP BY ALL
