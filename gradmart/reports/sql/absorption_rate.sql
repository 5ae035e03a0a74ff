SELECT p.jenjang, p.jurusan, p.nama_prodi, a.tahun_lulus, w.minggu_snapshot,
       count(*) AS responses,
       count(*) FILTER (s.code IN ('1', '3', '4', '6', '7')) AS absorbed,
       count(*) FILTER (s.code NOT IN ('0', '1', '3', '4', '6', '7')) AS not_absorbed,
       count(*) FILTER (s.code IS NULL OR s.code = '0') AS unclassified,
       absorbed / responses AS absorption_rate
FROM fact_outcome f
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
LEFT JOIN dim_waktu w ON w.id_waktu = f.id_waktu
LEFT JOIN (SELECT item_sk, split_part(kode_field, ':', 3) AS code FROM dim_kuesioner) s
    ON s.item_sk = f.status_alumni_sk
GROUP BY 1, 2, 3, 4, 5
