WITH options AS (SELECT item_sk, label, split_part(kode_field, ':', 3) AS code FROM dim_kuesioner)
SELECT p.jenjang, p.jurusan, p.nama_prodi, a.tahun_lulus, w.minggu_snapshot,
       b.label AS field_fit_label, l.label AS level_fit_label,
       count(*) AS responses,
       count(*) FILTER (s.code IN ('1', '6') AND b.code IN ('1', '2')) AS field_match,
       count(*) FILTER (s.code IN ('1', '6') AND b.code IN ('4', '5')) AS field_mismatch
FROM fact_outcome f
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
LEFT JOIN dim_waktu w ON w.id_waktu = f.id_waktu
LEFT JOIN options s ON s.item_sk = f.status_alumni_sk
LEFT JOIN options b ON b.item_sk = f.kesesuaian_bidang_sk
LEFT JOIN options l ON l.item_sk = f.kesesuaian_level_sk
GROUP BY ALL
