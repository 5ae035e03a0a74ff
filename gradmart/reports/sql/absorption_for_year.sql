SELECT p.nama_prodi,
       count(*) FILTER (split_part(s.kode_field, ':', 3) IN ('1', '3', '4', '6', '7')) AS absorbed
FROM fact_outcome f
JOIN dim_waktu w ON w.id_waktu = f.id_waktu
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_kuesioner s ON s.item_sk = f.status_alumni_sk
WHERE w.tahun_snapshot = '2026'
GROUP BY ALL
