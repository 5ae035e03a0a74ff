SELECT p.jenjang, p.jurusan, w.minggu_snapshot, s.label AS status_label, count(*) AS responses,
       count(*) / sum(count(*)) OVER (PARTITION BY p.jenjang, p.jurusan, w.minggu_snapshot) AS share
FROM fact_outcome f
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_waktu w ON w.id_waktu = f.id_waktu
LEFT JOIN dim_kuesioner s ON s.item_sk = f.status_alumni_sk
GROUP BY 1, 2, 3, 4
