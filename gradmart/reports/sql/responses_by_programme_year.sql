SELECT p.nama_prodi, w.tahun_snapshot, count(*) AS responses,
       row_number() OVER (ORDER BY count(*) DESC, p.nama_prodi NULLS LAST, w.tahun_snapshot NULLS LAST) AS position
FROM fact_outcome f
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_waktu w ON w.id_waktu = f.id_waktu
GROUP BY 1, 2
