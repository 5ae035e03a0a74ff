SELECT p.jenjang, p.jurusan, a.tahun_lulus, w.minggu_snapshot,
       count(*) AS responses,
       count(f.flag_above_ump) AS wage_comparable,
       count(*) FILTER (f.flag_above_ump = 1) AS wage_above,
       wage_above / nullif(wage_comparable, 0) AS wage_above_rate,
       wage_comparable / responses AS wage_coverage_rate
FROM fact_outcome f
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
LEFT JOIN dim_waktu w ON w.id_waktu = f.id_waktu
GROUP BY 1, 2, 3, 4
