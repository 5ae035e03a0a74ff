SELECT p.jenjang, a.tahun_lulus, list(f.take_home_pay::DOUBLE ORDER BY f.take_home_pay) AS pay
FROM fact_outcome f
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
WHERE f.take_home_pay > 0
GROUP BY ALL
