SELECT p.jenjang, p.nama_prodi, w.minggu_snapshot, count(*) AS pay_count,
       quantile_cont(f.take_home_pay::DOUBLE, 0.25) AS pay_p25,
       quantile_cont(f.take_home_pay::DOUBLE, 0.5) AS pay_median,
       quantile_cont(f.take_home_pay::DOUBLE, 0.75) AS pay_p75,
       quantile_cont(f.take_home_pay::DOUBLE, 0.9) AS pay_p90
FROM fact_outcome f
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_waktu w ON w.id_waktu = f.id_waktu
WHERE f.take_home_pay > 0
GROUP BY ALL
