SELECT p.jurusan, a.tahun_lulus, count(*) AS responses,
       sum(f.take_home_pay)::DOUBLE / count(f.take_home_pay) AS pay_avg,
       min(f.take_home_pay) AS pay_min,
       max(f.take_home_pay) AS pay_max,
       count(*) FILTER (f.flag_above_ump = 1) AS wage_above,
       count(f.flag_above_ump) AS wage_comparable
FROM fact_outcome f
JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
WHERE p.jenjang IN ('D3', 'D4')
GROUP BY ALL
