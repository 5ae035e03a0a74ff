SELECT p.jenjang, p.jurusan, p.nama_prodi, a.tahun_lulus, w.minggu_snapshot, s.label AS status_label,
       sum(f.take_home_pay)::DOUBLE / count(f.take_home_pay) AS pay_avg,
       min(f.take_home_pay) AS pay_min,
       max(f.take_home_pay) AS pay_max,
       count(*) FILTER (f.flag_above_ump = 1) AS wage_above,
       count(*) FILTER (f.flag_above_ump = 0) AS wage_below,
       count(f.flag_above_ump) AS wage_comparable,
       count(*) AS responses
FROM fact_outcome f
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
LEFT JOIN dim_waktu w ON w.id_waktu = f.id_waktu
LEFT JOIN dim_kuesioner s ON s.item_sk = f.status_alumni_sk
GROUP BY ALL
