SELECT w.minggu_snapshot, a.tahun_lulus, count(*) AS responses,
       count(*) FILTER (split_part(s.kode_field, ':', 3) IN ('1', '3', '4', '6', '7')) / count(*) AS absorption_rate,
       sum(f.masa_tunggu_bekerja)::DOUBLE / count(f.masa_tunggu_bekerja) AS job_wait_avg,
       sum(f.take_home_pay)::DOUBLE / count(f.take_home_pay) AS pay_avg,
       row_number() OVER (PARTITION BY w.minggu_snapshot ORDER BY a.tahun_lulus NULLS LAST) AS position
FROM fact_outcome f
LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
LEFT JOIN dim_waktu w ON w.id_waktu = f.id_waktu
LEFT JOIN dim_kuesioner s ON s.item_sk = f.status_alumni_sk
GROUP BY 1, 2
