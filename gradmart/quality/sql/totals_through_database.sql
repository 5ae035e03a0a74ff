SELECT tanggal_refresh, prodi_sk, count(*) AS responses, count(take_home_pay) AS pay_count,
       sum(take_home_pay)::DECIMAL(28, 2) AS pay_total, min(masa_tunggu_bekerja) AS job_wait_min
FROM fact_outcome LEFT JOIN dim_waktu USING (id_waktu)
GROUP BY ALL
