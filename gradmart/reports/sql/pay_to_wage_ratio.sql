SELECT nama_provinsi, tahun, count(*) AS responses,
       avg(take_home_pay::DOUBLE / nilai_ump::DOUBLE) AS ratio_avg,
       count(*) FILTER (take_home_pay < nilai_ump) AS under_wage,
       count(*) FILTER (take_home_pay >= nilai_ump AND take_home_pay < nilai_ump::DECIMAL(30, 2) * 1.2) AS near_wage,
       count(*) FILTER (take_home_pay >= nilai_ump::DECIMAL(30, 2) * 1.2) AS above_threshold
FROM fact_outcome JOIN dim_ump USING (ump_sk)
WHERE take_home_pay > 0 AND nilai_ump > 0
GROUP BY ALL
