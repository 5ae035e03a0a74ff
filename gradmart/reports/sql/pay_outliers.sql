WITH paid AS (
    SELECT f.id_fact, f.id_alumni, p.id_prodi, p.jenjang, p.nama_prodi, f.take_home_pay,
           quantile_cont(f.take_home_pay::DOUBLE, 0.5) OVER (PARTITION BY p.id_prodi) AS pay_median
    FROM fact_outcome f
    LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk
    WHERE f.take_home_pay > 0
)
SELECT *, round(log10(take_home_pay::DOUBLE / pay_median))::INT AS magnitude
FROM paid
WHERE take_home_pay::DOUBLE > pay_median * 10 OR take_home_pay::DOUBLE * 10 < pay_median
