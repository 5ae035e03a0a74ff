WITH histories AS (
    SELECT id_alumni, count(DISTINCT id_waktu) AS snapshots, max(take_home_pay) AS best_pay
    FROM fact_outcome
    WHERE id_alumni IS NOT NULL
    GROUP BY ALL
)
SELECT a.tahun_lulus, h.snapshots, count(*) AS graduates, sum(best_pay)::DOUBLE / count(best_pay) AS best_pay_avg
FROM histories h
LEFT JOIN dim_alumni a USING (id_alumni)
GROUP BY ALL
