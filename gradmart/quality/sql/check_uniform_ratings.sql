WITH scores AS (
    SELECT id_alumni, id_waktu, skor,
           first_value(prodi_sk) OVER (sheet ORDER BY id_range_evaluasi DESC) AS prodi_sk,
           count(*) OVER sheet >= 10 AND count(DISTINCT skor) OVER sheet = 1 AS uniform
    FROM fact_range_evaluasi
    WHERE id_alumni IS NOT NULL AND id_waktu IS NOT NULL AND skor BETWEEN 1 AND 5
    WINDOW sheet AS (PARTITION BY id_alumni, id_waktu)
)
SELECT p.jenjang, w.minggu_snapshot,
       count(DISTINCT (s.id_alumni, s.id_waktu)) AS sheets,
       count(DISTINCT (s.id_alumni, s.id_waktu)) FILTER (uniform) AS uniform_sheets,
       avg(skor) AS score_avg,
       avg(skor) FILTER (NOT uniform) AS varied_score_avg
FROM scores s
LEFT JOIN dim_prodi p ON p.prodi_sk = s.prodi_sk AND p.flag_prodi
LEFT JOIN dim_waktu w ON w.id_waktu = s.id_waktu
GROUP BY ALL
