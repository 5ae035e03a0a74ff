WITH outcomes AS (
    SELECT prodi_sk, minggu_snapshot, count(*) AS responses,
           count(*) FILTER (split_part(kode_field, ':', 3) IN ('1', '3', '4', '6', '7')) / count(*) AS absorption_rate
    FROM fact_outcome JOIN dim_waktu USING (id_waktu) LEFT JOIN dim_kuesioner ON item_sk = status_alumni_sk
    GROUP BY ALL
), ratings AS (
    SELECT prodi_sk, minggu_snapshot, count(*) AS rating_count, avg(skor) AS rating_avg
    FROM fact_range_evaluasi JOIN dim_waktu USING (id_waktu)
    GROUP BY ALL
), choices AS (
    SELECT prodi_sk, minggu_snapshot, count(DISTINCT id_alumni) AS choice_respondents
    FROM fact_multi_select JOIN dim_waktu USING (id_waktu)
    GROUP BY ALL
), cards AS (
    FROM outcomes
    FULL JOIN ratings USING (prodi_sk, minggu_snapshot)
    FULL JOIN choices USING (prodi_sk, minggu_snapshot)
)
SELECT prodi_sk, nama_prodi, minggu_snapshot, coalesce(responses, 0) AS responses, absorption_rate,
       coalesce(rating_count, 0) AS rating_count, rating_avg, coalesce(choice_respondents, 0) AS choice_respondents,
       CASE WHEN absorption_rate IS NOT NULL
            THEN rank() OVER (PARTITION BY minggu_snapshot ORDER BY absorption_rate DESC NULLS LAST)
       END AS absorption_rank
FROM cards JOIN dim_prodi USING (prodi_sk)
WHERE flag_prodi AND minggu_snapshot IS NOT NULL
