WITH loads AS (
    SELECT id_waktu, tanggal_refresh, row_number() OVER (ORDER BY tanggal_refresh, id_waktu) AS step
    FROM dim_waktu WHERE tanggal_refresh IS NOT NULL
), present AS (
    SELECT id_alumni, step, min(step) OVER (PARTITION BY id_alumni) AS first_step,
           CASE WHEN split_part(kode_field, ':', 3) IN ('1', '3', '4', '6', '7') THEN 1 ELSE 0 END AS hit
    FROM fact_outcome JOIN loads USING (id_waktu) LEFT JOIN dim_kuesioner ON item_sk = status_alumni_sk
    WHERE id_alumni IS NOT NULL
    QUALIFY id_fact = max(id_fact) OVER (PARTITION BY id_alumni, step)
)
SELECT id_waktu, tanggal_refresh,
       (SELECT count(*) FROM present WHERE step = l.step) AS graduates,
       (SELECT count(DISTINCT id_alumni) FROM present WHERE first_step = l.step) AS first_seen,
       (SELECT count(*) FROM (
           SELECT id_alumni FROM present WHERE step = l.step - 1 EXCEPT SELECT id_alumni
           FROM present WHERE step = l.step
       )) AS dropped,
       (SELECT count(DISTINCT id_alumni) FROM present WHERE step <= l.step) AS seen_so_far,
       (SELECT avg(hit) FROM present WHERE step = l.step) AS absorption_rate,
       (SELECT avg(hit) FROM present WHERE step = l.step)
           - (SELECT avg(hit) FROM present WHERE step = l.step - 1) AS rate_change
FROM loads l
