WITH loads AS (
    SELECT id_waktu, tanggal_refresh, row_number() OVER (ORDER BY tanggal_refresh, id_waktu) AS step
    FROM dim_waktu WHERE tanggal_refresh IS NOT NULL
), present AS (
    SELECT id_alumni, step, tanggal_refresh, split_part(kode_field, ':', 3) AS status_code
    FROM fact_outcome JOIN loads USING (id_waktu) LEFT JOIN dim_kuesioner ON item_sk = status_alumni_sk
    WHERE id_alumni IS NOT NULL
    QUALIFY id_fact = max(id_fact) OVER (PARTITION BY id_alumni, step)
), islands AS (
    SELECT *, step - row_number() OVER (PARTITION BY id_alumni, status_code ORDER BY step) AS island FROM present
)
SELECT id_alumni, row_number() OVER (PARTITION BY id_alumni ORDER BY min(step)) AS spell_no, status_code,
       min(tanggal_refresh) AS first_date, max(tanggal_refresh) AS last_date, count(*) AS snapshots,
       max(step) = (SELECT max(step) FROM loads) AS ongoing
FROM islands
GROUP BY id_alumni, status_code, island
