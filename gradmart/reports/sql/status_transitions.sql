WITH present AS (
    SELECT id_alumni, tanggal_refresh, id_waktu, split_part(kode_field, ':', 3) AS code
    FROM fact_outcome JOIN dim_waktu USING (id_waktu) LEFT JOIN dim_kuesioner ON item_sk = status_alumni_sk
    WHERE id_alumni IS NOT NULL AND tanggal_refresh IS NOT NULL
    QUALIFY id_fact = max(id_fact) OVER (PARTITION BY id_alumni, id_waktu)
), moves AS (
    SELECT id_alumni, code AS from_code, lead(code) OVER career AS to_code
    FROM present
    WINDOW career AS (PARTITION BY id_alumni ORDER BY tanggal_refresh, id_waktu)
    QUALIFY lead(id_waktu) OVER career IS NOT NULL
)
SELECT from_code, to_code, count(*) AS steps, count(DISTINCT id_alumni) AS graduates,
       count(*) / sum(count(*)) OVER (PARTITION BY from_code) AS share
FROM moves
GROUP BY 1, 2
