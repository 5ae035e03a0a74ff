WITH options AS (
    SELECT item_sk, split_part(kode_field, ':', 3) AS code FROM dim_kuesioner
), outcomes AS (
    SELECT p.jenjang, s.code AS status, b.code AS fit,
           CASE WHEN s.code IN ('1', '3', '6', '7') THEN masa_tunggu_bekerja END AS wait
    FROM fact_outcome f
    LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
    LEFT JOIN options s ON s.item_sk = f.status_alumni_sk
    LEFT JOIN options b ON b.item_sk = f.kesesuaian_bidang_sk
)
SELECT unnest(['request', 'drill', 'subtotals', 'rollup', 'live']) AS route, jenjang,
       count(*) AS responses,
       count(*) FILTER (status IN ('1', '3', '4', '6', '7', '8')) AS absorbed,
       count(*) FILTER (status IN ('1', '6') AND fit IN ('1', '2', '3')) AS field_match,
       count(*) FILTER (wait > 0 AND wait <= 9) AS fast_placement,
       count(*) FILTER (wait >= 0 AND wait < 4) AS wait_short,
       count(*) FILTER (wait BETWEEN 4 AND 12) AS wait_middle,
       count(*) FILTER (wait > 12) AS wait_long
FROM outcomes
GROUP BY jenjang
