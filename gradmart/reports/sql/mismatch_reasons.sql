WITH answers AS (
    FROM fact_outcome
    WHERE id_alumni IS NOT NULL AND id_waktu IS NOT NULL
    QUALIFY id_fact = max(id_fact) OVER (PARTITION BY id_alumni, id_waktu)
), asked AS (
    SELECT f.id_alumni, f.id_waktu,
           unnest((SELECT list(item_sk) FROM dim_kuesioner WHERE jenis_skala = 'multi_select')) AS item_sk
    FROM answers f
    JOIN dim_kuesioner s ON s.item_sk = f.status_alumni_sk
    JOIN dim_kuesioner b ON b.item_sk = f.kesesuaian_bidang_sk
    WHERE split_part(s.kode_field, ':', 3) IN ('1', '6') AND split_part(b.kode_field, ':', 3) IN ('4', '5')
), ticks AS (
    SELECT DISTINCT id_alumni, id_waktu, id_indikator_evaluasi AS item_sk, true AS tick FROM fact_multi_select
)
SELECT id_waktu, item_sk, kode_field, count(*) AS mismatched, count(tick) AS ticked, count(tick) / count(*) AS share
FROM asked
JOIN dim_kuesioner USING (item_sk)
LEFT JOIN ticks USING (id_alumni, id_waktu, item_sk)
GROUP BY ALL
