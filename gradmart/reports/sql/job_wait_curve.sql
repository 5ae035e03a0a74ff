WITH latest AS (
    SELECT f.*
    FROM fact_outcome f LEFT JOIN dim_waktu w USING (id_waktu)
    WHERE f.id_alumni IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f.id_alumni ORDER BY w.tanggal_refresh DESC NULLS LAST, f.id_fact DESC) = 1
), waits AS (
    SELECT p.jenjang, a.tahun_lulus, f.masa_tunggu_bekerja AS wait, unnest(range(25))::INT AS month
    FROM latest f
    JOIN dim_kuesioner s ON s.item_sk = f.status_alumni_sk
    LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
    LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
    WHERE split_part(s.kode_field, ':', 3) IN ('1', '3', '6', '7') AND f.masa_tunggu_bekerja >= 0
)
SELECT jenjang, tahun_lulus, month, count(*) FILTER (wait <= month) AS placed, count(*) AS working,
       placed / working AS share
FROM waits
GROUP BY jenjang, tahun_lulus, month
