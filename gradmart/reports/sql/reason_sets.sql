WITH RECURSIVE ticks AS (
    SELECT DISTINCT id_alumni, id_waktu, kode_field
    FROM fact_multi_select JOIN dim_kuesioner ON item_sk = id_indikator_evaluasi
    WHERE jenis_skala = 'multi_select' AND kode_field IS NOT NULL AND id_alumni IS NOT NULL AND id_waktu IS NOT NULL
), subsets(id_alumni, id_waktu, last_reason, reasons, set_size) AS (
    SELECT id_alumni, id_waktu, kode_field, kode_field, 1 FROM ticks
    UNION ALL
    SELECT id_alumni, id_waktu, kode_field, reasons || ',' || kode_field, set_size + 1
    FROM subsets JOIN ticks USING (id_alumni, id_waktu)
    WHERE kode_field > last_reason
), everyone AS (
    SELECT count(DISTINCT (id_alumni, id_waktu)) FROM ticks
)
SELECT reasons, set_size, count(*) AS baskets, count(*) / (FROM everyone) AS support
FROM subsets
GROUP BY 1, 2
HAVING count(*) * 100 >= (FROM everyone)
