WITH waits AS (
    SELECT f.*, CASE WHEN split_part(kode_field, ':', 3) IN ('1', '3', '6', '7') THEN masa_tunggu_bekerja END
        AS working_wait
    FROM fact_outcome f LEFT JOIN dim_kuesioner ON item_sk = status_alumni_sk
)
SELECT p.jenjang, p.jurusan, p.nama_prodi, a.tahun_lulus, w.minggu_snapshot,
       count(*) FILTER (working_wait >= 0 AND working_wait < 3) AS wait_under_3,
       count(*) FILTER (working_wait BETWEEN 3 AND 6) AS wait_3_to_6,
       count(*) FILTER (working_wait > 6) AS wait_over_6,
       sum(f.masa_tunggu_bekerja)::DOUBLE / count(f.masa_tunggu_bekerja) AS job_wait_avg,
       min(f.masa_tunggu_bekerja) AS job_wait_min,
       max(f.masa_tunggu_bekerja) AS job_wait_max
FROM waits f
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
LEFT JOIN dim_waktu w ON w.id_waktu = f.id_waktu
GROUP BY ALL
