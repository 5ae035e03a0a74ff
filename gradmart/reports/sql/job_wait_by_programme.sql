SELECT p.nama_prodi, sum(f.masa_tunggu_bekerja)::DOUBLE / count(f.masa_tunggu_bekerja) AS job_wait_avg
FROM fact_outcome f
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
WHERE f.status_alumni_sk IN (SELECT item_sk FROM dim_kuesioner WHERE label ILIKE '%bekerja%')
GROUP BY ALL
