WITH entries AS (
    SELECT id_alumni, nama_provinsi, nama_kota, true AS is_job
    FROM fact_outcome JOIN dim_perusahaan USING (perusahaan_sk) WHERE flag_perusahaan
    UNION ALL
    SELECT id_alumni, nama_provinsi, nama_kota, false
    FROM fact_outcome JOIN dim_wirausaha USING (wirausaha_sk) WHERE flag_wirausaha
)
SELECT nama_provinsi, nama_kota, tahun_lulus, count(*) FILTER (is_job) AS jobs, count(*) FILTER (NOT is_job)
    AS businesses,
       count(*) AS workplaces, count(DISTINCT entries.id_alumni) AS graduates
FROM entries LEFT JOIN dim_alumni USING (id_alumni)
GROUP BY ALL
