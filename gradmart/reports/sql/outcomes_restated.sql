WITH programmes AS (
    SELECT prodi_sk, max(prodi_sk) FILTER (flag_prodi) OVER (PARTITION BY id_prodi) AS programme_today
    FROM dim_prodi WHERE id_prodi IS NOT NULL
), employers AS (
    SELECT perusahaan_sk, max(perusahaan_sk) FILTER (flag_perusahaan) OVER (PARTITION BY id_perusahaan)
        AS employer_today
    FROM dim_perusahaan WHERE id_perusahaan IS NOT NULL
)
SELECT p.jenjang, p.jurusan, p.nama_prodi, e.nama_provinsi, count(*) AS responses,
       count(*) FILTER (programme_today <> f.prodi_sk OR employer_today <> f.perusahaan_sk) AS restated
FROM fact_outcome f
LEFT JOIN programmes ON programmes.prodi_sk = f.prodi_sk
LEFT JOIN employers ON employers.perusahaan_sk = f.perusahaan_sk
LEFT JOIN dim_prodi p ON p.prodi_sk = programme_today
LEFT JOIN dim_perusahaan e ON e.perusahaan_sk = employer_today
GROUP BY ALL
