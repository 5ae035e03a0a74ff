SELECT p.jurusan, p.nama_prodi, e.label_jenis_perusahaan, o.jabatan, count(*) AS responses,
       count(*) FILTER (
           (p.prodi_sk IS NOT NULL AND p.flag_prodi IS NOT TRUE)
           OR (e.perusahaan_sk IS NOT NULL AND e.flag_perusahaan IS NOT TRUE)
           OR (o.wirausaha_sk IS NOT NULL AND o.flag_wirausaha IS NOT TRUE)
       ) AS on_expired
FROM fact_outcome f
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk
LEFT JOIN dim_perusahaan e ON e.perusahaan_sk = f.perusahaan_sk
LEFT JOIN dim_wirausaha o ON o.wirausaha_sk = f.wirausaha_sk
GROUP BY ALL
