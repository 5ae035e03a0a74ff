SELECT 'dim_prodi' AS table_name, prodi_sk AS version_sk, id_prodi::VARCHAR AS business_key, valid_from, valid_to
FROM dim_prodi WHERE flag_prodi
UNION ALL
SELECT 'dim_perusahaan', perusahaan_sk, id_perusahaan, valid_from, valid_to FROM dim_perusahaan WHERE flag_perusahaan
UNION ALL
SELECT 'dim_wirausaha', wirausaha_sk, id_wirausaha, valid_from, valid_to FROM dim_wirausaha WHERE flag_wirausaha
