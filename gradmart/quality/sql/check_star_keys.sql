WITH links AS (
    SELECT 'fact_outcome' AS fact_table,
           unnest(['id_alumni', 'id_waktu', 'prodi_sk', 'status_alumni_sk', 'kesesuaian_bidang_sk',
               'kesesuaian_level_sk',
                   'perusahaan_sk', 'id_studi_lanjut', 'wirausaha_sk']) AS key_column
    UNION ALL
    SELECT fact_table, unnest(['id_alumni', 'id_waktu', 'prodi_sk', 'id_indikator_evaluasi'])
    FROM (VALUES ('fact_range_evaluasi'), ('fact_multi_select')) names(fact_table)
), used AS (
    SELECT 'fact_outcome' AS fact_table, id_fact AS fact_key, key_column, key
    FROM fact_outcome UNPIVOT INCLUDE NULLS (key FOR key_column IN (
        id_alumni, id_waktu, prodi_sk, status_alumni_sk, kesesuaian_bidang_sk, kesesuaian_level_sk,
        perusahaan_sk, id_studi_lanjut, wirausaha_sk
    ))
    UNION ALL
    SELECT 'fact_range_evaluasi', id_range_evaluasi, key_column, key
    FROM fact_range_evaluasi UNPIVOT INCLUDE NULLS (key FOR key_column IN (id_alumni, id_waktu, prodi_sk,
        id_indikator_evaluasi))
    UNION ALL
    SELECT 'fact_multi_select', id_multi_select, key_column, key
    FROM fact_multi_select UNPIVOT INCLUDE NULLS (key FOR key_column IN (id_alumni, id_waktu, prodi_sk,
        id_indikator_evaluasi))
), dimension_rows(key_column, key, expired) AS (
    SELECT 'id_alumni', id_alumni, false FROM dim_alumni
    UNION ALL SELECT 'id_waktu', id_waktu, false FROM dim_waktu
    UNION ALL SELECT 'id_studi_lanjut', id_studi_lanjut, false FROM dim_studi_lanjut
    UNION ALL SELECT 'prodi_sk', prodi_sk, flag_prodi IS NOT TRUE FROM dim_prodi
    UNION ALL SELECT 'perusahaan_sk', perusahaan_sk, flag_perusahaan IS NOT TRUE FROM dim_perusahaan
    UNION ALL SELECT 'wirausaha_sk', wirausaha_sk, flag_wirausaha IS NOT TRUE FROM dim_wirausaha
    UNION ALL
    SELECT unnest(['status_alumni_sk', 'kesesuaian_bidang_sk', 'kesesuaian_level_sk', 'id_indikator_evaluasi']),
        item_sk, false
    FROM dim_kuesioner
), known AS (
    SELECT key_column, key, bool_or(expired) AS expired, count(*) AS copies FROM dimension_rows GROUP BY ALL
)
SELECT fact_table, key_column, count(fact_key) AS fact_rows,
       count(fact_key) - count(key) AS null_rows,
       count(key) FILTER (copies IS NULL) AS orphan_rows,
       count(DISTINCT key) FILTER (copies IS NULL) AS orphan_keys,
       count(*) FILTER (expired) AS expired_rows,
       (SELECT count(*) FROM known k WHERE k.key_column = links.key_column AND k.copies > 1) AS repeated_keys
FROM links LEFT JOIN used USING (fact_table, key_column) LEFT JOIN known USING (key_column, key)
GROUP BY fact_table, links.key_column
