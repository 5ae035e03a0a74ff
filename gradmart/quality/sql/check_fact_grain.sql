SELECT 'fact_outcome' AS fact_table, id_alumni, id_waktu, NULL::BIGINT AS id_indikator_evaluasi,
       count(*) AS copies, max(id_fact) AS kept_key,
       count(DISTINCT (
           prodi_sk, status_alumni_sk, kesesuaian_bidang_sk, kesesuaian_level_sk, perusahaan_sk, id_studi_lanjut,
           wirausaha_sk, ump_sk, masa_tunggu_bekerja, bulan_sebelum_lulus, bulan_sesudah_lulus, masa_tunggu_wirausaha,
           take_home_pay, flag_above_ump
       )) > 1 AS conflicting
FROM fact_outcome
WHERE id_alumni IS NOT NULL AND id_waktu IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'fact_range_evaluasi', id_alumni, id_waktu, id_indikator_evaluasi, count(*), max(id_range_evaluasi),
       count(DISTINCT (prodi_sk, skor)) > 1
FROM fact_range_evaluasi
WHERE id_alumni IS NOT NULL AND id_waktu IS NOT NULL AND id_indikator_evaluasi IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'fact_multi_select', id_alumni, id_waktu, id_indikator_evaluasi, count(*), max(id_multi_select),
       count(DISTINCT [prodi_sk]) > 1
FROM fact_multi_select
WHERE id_alumni IS NOT NULL AND id_waktu IS NOT NULL AND id_indikator_evaluasi IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
