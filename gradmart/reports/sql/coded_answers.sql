SELECT * FROM (
    SELECT 'status', id_alumni, id_waktu, prodi_sk, status_alumni_sk, 1 FROM fact_outcome
    UNION ALL
    SELECT 'field_fit', id_alumni, id_waktu, prodi_sk, kesesuaian_bidang_sk, 1 FROM fact_outcome
    UNION ALL
    SELECT 'level_fit', id_alumni, id_waktu, prodi_sk, kesesuaian_level_sk, 1 FROM fact_outcome
    UNION ALL
    SELECT 'rating', id_alumni, id_waktu, prodi_sk, id_indikator_evaluasi, skor FROM fact_range_evaluasi
    UNION ALL
    SELECT 'choice', id_alumni, id_waktu, prodi_sk, id_indikator_evaluasi, 1 FROM fact_multi_select
) answers(source, id_alumni, id_waktu, prodi_sk, item_sk, answer_value)
WHERE item_sk IS NOT NULL
