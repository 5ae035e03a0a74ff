WITH outcomes AS (
    SELECT *, split_part(kode_field, ':', 3) NOT IN ('1', '3', '6', '7') AS not_working
    FROM fact_outcome LEFT JOIN dim_kuesioner ON item_sk = status_alumni_sk
), month_counts AS (
    SELECT id_waktu, unnest(['wait', 'business_wait', 'search_lead', 'hire_lag']) AS name,
           unnest([masa_tunggu_bekerja, masa_tunggu_wirausaha, bulan_sebelum_lulus, bulan_sesudah_lulus]) AS months
    FROM fact_outcome
), items AS (
    SELECT *, item_sk IS NOT NULL AND jenis_skala IS NULL AS is_option
    FROM (SELECT 'fact_range_evaluasi' AS fact_table, id_waktu, id_indikator_evaluasi FROM fact_range_evaluasi
          UNION ALL
          SELECT 'fact_multi_select', id_waktu, id_indikator_evaluasi FROM fact_multi_select)
    LEFT JOIN dim_kuesioner ON item_sk = id_indikator_evaluasi
), verdicts(fact_table, id_waktu, rule_name, offends) AS (
    SELECT 'fact_outcome', id_waktu, 'negative_' || name, months < 0 FROM month_counts
    UNION ALL
    SELECT 'fact_outcome', id_waktu, 'placeholder_' || name, months > 120 FROM month_counts
    UNION ALL
    SELECT 'fact_outcome', id_waktu, 'unknown_wage_flag', flag_above_ump NOT IN (0, 1) FROM outcomes
    UNION ALL
    SELECT fact_table, id_waktu, 'not_a_question', is_option FROM items
    UNION ALL
    SELECT 'fact_outcome', id_waktu, 'wait_without_work', masa_tunggu_bekerja IS NOT NULL AND not_working FROM outcomes
    UNION ALL
    SELECT 'fact_outcome', id_waktu, 'pay_not_positive', take_home_pay <= 0 FROM outcomes
    UNION ALL
    SELECT 'fact_outcome', id_waktu, 'pay_without_work', take_home_pay IS NOT NULL AND not_working FROM outcomes
    UNION ALL
    SELECT 'fact_outcome', id_waktu, 'wage_flag_without_pay', flag_above_ump IS NOT NULL AND take_home_pay IS NULL
    FROM outcomes
    UNION ALL
    SELECT 'fact_range_evaluasi', id_waktu, 'score_off_scale', skor NOT BETWEEN 1 AND 5 FROM fact_range_evaluasi
    UNION ALL
    SELECT 'fact_range_evaluasi', id_waktu, 'not_a_rated_question', jenis_skala <> 'range'
    FROM fact_range_evaluasi LEFT JOIN dim_kuesioner ON item_sk = id_indikator_evaluasi
    UNION ALL
    SELECT 'fact_multi_select', id_waktu, 'not_a_tick_box', jenis_skala <> 'multi_select'
    FROM fact_multi_select LEFT JOIN dim_kuesioner ON item_sk = id_indikator_evaluasi
)
SELECT fact_table, minggu_snapshot, count(*) AS fact_rows, rule_name,
       count(*) FILTER (offends) AS offending_rows, offending_rows / fact_rows AS share
FROM verdicts LEFT JOIN dim_waktu USING (id_waktu)
GROUP BY fact_table, minggu_snapshot, rule_name
