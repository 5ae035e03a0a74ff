WITH latest AS (
    FROM dim_waktu WHERE tanggal_refresh IS NOT NULL ORDER BY tanggal_refresh DESC, id_waktu DESC LIMIT 1
), last AS (
    SELECT id_alumni, list_value(*COLUMNS('^r\d+$')) AS scores, list_value(*COLUMNS('^f16\d\d$')) AS ticks
    FROM raw_responses WHERE id_alumni IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_alumni ORDER BY submitted_at DESC, id_respons DESC) = 1
), carried AS (
    SELECT DISTINCT fact, id_alumni, indicator
    FROM (
        SELECT 'outcome' AS fact, id_alumni, id_waktu, 0 AS indicator FROM fact_outcome
        UNION ALL
        SELECT 'rating', id_alumni, id_waktu, id_indikator_evaluasi FROM fact_range_evaluasi
        UNION ALL
        SELECT 'choice', id_alumni, id_waktu, id_indikator_evaluasi FROM fact_multi_select
    ) JOIN latest USING (id_waktu) ANTI JOIN last USING (id_alumni)
    WHERE id_alumni IS NOT NULL AND indicator IS NOT NULL
), counts(table_name, rows_before, rows_carried, rows_new) AS (
    SELECT 'fact_outcome', (SELECT count(*) FROM fact_outcome), (SELECT count(*) FROM carried WHERE fact = 'outcome'),
           (SELECT count(*) FROM last)
    UNION ALL
    SELECT 'fact_range_evaluasi', (SELECT count(*) FROM fact_range_evaluasi),
           (SELECT count(*) FROM carried WHERE fact = 'rating'),
           (SELECT count(*) FROM (SELECT unnest(scores) AS score FROM last) WHERE score BETWEEN 1 AND 5)
    UNION ALL
    SELECT 'fact_multi_select', (SELECT count(*) FROM fact_multi_select),
           (SELECT count(*) FROM carried WHERE fact = 'choice'),
           (SELECT count(*) FROM (SELECT unnest(ticks) AS tick FROM last) WHERE tick = 1)
    UNION ALL
    SELECT 'dim_alumni', (SELECT count(*) FROM dim_alumni), 0,
        (SELECT count(*) FROM last ANTI JOIN dim_alumni USING (id_alumni))
    UNION ALL
    SELECT 'dim_waktu', (SELECT count(*) FROM dim_waktu), 0, 1
    UNION ALL
    SELECT 'quarantine', 0, 0, (SELECT count(DISTINCT id_respons) FROM raw_responses WHERE id_alumni IS NULL)
)
SELECT *, rows_before + rows_carried + rows_new AS rows_after FROM counts
