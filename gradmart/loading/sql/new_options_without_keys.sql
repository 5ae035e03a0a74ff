WITH offered(jenis, kode_field, label, submitted_at, id_respons) AS (
    SELECT 'status', questionnaire_id || ':f8:' || f8.kode, f8.label, submitted_at, id_respons FROM raw_responses
    UNION ALL
    SELECT 'bidang', questionnaire_id || ':f14:' || f14.kode, f14.label, submitted_at, id_respons FROM raw_responses
    UNION ALL
    SELECT 'level', questionnaire_id || ':f15:' || f15.kode, f15.label, submitted_at, id_respons FROM raw_responses
)
SELECT jenis, kode_field, label
FROM offered ANTI JOIN dim_kuesioner USING (kode_field)
WHERE kode_field IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY jenis, kode_field ORDER BY submitted_at, id_respons) = 1
