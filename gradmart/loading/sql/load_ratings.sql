WITH last AS (
    SELECT id_alumni, id_respons, COLUMNS('^r\d+$') FROM raw_responses WHERE id_alumni IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_alumni ORDER BY submitted_at DESC, id_respons DESC) = 1
)
SELECT id_alumni, kode_field,
       (SELECT max(item_sk) FROM dim_kuesioner i WHERE jenis = 'indikator' AND i.kode_field = s.kode_field)
           AS id_indikator_evaluasi,
       id_respons, skor
FROM (UNPIVOT last ON COLUMNS('^r\d+$') INTO NAME kode_field VALUE skor) s
WHERE skor BETWEEN 1 AND 5
