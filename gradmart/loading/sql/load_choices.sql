WITH last AS (
    SELECT id_alumni, id_respons, COLUMNS('^f16\d\d$') FROM raw_responses WHERE id_alumni IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_alumni ORDER BY submitted_at DESC, id_respons DESC) = 1
)
SELECT id_alumni, kode_field,
       (SELECT max(item_sk) FROM dim_kuesioner i WHERE jenis = 'indikator' AND i.kode_field = s.kode_field)
           AS id_indikator_evaluasi,
       id_respons
FROM (UNPIVOT last ON COLUMNS('^f16\d\d$') INTO NAME kode_field VALUE tick) s
WHERE tick = 1
