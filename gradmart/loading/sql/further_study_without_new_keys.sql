WITH reports AS (
    SELECT id_respons, unnest(studi_lanjut) FROM raw_responses
    WHERE studi_lanjut.perguruan_tinggi IS NOT NULL AND studi_lanjut.program_studi IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY studi_lanjut.perguruan_tinggi, studi_lanjut.program_studi ORDER BY submitted_at DESC,
            id_respons DESC
    ) = 1
)
SELECT o.id_studi_lanjut AS old_id, perguruan_tinggi, program_studi,
       if(n.id_respons IS NULL, o.sumber_biaya, n.sumber_biaya) AS sumber_biaya,
       CASE WHEN o.id_studi_lanjut IS NULL THEN 'inserted'
            WHEN n.id_respons IS NOT NULL AND n.sumber_biaya IS DISTINCT FROM o.sumber_biaya THEN 'updated'
            ELSE 'unchanged'
       END AS action
FROM dim_studi_lanjut o FULL JOIN reports n USING (perguruan_tinggi, program_studi)
