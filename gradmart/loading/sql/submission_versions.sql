WITH submissions AS (
    SELECT DISTINCT id_respons, make_timestamp(epoch_us(submitted_at))::DATE AS submitted_on,
           id_prodi, perusahaan.id_perusahaan, wirausaha.id_wirausaha
    FROM raw_responses
)
SELECT id_respons, submitted_on,
       (SELECT prodi_sk FROM dim_prodi v
        WHERE v.id_prodi = s.id_prodi AND valid_from <= submitted_on AND coalesce(valid_to > submitted_on, true)
        ORDER BY valid_from DESC, prodi_sk DESC LIMIT 1) AS prodi_sk,
       (SELECT perusahaan_sk FROM dim_perusahaan v
        WHERE v.id_perusahaan = s.id_perusahaan AND valid_from <= submitted_on
            AND coalesce(valid_to > submitted_on, true)
        ORDER BY valid_from DESC, perusahaan_sk DESC LIMIT 1) AS perusahaan_sk,
       (SELECT wirausaha_sk FROM dim_wirausaha v
        WHERE v.id_wirausaha = s.id_wirausaha AND valid_from <= submitted_on AND coalesce(valid_to > submitted_on, true)
        ORDER BY valid_from DESC, wirausaha_sk DESC LIMIT 1) AS wirausaha_sk
FROM submissions s
