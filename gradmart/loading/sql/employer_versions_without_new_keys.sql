WITH reports AS (
    SELECT perusahaan AS stated, make_timestamp(epoch_us(submitted_at))::DATE AS day
    FROM raw_responses
    WHERE perusahaan.id_perusahaan IS NOT NULL
      AND NOT EXISTS (
          FROM dim_perusahaan v
          WHERE v.id_perusahaan = perusahaan.id_perusahaan
              AND v.valid_from >= make_timestamp(epoch_us(submitted_at))::DATE
      )
    QUALIFY row_number() OVER (PARTITION BY perusahaan.id_perusahaan, day ORDER BY submitted_at DESC,
        id_respons DESC) = 1
), heads AS (
    SELECT struct_pack(id_perusahaan, company_name, label_jenis_perusahaan, label_tingkat_instansi, nama_kota,
        nama_provinsi),
           NULL
    FROM dim_perusahaan WHERE flag_perusahaan
    QUALIFY perusahaan_sk = max(perusahaan_sk) OVER (PARTITION BY id_perusahaan)
), changes AS (
    FROM (FROM reports UNION ALL FROM heads)
    QUALIFY stated IS DISTINCT FROM lag(stated) OVER (PARTITION BY stated.id_perusahaan ORDER BY day NULLS FIRST)
        AND day IS NOT NULL
), stored AS (
    SELECT *, (SELECT min(day) FROM changes WHERE stated.id_perusahaan = v.id_perusahaan AND v.flag_perusahaan)
        AS closed_on
    FROM dim_perusahaan v
)
SELECT perusahaan_sk AS old_sk, id_perusahaan, company_name, label_jenis_perusahaan, label_tingkat_instansi,
       nama_kota, nama_provinsi, valid_from, coalesce(closed_on, valid_to) AS valid_to,
       if(closed_on IS NULL, flag_perusahaan, false) AS flag_perusahaan
FROM stored
UNION ALL
SELECT NULL, stated.*, day, lead(day) OVER history, lead(day) OVER history IS NULL
FROM changes
WINDOW history AS (PARTITION BY stated.id_perusahaan ORDER BY day)
