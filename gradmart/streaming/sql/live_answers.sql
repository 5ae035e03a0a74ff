SELECT id_alumni, id_respons, make_timestamp(epoch_us(r.submitted_at)) AS submitted_at, id_prodi,
       f8.kode AS status_code, perusahaan.id_perusahaan AS id_perusahaan, take_home_pay,
       count(DISTINCT id_respons) OVER (PARTITION BY id_alumni) AS submissions
FROM raw_responses r
WHERE id_alumni IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_alumni ORDER BY r.submitted_at DESC, id_respons DESC) = 1
