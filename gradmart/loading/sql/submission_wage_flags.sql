SELECT r.id_respons, u.ump_sk, u.nilai_ump, (r.take_home_pay >= u.nilai_ump::DECIMAL(30, 2) * 1.2)::INT
    AS flag_above_ump
FROM raw_responses r
LEFT JOIN dim_ump u ON u.tahun = r.tahun_lulus AND u.nama_provinsi = r.perusahaan.nama_provinsi
    AND u.nilai_ump IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.id_respons ORDER BY u.ump_sk DESC) = 1
