WITH restated AS (
    SELECT f.id_fact, f.ump_sk AS old_ump_sk, u.ump_sk AS new_ump_sk, f.flag_above_ump AS old_flag,
           (f.take_home_pay >= u.nilai_ump::DECIMAL(30, 2) * 1.2)::INT AS new_flag
    FROM fact_outcome f
    LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
    LEFT JOIN dim_perusahaan e ON e.perusahaan_sk = f.perusahaan_sk
    LEFT JOIN dim_ump u ON u.tahun = a.tahun_lulus AND u.nama_provinsi = e.nama_provinsi AND u.nilai_ump IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f.id_fact ORDER BY u.ump_sk DESC) = 1
)
SELECT * FROM restated WHERE old_ump_sk IS DISTINCT FROM new_ump_sk OR old_flag IS DISTINCT FROM new_flag
