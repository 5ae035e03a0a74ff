WITH kept AS (
    SELECT s.label AS status, b.label AS field_fit, l.label AS level_fit,
           e.label_jenis_perusahaan AS employer_kind, e.nama_provinsi AS employer_province,
           o.jabatan AS business_position, t.sumber_biaya AS study_funding
    FROM fact_outcome f
    JOIN dim_alumni a ON a.id_alumni = f.id_alumni
    JOIN dim_waktu w ON w.id_waktu = f.id_waktu
    LEFT JOIN dim_kuesioner s ON s.item_sk = f.status_alumni_sk
    LEFT JOIN dim_kuesioner b ON b.item_sk = f.kesesuaian_bidang_sk
    LEFT JOIN dim_kuesioner l ON l.item_sk = f.kesesuaian_level_sk
    LEFT JOIN dim_perusahaan e ON e.perusahaan_sk = f.perusahaan_sk AND e.flag_perusahaan
    LEFT JOIN dim_wirausaha o ON o.wirausaha_sk = f.wirausaha_sk AND o.flag_wirausaha
    LEFT JOIN dim_studi_lanjut t ON t.id_studi_lanjut = f.id_studi_lanjut
    WHERE w.tahun_snapshot = '2026' AND a.tahun_lulus IN ('2022', '2023', '2024', '2025')
)
SELECT tile, label, count(*) AS responses, count(*) / (SELECT count(*) FROM kept) AS share
FROM kept UNPIVOT INCLUDE NULLS (
    label FOR tile IN (status, field_fit, level_fit, employer_kind, employer_province, business_position, study_funding)
)
GROUP BY 1, 2
