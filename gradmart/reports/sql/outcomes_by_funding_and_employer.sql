SELECT p.jurusan, a.label_sumber_biaya, e.label_jenis_perusahaan,
       count(*) AS responses,
       count(*) FILTER (split_part(s.kode_field, ':', 3) IN ('1', '3', '4', '6', '7')) AS absorbed,
       sum(f.take_home_pay)::DOUBLE / count(f.take_home_pay) AS pay_avg,
       row_number() OVER (
           ORDER BY count(*) DESC, p.jurusan NULLS LAST, a.label_sumber_biaya NULLS LAST,
                    e.label_jenis_perusahaan NULLS LAST
       ) AS position
FROM fact_outcome f
JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
JOIN dim_alumni a ON a.id_alumni = f.id_alumni
LEFT JOIN dim_perusahaan e ON e.perusahaan_sk = f.perusahaan_sk AND e.flag_perusahaan
LEFT JOIN dim_kuesioner s ON s.item_sk = f.status_alumni_sk
WHERE p.jenjang IN ('D3', 'D4') AND a.tahun_lulus IN ('2022', '2023', '2024')
GROUP BY 1, 2, 3
