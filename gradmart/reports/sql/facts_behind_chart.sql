SELECT f.id_fact, a.nim, a.tahun_lulus, s.label AS status_label, e.company_name, e.label_jenis_perusahaan,
       f.masa_tunggu_bekerja, f.take_home_pay
FROM fact_outcome f
JOIN dim_alumni a ON a.id_alumni = f.id_alumni
JOIN dim_kuesioner s ON s.item_sk = f.status_alumni_sk
JOIN dim_perusahaan e ON e.perusahaan_sk = f.perusahaan_sk AND e.flag_perusahaan
WHERE f.masa_tunggu_bekerja > 3 AND f.masa_tunggu_bekerja <= 24
  AND f.take_home_pay >= 1000000 AND f.take_home_pay < 5000000
  AND f.flag_above_ump = 0
  AND split_part(s.kode_field, ':', 3) IN ('1', '6')
  AND e.label_jenis_perusahaan NOT IN ('Pemerintah', 'BUMN')
  AND a.tahun_lulus <> '2020'
  AND a.nim IS NOT NULL
