SELECT p.jenjang, p.nama_prodi, a.tahun_lulus, a.label_sumber_biaya,
       sum(f.bulan_sebelum_lulus)::DOUBLE / count(f.bulan_sebelum_lulus) AS search_lead_avg,
       count(f.bulan_sebelum_lulus) AS search_lead_count,
       sum(f.bulan_sesudah_lulus)::DOUBLE / count(f.bulan_sesudah_lulus) AS hire_lag_avg,
       count(f.bulan_sesudah_lulus) AS hire_lag_count
FROM fact_outcome f
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
GROUP BY ALL
