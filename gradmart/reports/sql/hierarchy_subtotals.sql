SELECT w.minggu_snapshot,
       (3 - grouping(p.jenjang) - grouping(p.jurusan) - grouping(p.nama_prodi))::INT AS depth,
       p.jenjang, p.jurusan, p.nama_prodi,
       count(*) AS responses,
       count(DISTINCT f.id_alumni) AS graduates,
       count(*) FILTER (split_part(s.kode_field, ':', 3) IN ('1', '3', '4', '6', '7')) AS absorbed,
       absorbed / responses AS absorption_rate,
       sum(f.take_home_pay)::DOUBLE / count(f.take_home_pay) AS pay_avg
FROM fact_outcome f
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_waktu w ON w.id_waktu = f.id_waktu
LEFT JOIN dim_kuesioner s ON s.item_sk = f.status_alumni_sk
GROUP BY w.minggu_snapshot, ROLLUP (p.jenjang, p.jurusan, p.nama_prodi)
