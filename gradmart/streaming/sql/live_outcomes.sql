SELECT p.jenjang, p.jurusan, p.nama_prodi, w.minggu_snapshot, count(*) AS responses,
       count(*) FILTER (split_part(s.kode_field, ':', 3) IN ('1', '3', '4', '6', '7')) AS absorbed,
       count(*) FILTER (
           split_part(s.kode_field, ':', 3) IN ('1', '3', '6', '7') AND f.masa_tunggu_bekerja > 0
               AND f.masa_tunggu_bekerja <= 6
       ) AS fast_placement,
       sum(f.take_home_pay)::DOUBLE / count(f.take_home_pay) AS pay_avg
FROM fact_outcome f
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_waktu w ON w.id_waktu = f.id_waktu
LEFT JOIN dim_kuesioner s ON s.item_sk = f.status_alumni_sk
GROUP BY ALL
