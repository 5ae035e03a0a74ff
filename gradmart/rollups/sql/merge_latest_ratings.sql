WITH latest AS (
    SELECT id_waktu FROM dim_waktu WHERE tanggal_refresh IS NOT NULL ORDER BY tanggal_refresh DESC,
        id_waktu DESC LIMIT 1
)
SELECT p.jenjang, p.jurusan, p.nama_prodi, i.kode_field, w.tahun_snapshot,
       count(*) AS rating_count, avg(f.skor) AS rating_avg, min(f.skor) AS rating_min, max(f.skor) AS rating_max,
       count(latest.id_waktu) AS merged_rows
FROM fact_range_evaluasi f
LEFT JOIN latest ON latest.id_waktu = f.id_waktu
LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
LEFT JOIN dim_waktu w ON w.id_waktu = f.id_waktu
LEFT JOIN dim_kuesioner i ON i.item_sk = f.id_indikator_evaluasi
GROUP BY ALL
