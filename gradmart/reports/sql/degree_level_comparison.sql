WITH labelled AS (
    SELECT p.jenjang, p.jurusan, a.tahun_lulus, w.minggu_snapshot,
           CASE WHEN split_part(s.kode_field, ':', 3) IN ('1', '3', '4', '6', '7') THEN 1 ELSE 0 END AS hit
    FROM fact_outcome f
    JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi AND p.jenjang IN ('D3', 'D4')
    LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
    LEFT JOIN dim_waktu w ON w.id_waktu = f.id_waktu
    LEFT JOIN dim_kuesioner s ON s.item_sk = f.status_alumni_sk
)
SELECT jurusan, tahun_lulus, minggu_snapshot,
       count(*) FILTER (jenjang = 'D3') AS d3_responses,
       count(*) FILTER (jenjang = 'D4') AS d4_responses,
       avg(hit) FILTER (jenjang = 'D3') AS d3_rate,
       avg(hit) FILTER (jenjang = 'D4') AS d4_rate,
       d4_rate - d3_rate AS rate_difference
FROM labelled
GROUP BY 1, 2, 3
