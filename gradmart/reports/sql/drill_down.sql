WITH labelled AS (
    SELECT p.jenjang, p.jurusan, p.nama_prodi, split_part(s.kode_field, ':', 3) IN ('1', '3', '4', '6', '7') AS hit
    FROM fact_outcome f
    LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
    LEFT JOIN dim_kuesioner s ON s.item_sk = f.status_alumni_sk
), clicks(depth, member, hit) AS (
    SELECT 1, jenjang, hit FROM labelled
    UNION ALL
    SELECT 2, jurusan, hit FROM labelled WHERE jenjang = 'D3'
    UNION ALL
    SELECT 3, nama_prodi, hit FROM labelled WHERE jenjang = 'D3' AND jurusan = 'Sistem Digital'
)
SELECT depth, member, count(*) AS responses, count(*) FILTER (hit) AS absorbed, absorbed / responses AS absorption_rate
FROM clicks
GROUP BY 1, 2
