WITH labelled AS (
    SELECT f.id_alumni, p.jenjang, p.jurusan, p.nama_prodi, a.tahun_lulus, w.minggu_snapshot,
           p.jenjang = 'D4' AS in_level, p.jurusan = 'Sistem Digital' AS in_department,
           a.tahun_lulus = '2024' AS in_cohort
    FROM fact_outcome f
    LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
    LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
    LEFT JOIN dim_waktu w ON w.id_waktu = f.id_waktu
), offers(member, member_value, id_alumni) AS (
    SELECT 'jenjang', jenjang, id_alumni FROM labelled WHERE in_cohort
    UNION ALL
    SELECT 'jurusan', jurusan, id_alumni FROM labelled WHERE in_cohort AND in_level
    UNION ALL
    SELECT 'nama_prodi', nama_prodi, id_alumni FROM labelled WHERE in_cohort AND in_level AND in_department
    UNION ALL
    SELECT 'minggu_snapshot', minggu_snapshot, id_alumni FROM labelled WHERE in_cohort AND in_level AND in_department
    UNION ALL
    SELECT 'tahun_lulus', tahun_lulus, id_alumni FROM labelled WHERE in_level AND in_department
)
SELECT member, member_value, count(*) AS responses, count(DISTINCT id_alumni) AS graduates
FROM offers
WHERE member_value IS NOT NULL
GROUP BY ALL
