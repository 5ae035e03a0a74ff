WITH answers AS (
    SELECT p.jenjang, a.tahun_lulus, f.masa_tunggu_bekerja AS wait,
           split_part(s.kode_field, ':', 3) AS status, split_part(b.kode_field, ':', 3) AS fit,
           CASE WHEN status IN ('3', '7') AND f.take_home_pay > 0 THEN f.take_home_pay END AS owner_pay
    FROM fact_outcome f
    LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
    LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
    LEFT JOIN dim_kuesioner s ON s.item_sk = f.status_alumni_sk
    LEFT JOIN dim_kuesioner b ON b.item_sk = f.kesesuaian_bidang_sk
)
SELECT jenjang, tahun_lulus,
       count(*) FILTER (status IN ('1', '6') AND fit IN ('1', '2')) AS field_match,
       count(*) FILTER (status IN ('1', '6') AND fit IN ('1', '2', '3')) AS field_match_wide,
       count(*) FILTER (status IN ('1', '3', '6', '7') AND wait > 0 AND wait <= 6) AS fast_placement,
       count(*) FILTER (status IN ('1', '3', '6', '7') AND wait > 0 AND wait <= 12) AS fast_placement_12,
       sum(owner_pay)::DOUBLE / count(owner_pay) AS owner_pay_avg
FROM answers
GROUP BY ALL
