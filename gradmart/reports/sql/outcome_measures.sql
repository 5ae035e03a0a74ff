WITH answers AS (
    SELECT f.*, f.masa_tunggu_bekerja AS wait, p.jenjang, p.jurusan, p.nama_prodi, a.tahun_lulus,
           split_part(s.kode_field, ':', 3) AS status, split_part(b.kode_field, ':', 3) AS fit,
           status IN ('1', '3', '6', '7') AS working
    FROM fact_outcome f
    LEFT JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk AND p.flag_prodi
    LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
    LEFT JOIN dim_kuesioner s ON s.item_sk = f.status_alumni_sk
    LEFT JOIN dim_kuesioner b ON b.item_sk = f.kesesuaian_bidang_sk
)
SELECT jenjang, jurusan, nama_prodi, tahun_lulus,
       count(*) AS responses,
       count(DISTINCT id_alumni) AS graduates,
       count(*) FILTER (working OR status = '4') AS absorbed,
       count(*) FILTER (NOT working AND status NOT IN ('0', '4')) AS not_absorbed,
       count(*) FILTER (coalesce(status, '0') = '0') AS unclassified,
       absorbed / responses AS absorption_rate,
       count(*) FILTER (working AND wait > 0 AND wait <= 6) AS fast_placement,
       count(*) FILTER (working AND wait >= 0 AND wait < 3) AS wait_under_3,
       count(*) FILTER (working AND wait BETWEEN 3 AND 6) AS wait_3_to_6,
       count(*) FILTER (working AND wait > 6) AS wait_over_6,
       sum(wait)::DOUBLE / count(wait) AS job_wait_avg,
       min(wait) AS job_wait_min,
       max(wait) AS job_wait_max,
       sum(masa_tunggu_wirausaha)::DOUBLE / count(masa_tunggu_wirausaha) AS business_wait_avg,
       min(masa_tunggu_wirausaha) AS business_wait_min,
       max(masa_tunggu_wirausaha) AS business_wait_max,
       sum(bulan_sebelum_lulus)::DOUBLE / count(bulan_sebelum_lulus) AS search_lead_avg,
       sum(bulan_sesudah_lulus)::DOUBLE / count(bulan_sesudah_lulus) AS hire_lag_avg,
       sum(take_home_pay)::DOUBLE / count(take_home_pay) AS pay_avg,
       min(take_home_pay) AS pay_min,
       max(take_home_pay) AS pay_max,
       count(*) FILTER (flag_above_ump = 1) AS wage_above,
       count(*) FILTER (flag_above_ump = 0) AS wage_below,
       count(flag_above_ump) AS wage_comparable,
       wage_above / nullif(wage_comparable, 0) AS wage_above_rate,
       wage_comparable / responses AS wage_coverage_rate,
       count(*) FILTER (status IN ('1', '6') AND fit IN ('1', '2')) AS field_match,
       count(*) FILTER (status IN ('1', '6') AND fit IN ('4', '5')) AS field_mismatch
FROM answers
GROUP BY 1, 2, 3, 4
