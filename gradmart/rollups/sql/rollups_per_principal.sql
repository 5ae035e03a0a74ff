WITH facts AS (
    SELECT 'outcome' AS fact, * FROM fact_outcome
    UNION ALL BY NAME
    SELECT 'rating' AS fact, * FROM fact_range_evaluasi
    UNION ALL BY NAME
    SELECT 'choice' AS fact, * FROM fact_multi_select
), granted(principal, id_prodi) AS (
    SELECT 'head_a', id_prodi FROM dim_prodi WHERE kode_prodi = 'P01'
    UNION
    SELECT 'head_b', id_prodi FROM dim_prodi WHERE kode_prodi IN ('P03', 'P08')
    UNION
    SELECT 'dean', id_prodi FROM dim_prodi WHERE kode_prodi = 'P13' OR jurusan = 'Niaga Terapan'
), labelled AS (
    SELECT f.*, principal, selection, if(p.flag_prodi, p.nama_prodi, NULL) AS nama_prodi, a.tahun_lulus,
           split_part(s.kode_field, ':', 3) AS status,
           CASE WHEN status IN ('1', '6') THEN split_part(b.kode_field, ':', 3) END AS fit,
           CASE WHEN status IN ('1', '3', '6', '7') THEN masa_tunggu_bekerja END AS working_wait
    FROM facts f
    JOIN dim_prodi p ON p.prodi_sk = f.prodi_sk
    JOIN granted g ON g.id_prodi = p.id_prodi
    LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
    LEFT JOIN dim_waktu w ON w.id_waktu = f.id_waktu
    LEFT JOIN dim_kuesioner s ON s.item_sk = f.status_alumni_sk
    LEFT JOIN dim_kuesioner b ON b.item_sk = f.kesesuaian_bidang_sk
    JOIN (VALUES ('all'), ('week')) selections(selection) ON selection = 'all' OR w.minggu_snapshot = '2025-W50'
), rollups(rollup_name, fact, measures) AS (
    VALUES ('rollup_main', 'outcome',
            ['responses', 'absorbed', 'fast_placement', 'job_wait_avg', 'pay_avg', 'field_match', 'field_mismatch']),
           ('rollup_job_wait', 'outcome',
            ['wait_under_3', 'wait_3_to_6', 'wait_over_6', 'job_wait_avg', 'job_wait_min', 'job_wait_max']),
           ('rollup_pay', 'outcome',
            ['pay_avg', 'pay_min', 'pay_max', 'wage_above', 'wage_below', 'wage_comparable', 'responses']),
           ('rollup_job_fit', 'outcome', ['responses', 'field_match', 'field_mismatch']),
           ('rollup_employers', 'outcome', ['responses']),
           ('rollup_businesses', 'outcome',
            ['responses', 'business_wait_avg', 'business_wait_min', 'business_wait_max']),
           ('rollup_further_study', 'outcome', ['responses']),
           ('rollup_ratings', 'rating', ['rating_avg', 'rating_min', 'rating_max', 'rating_count']),
           ('rollup_choices', 'choice', ['choice_count', 'choice_respondents'])
), inputs AS (
    SELECT *,
           CASE WHEN measure LIKE 'job_wait%' THEN masa_tunggu_bekerja
                WHEN measure LIKE 'business_wait%' THEN masa_tunggu_wirausaha
                WHEN measure LIKE 'pay%' THEN take_home_pay ELSE skor
           END AS amount,
           CASE measure
               WHEN 'absorbed' THEN status IN ('1', '3', '4', '6', '7')
               WHEN 'fast_placement' THEN working_wait > 0 AND working_wait <= 6
               WHEN 'wait_under_3' THEN working_wait >= 0 AND working_wait < 3
               WHEN 'wait_3_to_6' THEN working_wait BETWEEN 3 AND 6 WHEN 'wait_over_6' THEN working_wait > 6
               WHEN 'field_match' THEN fit IN ('1', '2') WHEN 'field_mismatch' THEN fit IN ('4', '5')
               WHEN 'wage_above' THEN flag_above_ump = 1 WHEN 'wage_below' THEN flag_above_ump = 0
               WHEN 'wage_comparable' THEN flag_above_ump IS NOT NULL ELSE true
           END AS counts
    FROM labelled JOIN (SELECT rollup_name, fact, unnest(measures) AS measure FROM rollups) USING (fact)
)
SELECT principal, selection, rollup_name, nama_prodi, tahun_lulus, measure,
       CASE right(measure, 4) WHEN '_avg' THEN sum(amount)::DOUBLE / count(amount)
           WHEN '_min' THEN min(amount) WHEN '_max' THEN max(amount)
           ELSE if(measure = 'choice_respondents', count(DISTINCT id_alumni), count(*) FILTER (counts))
       END AS measure_value
FROM inputs
GROUP BY principal, selection, rollup_name, nama_prodi, tahun_lulus, measure
