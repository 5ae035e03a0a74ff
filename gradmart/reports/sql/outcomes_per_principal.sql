WITH granted(principal, id_prodi) AS (
    SELECT 'head_a', id_prodi FROM dim_prodi WHERE kode_prodi = 'P01'
    UNION
    SELECT 'head_b', id_prodi FROM dim_prodi WHERE kode_prodi IN ('P03', 'P08')
    UNION
    SELECT 'dean', id_prodi FROM dim_prodi WHERE kode_prodi = 'P13' OR jurusan = 'Niaga Terapan'
)
SELECT principal, id_prodi, a.tahun_lulus, count(*) AS responses,
       count(*) FILTER (split_part(s.kode_field, ':', 3) IN ('1', '3', '4', '6', '7')) AS absorbed,
       sum(f.take_home_pay)::DOUBLE / count(f.take_home_pay) AS pay_avg
FROM granted
JOIN dim_prodi p USING (id_prodi)
JOIN fact_outcome f ON f.prodi_sk = p.prodi_sk
LEFT JOIN dim_alumni a ON a.id_alumni = f.id_alumni
LEFT JOIN dim_kuesioner s ON s.item_sk = f.status_alumni_sk
GROUP BY ALL
