WITH offences AS (
    SELECT DISTINCT id_respons,
           (id_alumni IS NULL)::INT AS no_graduate,
           (NOT EXISTS (FROM dim_prodi p WHERE p.id_prodi = r.id_prodi))::INT AS unknown_programme,
           (f8.kode IS NULL OR f8.kode = '')::INT AS no_status,
           len([x FOR x IN scores IF x < 1 OR x > 5])::INT AS bad_score,
           len([x FOR x IN ticks IF x < 0 OR x > 1])::INT AS bad_tick,
           len([x FOR x IN amounts IF x < 0])::INT AS negative_amount
    FROM (
        SELECT *, list_value(*COLUMNS('^r\d+$')) AS scores, list_value(*COLUMNS('^f16\d\d$')) AS ticks,
               [take_home_pay, masa_tunggu_bekerja, bulan_sebelum_lulus, bulan_sesudah_lulus, masa_tunggu_wirausaha]
                   AS amounts
        FROM raw_responses
    ) r
)
SELECT * FROM (UNPIVOT offences ON COLUMNS(* EXCLUDE id_respons) INTO NAME rule_name VALUE bad_fields)
WHERE bad_fields > 0
