WITH last AS (
    FROM raw_responses WHERE id_alumni IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_alumni ORDER BY submitted_at DESC, id_respons DESC) = 1
)
SELECT id_prodi, count(*) AS graduates, count(*) FILTER (f8.kode IN ('1', '3', '4', '6', '7')) AS absorbed,
       absorbed / graduates AS absorption_rate, sum(take_home_pay)::DOUBLE / count(take_home_pay) AS pay_avg
FROM last
GROUP BY 1
