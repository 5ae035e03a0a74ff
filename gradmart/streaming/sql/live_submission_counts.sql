SELECT make_timestamp(epoch_us(submitted_at))::DATE AS submitted_on, id_prodi,
       count(DISTINCT id_respons) AS submissions,
       count(DISTINCT id_respons) FILTER (received_at > submitted_at + INTERVAL 24 HOURS) AS late_submissions,
       make_timestamp(epoch_us(max(received_at))) AS last_received_at
FROM raw_responses
GROUP BY ALL
