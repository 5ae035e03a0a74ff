-- The control totals straight from the submissions, without any new surrogate key.
WITH submissions AS (
    SELECT *, make_timestamp(epoch_us(submitted_at))::DATE AS filled_on,
           make_timestamp(epoch_us(received_at))::DATE AS received_on,
           split_part(questionnaire_id || ':f8:' || f8.kode, ':', 3) AS status,
           list_value(*COLUMNS('^r\d+$')) AS scores, list_value(*COLUMNS('^f16\d\d$')) AS ticks
    FROM raw_responses
), dates AS (
    SELECT tanggal_refresh FROM dim_waktu WHERE tanggal_refresh IS NOT NULL
    UNION
    SELECT last_load + 7 * unnest(generate_series(1, (last_receipt - last_load) // 7 + 1))::INT
    FROM (SELECT max(tanggal_refresh) AS last_load, (SELECT max(received_on) FROM submissions) AS last_receipt
          FROM dim_waktu)
    WHERE last_receipt >= last_load
    UNION
    SELECT unnest([DATE '2026-02-04', DATE '2026-02-06'])
), loaded AS (
    SELECT *, (SELECT min(tanggal_refresh) FROM dates WHERE tanggal_refresh > received_on) AS loaded_on,
           [x FOR x IN scores IF x BETWEEN 1 AND 5] AS valid_scores,
           (SELECT prodi_sk FROM dim_prodi v
            WHERE v.id_prodi = s.id_prodi AND valid_from <= filled_on AND coalesce(valid_to > filled_on, true)
            ORDER BY valid_from DESC, prodi_sk DESC LIMIT 1) AS prodi_sk,
           (SELECT arg_max(nilai_ump, ump_sk) FROM dim_ump
            WHERE tahun = tahun_lulus AND nama_provinsi = s.perusahaan.nama_provinsi AND nilai_ump IS NOT NULL) AS wage
    FROM submissions s
    WHERE id_alumni IS NOT NULL
), shown AS (
    SELECT * FROM dates JOIN loaded ON loaded_on <= tanggal_refresh
    QUALIFY row_number() OVER (
        PARTITION BY tanggal_refresh, id_alumni ORDER BY loaded_on DESC, submitted_at DESC, id_respons DESC
    ) = 1
)
SELECT tanggal_refresh, jenjang, nama_prodi,
       count(*) AS responses,
       count(*) FILTER (status IN ('1', '3', '4', '6', '7')) AS absorbed,
       count(*) FILTER (take_home_pay >= wage::DECIMAL(30, 2) * 1.2) AS wage_above,
       sum(take_home_pay)::DECIMAL(28, 2) AS pay_total,
       sum(len(valid_scores))::BIGINT AS rating_count,
       sum(list_sum(valid_scores))::BIGINT AS rating_sum,
       sum(len([x FOR x IN ticks IF x = 1]))::BIGINT AS choice_count
FROM shown LEFT JOIN dim_prodi USING (prodi_sk)
GROUP BY ALL
