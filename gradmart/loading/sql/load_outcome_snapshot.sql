WITH latest AS (
    FROM dim_waktu WHERE tanggal_refresh IS NOT NULL ORDER BY tanggal_refresh DESC, id_waktu DESC LIMIT 1
), answers AS (
    SELECT id_alumni, 'submitted' AS origin, questionnaire_id || ':f8:' || f8.kode AS status_key,
           masa_tunggu_bekerja, take_home_pay
    FROM raw_responses WHERE id_alumni IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_alumni ORDER BY submitted_at DESC, id_respons DESC) = 1
    UNION ALL
    SELECT id_alumni, 'carried', kode_field, masa_tunggu_bekerja, take_home_pay
    FROM fact_outcome
    JOIN latest USING (id_waktu)
    LEFT JOIN dim_kuesioner ON item_sk = status_alumni_sk
    ANTI JOIN raw_responses USING (id_alumni)
    WHERE id_alumni IS NOT NULL
    QUALIFY id_fact = max(id_fact) OVER (PARTITION BY id_alumni)
)
SELECT *, strftime(tanggal_refresh, '%G-W%V') AS minggu_snapshot, strftime(tanggal_refresh, '%Y-%m') AS bulan_snapshot,
       strftime(tanggal_refresh, '%Y') AS tahun_snapshot
FROM (SELECT *, (SELECT tanggal_refresh + 7 FROM latest) AS tanggal_refresh FROM answers)
