WITH RECURSIVE named AS (
    SELECT DISTINCT id_perusahaan, nama_provinsi, lower(regexp_replace(company_name, '[^A-Za-z0-9]', '', 'g')) AS name
    FROM dim_perusahaan WHERE id_perusahaan IS NOT NULL
), links AS (
    SELECT DISTINCT a.id_perusahaan AS here, b.id_perusahaan AS there
    FROM named a JOIN named b USING (name, nama_provinsi)
    WHERE name NOT IN ('', 'dirahasiakan', '100lepas')
), reach(id_perusahaan, other) AS (
    SELECT DISTINCT id_perusahaan, id_perusahaan FROM named
    UNION
    SELECT id_perusahaan, there FROM reach JOIN links ON here = other
), responses AS (
    SELECT id_perusahaan AS other, count(id_fact) AS responses
    FROM dim_perusahaan LEFT JOIN fact_outcome USING (perusahaan_sk)
    GROUP BY ALL
)
SELECT id_perusahaan, min(other) AS group_id, count(*) AS group_size, sum(responses)::BIGINT AS group_responses
FROM reach JOIN responses USING (other)
GROUP BY ALL
