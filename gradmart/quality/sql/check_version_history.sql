WITH versions(table_name, version_sk, business_key, valid_from, valid_to, flag) AS (
    SELECT 'dim_prodi', prodi_sk, id_prodi::VARCHAR, valid_from, valid_to, flag_prodi FROM dim_prodi
    UNION ALL
    SELECT 'dim_perusahaan', perusahaan_sk, id_perusahaan, valid_from, valid_to, flag_perusahaan FROM dim_perusahaan
    UNION ALL
    SELECT 'dim_wirausaha', wirausaha_sk, id_wirausaha, valid_from, valid_to, flag_wirausaha FROM dim_wirausaha
), neighbours AS (
    SELECT *, lead(valid_from) OVER history AS next_from, lead(version_sk) OVER history AS next_sk,
           count(*) FILTER (flag) OVER (PARTITION BY table_name, business_key) AS flagged
    FROM versions WHERE business_key IS NOT NULL
    WINDOW history AS (PARTITION BY table_name, business_key ORDER BY valid_from NULLS FIRST, version_sk)
), checked AS (
    SELECT table_name, version_sk,
           valid_from IS NULL AS no_start,
           valid_to <= valid_from AS empty_span,
           next_from IS NOT NULL AND (valid_to IS NULL OR valid_to > next_from) AS overlap,
           valid_to < next_from AS gap,
           flag AND flagged > 1 AS several_current,
           next_sk IS NULL AND flagged = 0 AS no_current
    FROM neighbours
)
SELECT table_name, version_sk, problem
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (table_name, version_sk)) INTO NAME problem VALUE found)
WHERE found
UNION ALL
SELECT table_name, version_sk, 'no_key' FROM versions WHERE business_key IS NULL
