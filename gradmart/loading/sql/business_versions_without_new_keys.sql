WITH reports AS (
    SELECT wirausaha.* FROM raw_responses WHERE wirausaha.id_wirausaha IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY wirausaha.id_wirausaha ORDER BY submitted_at DESC, id_respons DESC) = 1
), heads AS (
    SELECT id_wirausaha, jabatan, label_tingkat_instansi, nama_kota, nama_provinsi
    FROM dim_wirausaha WHERE flag_wirausaha
    QUALIFY wirausaha_sk = max(wirausaha_sk) OVER (PARTITION BY id_wirausaha)
), changes AS (
    FROM reports EXCEPT FROM heads
), stored AS (
    SELECT *, flag_wirausaha AND id_wirausaha IN (SELECT id_wirausaha FROM changes) AS closes FROM dim_wirausaha
)
SELECT wirausaha_sk AS old_sk, id_wirausaha, jabatan, label_tingkat_instansi, nama_kota, nama_provinsi, valid_from,
       if(closes, DATE '2026-02-09', valid_to) AS valid_to, if(closes, false, flag_wirausaha) AS flag_wirausaha
FROM stored
UNION ALL
SELECT NULL, *, DATE '2026-02-09', NULL, true FROM changes
