SELECT perusahaan_sk AS old_sk,
       row_number() OVER (ORDER BY id_perusahaan NULLS LAST, valid_from NULLS LAST, perusahaan_sk) AS new_sk,
       (SELECT count(*) FROM fact_outcome f WHERE f.perusahaan_sk = e.perusahaan_sk) AS fact_rows
FROM dim_perusahaan e
