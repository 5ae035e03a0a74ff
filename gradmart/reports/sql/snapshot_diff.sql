WITH loads AS (
    SELECT id_waktu, lag(id_waktu) OVER (ORDER BY tanggal_refresh, id_waktu) AS previous
    FROM dim_waktu WHERE tanggal_refresh IS NOT NULL
    QUALIFY previous IS NOT NULL
), answers AS (
    FROM fact_outcome WHERE id_alumni IS NOT NULL
    QUALIFY id_fact = max(id_fact) OVER (PARTITION BY id_alumni, id_waktu)
), later AS (
    SELECT answers.* FROM answers JOIN loads USING (id_waktu)
), earlier AS (
    SELECT answers.* REPLACE (loads.id_waktu AS id_waktu) FROM answers JOIN loads ON answers.id_waktu = previous
), compared AS (
    SELECT id_waktu, id_alumni,
           CASE WHEN o.id_fact IS NULL THEN 'added' WHEN n.id_fact IS NULL THEN 'removed' ELSE 'changed' END
               AS change_kind,
           CASE WHEN change_kind = 'changed' THEN concat_ws(
               ',',
               if(o.prodi_sk IS DISTINCT FROM n.prodi_sk, 'prodi_sk', NULL),
               if(o.status_alumni_sk IS DISTINCT FROM n.status_alumni_sk, 'status_alumni_sk', NULL),
               if(o.perusahaan_sk IS DISTINCT FROM n.perusahaan_sk, 'perusahaan_sk', NULL),
               if(o.wirausaha_sk IS DISTINCT FROM n.wirausaha_sk, 'wirausaha_sk', NULL),
               if(o.id_studi_lanjut IS DISTINCT FROM n.id_studi_lanjut, 'id_studi_lanjut', NULL),
               if(o.take_home_pay IS DISTINCT FROM n.take_home_pay, 'take_home_pay', NULL)
           ) END AS changed_columns,
           o.id_fact AS old_id_fact, n.id_fact AS new_id_fact
    FROM earlier o FULL JOIN later n USING (id_waktu, id_alumni)
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
