WITH last AS (
    FROM raw_responses WHERE id_alumni IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_alumni ORDER BY submitted_at DESC, id_respons DESC) = 1
)
SELECT id_alumni,
       coalesce(n.nama, o.nama) AS nama,
       coalesce(n.nim, o.nim) AS nim,
       coalesce(n.tahun_lulus, o.tahun_lulus) AS tahun_lulus,
       coalesce(n.label_sumber_biaya, o.label_sumber_biaya) AS label_sumber_biaya,
       CASE WHEN o.id_alumni IS NULL THEN 'inserted'
            WHEN coalesce(n.nama, o.nama) IS DISTINCT FROM o.nama
              OR coalesce(n.nim, o.nim) IS DISTINCT FROM o.nim
              OR coalesce(n.tahun_lulus, o.tahun_lulus) IS DISTINCT FROM o.tahun_lulus
              OR coalesce(n.label_sumber_biaya, o.label_sumber_biaya) IS DISTINCT FROM o.label_sumber_biaya
                  THEN 'updated'
            ELSE 'unchanged'
       END AS action
FROM dim_alumni o FULL JOIN last n USING (id_alumni)
