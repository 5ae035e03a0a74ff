WITH latest AS (
    SELECT f.id_alumni, f.prodi_sk, split_part(s.kode_field, ':', 3) AS status_code, w.tanggal_refresh AS last_seen,
           max(w.tanggal_refresh) FILTER (status_code IN ('1', '3', '4', '6', '7'))
               OVER (PARTITION BY f.id_alumni) AS last_absorbed
    FROM fact_outcome f
    LEFT JOIN dim_waktu w ON w.id_waktu = f.id_waktu
    LEFT JOIN dim_kuesioner s ON s.item_sk = f.status_alumni_sk
    WHERE f.id_alumni IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f.id_alumni ORDER BY w.tanggal_refresh DESC NULLS LAST, f.id_fact DESC) = 1
)
SELECT id_alumni, nim, nama, tahun_lulus, nama_prodi, status_code, last_seen, last_absorbed
FROM latest LEFT JOIN dim_alumni USING (id_alumni) LEFT JOIN dim_prodi USING (prodi_sk)
WHERE status_code NOT IN ('0', '1', '3', '4', '6', '7')
