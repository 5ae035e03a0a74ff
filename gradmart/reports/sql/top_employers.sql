WITH hires AS (
    SELECT id_prodi, id_perusahaan, count(DISTINCT id_alumni) AS graduates
    FROM fact_outcome
    JOIN dim_prodi USING (prodi_sk)
    JOIN dim_perusahaan USING (perusahaan_sk)
    JOIN dim_kuesioner ON item_sk = status_alumni_sk
    WHERE split_part(kode_field, ':', 3) IN ('1', '6')
      AND id_alumni IS NOT NULL AND id_prodi IS NOT NULL AND id_perusahaan IS NOT NULL
    GROUP BY ALL
), newest AS (
    SELECT id_perusahaan, company_name FROM dim_perusahaan
    QUALIFY perusahaan_sk = max(perusahaan_sk) OVER (PARTITION BY id_perusahaan)
)
SELECT id_prodi, id_perusahaan, company_name, graduates,
       row_number() OVER (PARTITION BY id_prodi ORDER BY graduates DESC, id_perusahaan) AS position
FROM hires JOIN newest USING (id_perusahaan)
QUALIFY position <= 10
