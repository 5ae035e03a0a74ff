SELECT e.id_perusahaan, e.company_name, count(*) AS responses, count(DISTINCT f.id_alumni) AS graduates
FROM fact_outcome f
JOIN dim_perusahaan e ON e.perusahaan_sk = f.perusahaan_sk AND e.flag_perusahaan
WHERE contains(lower(e.company_name), 'café')
   OR contains(lower(e.company_name), '100%')
   OR contains(lower(e.company_name), 'pt. ')
GROUP BY ALL
