SELECT id_perusahaan, count(*) AS responses_estimate, (sum(count(*)) OVER ())::BIGINT AS total_responses
FROM fact_outcome JOIN dim_perusahaan USING (perusahaan_sk)
WHERE id_perusahaan IS NOT NULL
GROUP BY 1
QUALIFY responses_estimate * 200 >= total_responses
