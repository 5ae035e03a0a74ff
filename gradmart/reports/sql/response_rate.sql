WITH graduates AS (
    SELECT tahun_lulus, label_sumber_biaya,
           EXISTS (FROM fact_outcome f WHERE f.id_alumni = a.id_alumni) AS outcome,
           EXISTS (FROM fact_range_evaluasi f WHERE f.id_alumni = a.id_alumni) AS any_rating,
           EXISTS (FROM fact_range_evaluasi f WHERE f.id_alumni = a.id_alumni AND skor IS NOT NULL) AS scored,
           EXISTS (FROM fact_multi_select f WHERE f.id_alumni = a.id_alumni) AS ticked
    FROM dim_alumni a
)
SELECT tahun_lulus, label_sumber_biaya, count(*) AS graduates,
       count(*) FILTER (outcome) AS with_outcome,
       count(*) FILTER (scored) AS with_ratings,
       count(*) FILTER (ticked) AS with_choices,
       count(*) FILTER (NOT (outcome OR any_rating OR ticked)) AS silent,
       with_outcome / count(*) AS response_rate
FROM graduates
GROUP BY 1, 2
