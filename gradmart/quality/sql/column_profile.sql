WITH filled AS (
    SELECT 'fact_outcome' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fact_outcome
    UNION ALL BY NAME
    SELECT 'fact_range_evaluasi' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fact_range_evaluasi
    UNION ALL BY NAME
    SELECT 'fact_multi_select' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fact_multi_select
    UNION ALL BY NAME
    SELECT 'dim_alumni' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_alumni
    UNION ALL BY NAME
    SELECT 'dim_waktu' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_waktu
    UNION ALL BY NAME
    SELECT 'dim_prodi' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_prodi
    UNION ALL BY NAME
    SELECT 'dim_kuesioner' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_kuesioner
    UNION ALL BY NAME
    SELECT 'dim_perusahaan' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_perusahaan
    UNION ALL BY NAME
    SELECT 'dim_wirausaha' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_wirausaha
    UNION ALL BY NAME
    SELECT 'dim_studi_lanjut' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_studi_lanjut
    UNION ALL BY NAME
    SELECT 'dim_ump' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_ump
)
SELECT table_name, column_name, row_count, row_count - non_null AS null_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE non_null)
