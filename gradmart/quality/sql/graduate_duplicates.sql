WITH graduates AS (
    SELECT *, lower(regexp_replace(nim, '[^A-Za-z0-9]', '', 'g')) AS number,
           nullif(lower(regexp_replace(strip_accents(nama), '[^\pL\pN]', '', 'g')), '') AS plain_name
    FROM dim_alumni
)
SELECT id_alumni, nim, nama, tahun_lulus,
       min(id_alumni) OVER holders AS first_id,
       count(*) OVER holders AS registrations,
       count(DISTINCT plain_name) OVER holders = 1 AND count(plain_name) OVER holders = registrations AS same_name
FROM graduates
WHERE number <> ''
WINDOW holders AS (PARTITION BY number)
QUALIFY registrations > 1
