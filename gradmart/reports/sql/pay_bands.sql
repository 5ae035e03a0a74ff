WITH bands(band, lower_bound, upper_bound) AS (
    VALUES ('low', 0, 2500000), ('middle', 2500000, 5000000), ('high', 5000000, 10000000),
           ('top', 10000000, NULL), ('implausible', 10000000000, NULL)
)
SELECT band, count(id_fact) AS responses, sum(take_home_pay)::DECIMAL(28, 2) AS pay_total
FROM bands
LEFT JOIN fact_outcome ON take_home_pay >= lower_bound AND (upper_bound IS NULL OR take_home_pay < upper_bound)
GROUP BY ALL
