WITH lowered AS (
    SELECT coalesce(lang, 'und') AS lang,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
), pieces AS (
    SELECT lang, regexp_extract_all(unnest(string_split_regex(body, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM lowered
), spans AS (
    SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM (SELECT *, unnest(range(1, 6)) AS size FROM pieces)
), counted AS (
    SELECT lang, words[place : place + size - 1] AS words, count(*) AS f
    FROM spans
    GROUP BY ALL
    HAVING f >= 100
), sizes AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), candidates AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM counted WHERE len(words) > 1
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM candidates c
    WHERE NOT EXISTS (
        FROM candidates longer
        WHERE longer.lang = c.lang AND len(longer.words) > len(c.words) AND longer.a >= c.a
          AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' ')
    )
), weakest AS (
    SELECT cuts.lang, phrase, a, head.f AS l, tail.f AS r, n,
           (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN sizes ON sizes.lang = cuts.lang
    JOIN counted head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counted tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest
QUALIFY rank <= 2000
