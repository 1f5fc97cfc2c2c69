WITH addresses AS (
    SELECT bbl, address, regexp_extract_all(address, '[^ ,]+') AS words FROM {{tidy_lots}} WHERE len(words) > 0
),
occurrences AS (
    SELECT bbl, address, length, word, count(*) AS f
    FROM (SELECT bbl, address, len(words) AS length, unnest(words) AS word FROM addresses)
    GROUP BY ALL
),
impacts AS (
    SELECT
        bbl,
        address,
        word,
        count(*) OVER (PARTITION BY word)::DOUBLE AS n,
        ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean)) AS impact
    FROM occurrences, (SELECT count(*) AS total, avg(len(words)) AS mean FROM addresses)
),
asked AS (
    SELECT DISTINCT query_id, unnest(regexp_extract_all(query_text, '[^ ,]+')) AS word
    FROM {{tidy_queries}}
    WHERE length(query_text) >= 3
),
scores AS (SELECT query_id, bbl, address, sum(impact) AS score FROM asked JOIN impacts USING (word) GROUP BY ALL)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, bbl)::INTEGER AS match_rank,
    bbl,
    address,
    score
FROM scores
QUALIFY match_rank <= 5
