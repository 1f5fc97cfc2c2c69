WITH abbreviations AS (
    SELECT MAP {
        'AV': 'AVENUE', 'AVE': 'AVENUE', 'BLVD': 'BOULEVARD', 'CT': 'COURT', 'DR': 'DRIVE', 'LN': 'LANE',
        'PKWY': 'PARKWAY', 'PL': 'PLACE', 'RD': 'ROAD', 'SQ': 'SQUARE', 'ST': 'STREET', 'TER': 'TERRACE',
        'N': 'NORTH', 'E': 'EAST', 'S': 'SOUTH', 'W': 'WEST'
    } AS in_full
),
addresses AS (
    SELECT bbl, address, regexp_extract_all(address, '[^ ,]+') AS words FROM {{tidy_lots}} WHERE len(words) > 0
),
lot_words AS (
    SELECT bbl, address, length, coalesce(in_full[rtrim(written, '.')], written) AS word
    FROM (SELECT bbl, address, len(words) AS length, unnest(words) AS written FROM addresses), abbreviations
),
searches AS (
    SELECT query_id, regexp_extract_all(query_text, '[^ ,]+') AS words
    FROM {{tidy_queries}}
    WHERE length(query_text) >= 3
),
asked AS (
    SELECT query_id, coalesce(in_full[rtrim(typed, '.')], typed) AS term, false AS is_stem
    FROM (SELECT query_id, unnest(words) AS typed FROM searches), abbreviations
    UNION
    SELECT query_id, words[-1], true FROM searches
),
meanings AS (
    FROM (SELECT DISTINCT term, is_stem FROM asked)
    JOIN (SELECT DISTINCT word FROM lot_words)
        ON left(word, 1) = left(term, 1) AND if(is_stem, starts_with(word, term), word = term)
),
impacts AS (
    SELECT
        bbl,
        address,
        term,
        is_stem,
        count(*) OVER (PARTITION BY term, is_stem)::DOUBLE AS n,
        ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean)) AS impact
    FROM
        (SELECT bbl, address, length, term, is_stem, count(*) AS f FROM lot_words NATURAL JOIN meanings GROUP BY ALL),
        (SELECT count(*) AS total, avg(len(words)) AS mean FROM addresses)
),
scores AS (SELECT query_id, bbl, address, sum(impact) AS score FROM asked NATURAL JOIN impacts GROUP BY ALL)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, bbl)::INTEGER AS match_rank,
    bbl,
    address,
    score
FROM scores
QUALIFY match_rank <= 5
