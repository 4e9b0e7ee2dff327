WITH split_docs AS (
    SELECT doc_id, regexp_extract_all(
        lower(concat_ws(' ', category, train_id, dep_region, dep_station, arr_station)),
        '[\pL\p{Nd}]+') AS terms
    FROM indexed_runs
), counted AS (
    SELECT doc_id, term, size, count(*) AS f, count(*) OVER (PARTITION BY term) AS holders
    FROM (SELECT doc_id, unnest(terms) AS term, len(terms) AS size FROM split_docs)
    GROUP BY doc_id, term, size
), wanted AS (
    SELECT search_text, unnest(string_split(lower(search_text), ' ')) AS term
    FROM unnest(['Zuvarella Centrale NTT', 'alta veskia nord', 'città 80003']) AS t(search_text)
), matches AS (
    SELECT search_text, doc_id,
           sum(ln(1 + (total - holders + 0.5) / (holders + 0.5))
               * f / (f + 1.2 * (0.25 + 0.75 * size / mean_size))) AS score
    FROM wanted JOIN counted USING (term),
         (SELECT count(*) AS total, avg(len(terms)) AS mean_size FROM split_docs)
    GROUP BY ALL
)
SELECT search_text,
       row_number() OVER (PARTITION BY search_text ORDER BY round(score, 6) DESC, doc_id DESC)::int
           AS place,
       doc_id, score, count(*) OVER (PARTITION BY search_text) AS hits
FROM matches
QUALIFY place <= 10
