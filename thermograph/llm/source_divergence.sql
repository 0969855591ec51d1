-- How the sources of each language differ in their words, every word compared for every pair of sources.
WITH texts AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x60\x7B-\x7F]+') AS words
    FROM documents
),
occurrences AS (
    SELECT doc, lang, source, unnest(words) AS term FROM texts
),
kept AS (
    SELECT lang, term, count(*) AS n FROM occurrences GROUP BY ALL HAVING count(DISTINCT doc) >= 3
),
languages AS (
    SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY lang
),
counts AS (
    SELECT lang, source, term, count(*) AS n FROM occurrences SEMI JOIN kept USING (lang, term) GROUP BY ALL
),
sources AS (
    SELECT DISTINCT lang, source FROM texts
),
totals AS (
    SELECT lang, source, coalesce(sum(n), 0) AS total FROM sources LEFT JOIN counts USING (lang, source) GROUP BY ALL
),
chances AS (
    SELECT lang, source, term, coalesce(c.n, 0) AS n,
           1 + (1000000000 * (coalesce(c.n, 0) + 1)::HUGEINT) // (totals.total + v)::HUGEINT AS p,
           1 + (1000000000 * (kept.n + 1)::HUGEINT) // (languages.total + v)::HUGEINT AS q
    FROM totals JOIN languages USING (lang) JOIN kept USING (lang) LEFT JOIN counts AS c USING (lang, source, term)
),
compared AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM chances AS a JOIN chances AS b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
),
parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM sources AS a JOIN sources AS b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN compared AS c ON c.lang = a.lang AND c.source = a.source AND c.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM chances WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200
