WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           list_filter(string_split_regex(coalesce(text, ''), '[ \t\n\x0B\f\r]+'), lambda w: w <> '') AS words
    FROM documents
), failures AS (
    SELECT t.doc_id, part, quality, toxic,
           concat(CASE WHEN len(words) < 50 THEN 'A' END,
                  CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
                  CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text) THEN 'C' END,
                  CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
                  CASE WHEN t.doc_id > min(t.doc_id) OVER (PARTITION BY text) THEN 'E' END) AS failed
    FROM texts t LEFT JOIN labels l ON l.doc_id = t.doc_id
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
    SELECT concat(a.x, b.x, c.x, d.x, e.x) AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
    SELECT filter_order, step, filter_order[step] AS letter, filter_order[1:step - 1] AS before
    FROM orders, range(1, 6) r(step)
), combinations AS (
    SELECT part, failed, count(*) AS n, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS toxic
    FROM failures GROUP BY ALL
), counted AS (
    SELECT part, filter_order, step, letter,
           sum(n) FILTER (translate(failed, before || letter, '') = failed) AS kept,
           sum(n) FILTER (translate(failed, before, '') = failed AND contains(failed, letter)) AS removed,
           sum(n) FILTER (translate(failed, before, '') <> failed AND contains(failed, letter)) AS redundant,
           sum(n) FILTER (failed = letter) AS unique_fails,
           sum(good) FILTER (translate(failed, before, '') = failed AND contains(failed, letter)) AS good_lost,
           sum(toxic) FILTER (translate(failed, before, '') = failed AND contains(failed, letter)) AS toxic_lost
    FROM combinations, steps GROUP BY ALL
)
SELECT part, filter_order, step::INT AS step,
       coalesce(kept, 0)::BIGINT AS kept, coalesce(removed, 0)::BIGINT AS removed, coalesce(redundant, 0)::BIGINT AS redundant,
       coalesce(unique_fails, 0)::BIGINT AS unique_fails, coalesce(good_lost, 0)::BIGINT AS good_lost, coalesce(toxic_lost, 0)::BIGINT AS toxic_lost,
       coalesce(sum(removed) OVER (PARTITION BY part, letter), 0)::BIGINT AS shapley
FROM counted
