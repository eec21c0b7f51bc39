WITH RECURSIVE spellings AS (
    SELECT city, count(*) AS n_transactions, trim(lower(nfc_normalize(city)), ' ') AS folded
    FROM shop_transactions
    WHERE city IS NOT NULL
    GROUP BY city
), shortened AS (
    SELECT folded, place, left(folded, place) || substr(folded, place + 2) AS rest
    FROM (SELECT DISTINCT folded, unnest(range(length(folded))) AS place FROM spellings)
), links(a, b) AS (
    SELECT x.folded, y.folded FROM shortened x JOIN shortened y USING (place, rest)
    UNION
    SELECT folded, rest FROM shortened WHERE rest IN (SELECT folded FROM spellings)
    UNION
    SELECT rest, folded FROM shortened WHERE rest IN (SELECT folded FROM spellings)
), reach(a, b) AS (
    SELECT folded, folded FROM spellings
    UNION
    SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
)
SELECT s.city, s.n_transactions,
       first(o.city ORDER BY o.n_transactions DESC, o.city) AS canonical_city,
       count(*) AS n_spellings
FROM spellings s JOIN reach ON reach.a = s.folded JOIN spellings o ON o.folded = reach.b
GROUP BY s.city, s.n_transactions
