-- DuckDB counts edits in bytes, so each stem's characters are first renamed to one-byte ones. That
-- holds for up to 126 different characters.
WITH RECURSIVE labels AS (
    SELECT label, regexp_replace(label, ' REGION$', '') AS stem, count(*) AS row_count
    FROM region_mentions
    GROUP BY ALL
),
alphabet AS (
    SELECT string_agg(letter, '' ORDER BY code) AS letters, string_agg(chr(code), '' ORDER BY code) AS codes
    FROM (
        SELECT letter, (row_number() OVER ())::INT AS code
        FROM (SELECT DISTINCT unnest(string_split(stem, '')) AS letter FROM labels)
    )
),
coded AS (
    SELECT label, translate(stem, (SELECT letters FROM alphabet), (SELECT codes FROM alphabet)) AS stem
    FROM labels
),
links AS (
    SELECT a.label, b.label AS other
    FROM coded a
    JOIN coded b
        ON a.stem = b.stem
        OR (least(length(a.stem), length(b.stem)) >= 5 AND levenshtein(a.stem, b.stem) <= 2)
),
reached (label, other) AS (
    SELECT label, label FROM labels
    UNION
    SELECT reached.label, links.other FROM reached JOIN links ON links.label = reached.other
)
SELECT own.label,
       own.row_count,
       first(member.label ORDER BY member.row_count DESC, member.label) AS canonical_label,
       count(*) AS cluster_labels
FROM labels own
JOIN reached ON reached.label = own.label
JOIN labels member ON member.label = reached.other
GROUP BY ALL
