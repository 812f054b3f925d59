WITH RECURSIVE postings AS (
    SELECT req_id,
           min(facility_id) AS facility_id,
           min(role_id) AS role_id,
           min(open_date) AS opened,
           min(close_date) AS closed,
           bool_or(upper(rtrim(status, ' ')) = 'CANCELLED') AS is_cancelled
    FROM fact_requisition
    WHERE trim(req_id, ' ') <> '' AND trim(facility_id, ' ') <> '' AND trim(role_id, ' ') <> ''
      AND open_date IS NOT NULL
    GROUP BY req_id
),
links AS (
    SELECT later.req_id, earlier.req_id AS previous_req_id
    FROM postings later
    JOIN postings earlier USING (facility_id, role_id)
    WHERE earlier.is_cancelled
      AND earlier.opened < later.opened
      AND later.opened - earlier.closed BETWEEN 0 AND 30
    QUALIFY row_number() OVER (PARTITION BY later.req_id ORDER BY earlier.closed DESC, earlier.req_id) = 1
),
walks AS (
    SELECT req_id, previous_req_id, previous_req_id AS first_req_id, 1 AS repost_depth FROM links
    UNION ALL
    SELECT walks.req_id, walks.previous_req_id, links.previous_req_id, repost_depth + 1
    FROM walks
    JOIN links ON links.req_id = walks.first_req_id
)
SELECT walks.*, (own.opened - origin.opened)::INT AS hidden_age_days
FROM walks
JOIN postings own ON own.req_id = walks.req_id
JOIN postings origin ON origin.req_id = walks.first_req_id
WHERE first_req_id NOT IN (SELECT req_id FROM links)
