-- uses: records, requests
-- A stored row counts as a first patch that names every field.
SELECT
    id AS project_id,
    last(title ORDER BY line_id NULLS FIRST) FILTER ('title' IN named) AS title,
    last(description ORDER BY line_id NULLS FIRST) FILTER ('description' IN named) AS description,
    first(owner_id ORDER BY line_id NULLS FIRST) AS owner_id,
    count(line_id) AS patches_applied
FROM (
    SELECT *, ['title', 'description'] AS named FROM records
    UNION ALL BY NAME
    SELECT *
    FROM requests
    WHERE method = 'PUT' AND named IS NOT NULL AND NOT ('title' IN named AND title IS NULL)
)
WHERE resource = 'projects'
GROUP BY id
HAVING count(*) > count(line_id)
