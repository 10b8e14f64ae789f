-- uses: records
SELECT
    project.id AS project_id,
    project.title,
    if(owner.id IS NULL, project.owner_id::VARCHAR, owner.username) AS owner_label
FROM records AS project
LEFT JOIN records AS owner ON owner.resource = 'users' AND owner.id = project.owner_id
WHERE project.resource = 'projects'
