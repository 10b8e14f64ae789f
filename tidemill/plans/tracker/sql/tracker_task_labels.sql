-- uses: tracker_project_labels
SELECT
    task.id AS task_id,
    task.title,
    task.status,
    if(project.project_id IS NULL, task.project_id::VARCHAR, project.title) AS project_label,
    owner_label,
    if(assignee.id IS NULL, '-', assignee.username) AS assignee_label
FROM records AS task
LEFT JOIN tracker_project_labels AS project ON project.project_id = task.project_id
LEFT JOIN records AS assignee ON assignee.resource = 'users' AND assignee.id = task.assigned_to
WHERE task.resource = 'tasks'
