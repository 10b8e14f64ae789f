"""Bulk changes to a project tracker's users, projects and tasks, with constraint enforcement."""
