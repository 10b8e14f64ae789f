"""Sequential reference implementation of the tracker, used to verify the bulk operations."""

import json
import re

FIELDS = {
    "users": ("username", "email", "is_active"),
    "projects": ("title", "description", "owner_id"),
    "tasks": ("title", "description", "status", "project_id", "assigned_to"),
}
REQUIRED_FIELDS = {"username", "email", "title", "owner_id", "project_id"}
FOREIGN_KEYS = {"owner_id": "users", "project_id": "projects", "assigned_to": "users"}
FORMAT_CHECKED_FIELDS = ("email", "is_active", "assigned_to")
FIELD_TYPES = {"id": int, "is_active": bool, **dict.fromkeys(FOREIGN_KEYS, int)}


def typed(values, name):
    return (
        values.get(name)
        if type(values.get(name)) is FIELD_TYPES.get(name, str)
        else None
    )


def parse_json_objects(lines, folder):
    for line_id, line_folder, text in sorted(lines):
        try:
            if line_folder == folder and isinstance(value := json.loads(text), dict):
                yield line_id, value
        except json.JSONDecodeError:
            continue


class ReferenceTracker:
    """Replay ``(line_id, folder, text)`` lines one request at a time.

    With ``sequence_ids``, inserts that violate a constraint still consume an id.
    """

    def __init__(self, lines, sequence_ids=False):
        self.requests = list(parse_json_objects(lines, "requests"))
        self.sequence_ids = sequence_ids
        self.tables = {
            resource: {
                record["id"]: {name: typed(record, name) for name in field_names}
                for _, record in parse_json_objects(lines, resource)
                if typed(record, "id") is not None
            }
            for resource, field_names in FIELDS.items()
        }
        self.last_ids = {
            resource: max(rows, default=0) for resource, rows in self.tables.items()
        }

    def run(self, methods, resources=tuple(FIELDS)):
        """Apply matching requests and return ``(line_id, method, resource, target_id, outcome)`` rows."""
        return [
            (line_id, request["method"], request["resource"], *self.serve(request))
            for line_id, request in self.requests
            if request.get("method") in methods and request.get("resource") in resources
        ]

    def rows(self, resource):
        return [
            (row_id, *row.values()) for row_id, row in self.tables[resource].items()
        ]

    def serve(self, request):
        resource = request["resource"]
        row_id = typed(request, "id")
        body = request.get("body")
        if request["method"] == "POST":
            return self.insert(resource, body if isinstance(body, dict) else {})
        if request["method"] == "PUT":
            return row_id, self.patch(resource, row_id, body)
        return row_id, self.delete(resource, row_id)

    def insert(self, resource, body):
        body = {"status": "pending", **body, "is_active": True}
        values = {name: body.get(name) for name in FIELDS[resource]}
        if error := self.form_fault(resource, values):
            return None, error
        error = self.clash(resource, None, values)
        if error and not self.sequence_ids:
            return None, error
        row_id = self.last_ids[resource] = self.last_ids[resource] + 1
        if not error:
            self.tables[resource][row_id] = values
        return row_id, error or "inserted"

    def patch(self, resource, row_id, body):
        if not isinstance(body, dict):
            return "invalid"
        mutable_fields = [
            name for name in FIELDS[resource] if name not in ("owner_id", "project_id")
        ]
        values = {name: body[name] for name in mutable_fields if name in body}
        to_validate = {
            name: values[name]
            for name in FORMAT_CHECKED_FIELDS
            if values.get(name) is not None
        }
        if error := self.form_fault(None, to_validate):
            return error
        if row_id not in self.tables[resource]:
            return "not_found"
        if self.form_fault(resource, values):
            return "missing_field"
        if error := self.clash(resource, row_id, values):
            return error
        self.tables[resource][row_id].update(values)
        return "updated"

    def delete(self, resource, row_id):
        if row_id not in self.tables[resource]:
            return "not_found"
        foreign_keys = [
            name for name, parent in FOREIGN_KEYS.items() if parent == resource
        ]
        rows = (row for table in self.tables.values() for row in table.values())
        if any(row.get(name) == row_id for row in rows for name in foreign_keys):
            return "referenced"
        del self.tables[resource][row_id]
        return "deleted"

    def form_fault(self, resource, values):
        for name, value in values.items():
            if typed(values, name) is None and (
                value is not None or name in REQUIRED_FIELDS
            ):
                return "missing_field" if resource == "users" else "invalid"
        if not re.fullmatch(
            r"[^@\s]+@[^@\s.]+(\.[^@\s.]+)+", values.get("email", "a@b.c")
        ):
            return "bad_email"
        return None

    def clash(self, resource, row_id, values):
        other_rows = [
            row for other_id, row in self.tables[resource].items() if other_id != row_id
        ]
        for name, value in values.items():
            if name in ("username", "email") and any(
                row[name] == value for row in other_rows
            ):
                return f"{name}_taken"
            if (
                name in FOREIGN_KEYS
                and value is not None
                and value not in self.tables[FOREIGN_KEYS[name]]
            ):
                return f"unknown_{FOREIGN_KEYS[name][:-1]}"
        return None
