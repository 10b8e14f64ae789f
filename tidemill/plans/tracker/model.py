"""The tracker's three tables and their constraints. Each has an integer ``id`` primary key."""

from dataclasses import dataclass

from tidemill.functions.text import WHITE_SPACE

# A local part, a single "@", and two or more dot-separated domain labels, with no whitespace.
EMAIL_PATTERN = rf"[^@{WHITE_SPACE}]++@[^@.{WHITE_SPACE}]++(?:\.[^@.{WHITE_SPACE}]++)++"


@dataclass(frozen=True)
class Field:
    """A column definition: its type, its constraints and whether requests may write to it."""

    name: str
    data_type: str = "string"
    required: bool = False
    unique: bool = False
    pattern: str | None = None
    parent: "Resource | None" = None
    default: object = None
    insertable: bool = True
    patchable: bool = True


@dataclass(frozen=True)
class Resource:
    """A table. ``label`` is its display field; ``malformed`` is the outcome of invalid inserts."""

    name: str
    noun: str
    label: str
    fields: tuple[Field, ...]
    malformed: str = "invalid"

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return ["id", *(field.name for field in self.fields)]

    @property
    def unique_fields(self) -> list[Field]:
        """The fields with a unique constraint."""
        return [field for field in self.fields if field.unique]

    @property
    def links(self) -> list[Field]:
        """The foreign key fields."""
        return [field for field in self.fields if field.parent]


USERS = Resource(
    "users",
    noun="user",
    label="username",
    malformed="missing_field",
    fields=(
        Field("username", required=True, unique=True),
        Field("email", required=True, unique=True, pattern=EMAIL_PATTERN),
        Field("is_active", "boolean", default=True, insertable=False),
    ),
)
PROJECTS = Resource(
    "projects",
    noun="project",
    label="title",
    fields=(
        Field("title", required=True),
        Field("description"),
        Field("owner_id", "bigint", required=True, parent=USERS, patchable=False),
    ),
)
TASKS = Resource(
    "tasks",
    noun="task",
    label="title",
    fields=(
        Field("title", required=True),
        Field("description"),
        Field("status", default="pending"),
        Field("project_id", "bigint", required=True, parent=PROJECTS, patchable=False),
        Field("assigned_to", "bigint", parent=USERS),
    ),
)

# In dependency order: parent tables precede the tables that reference them.
RESOURCES = (USERS, PROJECTS, TASKS)

# The table that records the outcome of every request.
REQUEST_LOG = "request_log"
# The table of high-water marks: the maximum id allocated or deleted for each resource.
LAST_IDS = "last_ids"

# The outcome of a successful request, by method.
SUCCESS_OUTCOMES = {"POST": "inserted", "PUT": "updated", "DELETE": "deleted"}
NOT_FOUND = "not_found"
INVALID = "invalid"
MISSING_FIELD = "missing_field"
STILL_REFERENCED = "referenced"
