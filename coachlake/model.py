"""Table schemas, keys, constraints and write permissions.

Validation, loads, appends and deletes are all driven by these definitions.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from enum import Enum

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()


class OnDelete(Enum):
    """The referential action applied to a row when its parent is deleted."""

    RESTRICT = "restrict"
    CASCADE = "cascade"
    SET_NULL = "set null"


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must be primary keys of the parent table."""

    column: str
    parent: str
    on_delete: OnDelete = OnDelete.RESTRICT


@dataclass(frozen=True)
class Table:
    """A table definition. The first column is the primary key."""

    name: str
    columns: Mapping[str, DataType]
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def serial(self) -> bool:
        """Whether the primary key is auto-generated."""
        return self.columns[self.key] == ID

    @property
    def required(self) -> tuple[str, ...]:
        """The non-nullable columns, including the primary key."""
        return (self.key, *self.not_null)

    @property
    def required_on_insert(self) -> tuple[str, ...]:
        """The columns that an insert must provide."""
        return self.not_null if self.serial else self.required

    @property
    def schema(self) -> StructType:
        return schema_of(self.columns)


def schema_of(columns: Mapping[str, DataType]) -> StructType:
    """Build an all-nullable schema. Files cannot enforce NOT NULL, so it is checked separately."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_TABLE_DEFINITIONS = (
    Table(
        "country",
        {"country_name": TEXT, "phone_code": TEXT},
        not_null=("phone_code",),
        unique=("phone_code",),
    ),
    Table(
        "trainer",
        {"trainer_id": ID, "first_name": TEXT, "last_name": TEXT, "presentation": TEXT},
    ),
    Table(
        "discount",
        {
            "discount_id": ID,
            "discount_type": TEXT,
            "discount_value": DecimalType(5, 2),
            "valid_from": DATE,
            "valid_to": DATE,
        },
    ),
    Table(
        "client_profile",
        {
            "phone": TEXT,
            "trainer_id": ID,
            "country_name": TEXT,
            "first_name_client": TEXT,
            "last_name_client": TEXT,
            "age": ShortType(),
            "gender": TEXT,
            "notes_client": TEXT,
            "goal": TEXT,
        },
        not_null=("age",),
        foreign_keys=(
            ForeignKey("trainer_id", "trainer", OnDelete.SET_NULL),
            ForeignKey("country_name", "country"),
        ),
    ),
    Table(
        "schedule_trainer",
        {
            "schedule_id": ID,
            "trainer_id": ID,
            "day": DATE,
            "start_at": TIME,
            "finish_at": TIME,
            "location": TEXT,
            "is_available": BooleanType(),
        },
        not_null=("trainer_id", "day", "start_at", "finish_at"),
        foreign_keys=(ForeignKey("trainer_id", "trainer"),),
        defaults={"is_available": "true"},
    ),
    Table(
        "news",
        {
            "news_id": ID,
            "trainer_id": ID,
            "title": TEXT,
            "text_news": TEXT,
            "date_news": TIME,
            "source": TEXT,
        },
        unique=("trainer_id", "title", "date_news"),
        foreign_keys=(ForeignKey("trainer_id", "trainer"),),
    ),
    Table(
        "schedule_client",
        {"slot_id": ID, "schedule_id": ID, "client_phone": TEXT, "status": TEXT},
        foreign_keys=(
            ForeignKey("schedule_id", "schedule_trainer", OnDelete.CASCADE),
            ForeignKey("client_phone", "client_profile"),
        ),
        defaults={"status": "Pending"},
    ),
    Table(
        "training_package",
        {
            "package_id": ID,
            "client_phone": TEXT,
            "number_sessions": IntegerType(),
            "price_package": DecimalType(12, 2),
            "valid": DATE,
        },
        foreign_keys=(ForeignKey("client_phone", "client_profile"),),
    ),
    Table(
        "progress",
        {
            "progress_id": ID,
            "client_phone": TEXT,
            "date_progress": TIME,
            "weight_client": DecimalType(5, 2),
            "measurements_client": TEXT,
        },
        foreign_keys=(ForeignKey("client_phone", "client_profile"),),
    ),
    Table(
        "review",
        {
            "client_phone": TEXT,
            "rating": DecimalType(3, 1),
            "text_review": TEXT,
            "photo_review": TEXT,
            "created_at": TIME,
        },
        foreign_keys=(ForeignKey("client_phone", "client_profile"),),
    ),
    Table(
        "training_session",
        {
            "session_id": ID,
            "slot_id": ID,
            "schedule_id": ID,
            "package_id": ID,
            "duration": DecimalType(7, 2),
            "type_session": TEXT,
            "status": TEXT,
        },
        foreign_keys=(
            ForeignKey("slot_id", "schedule_client"),
            ForeignKey("schedule_id", "schedule_trainer"),
            ForeignKey("package_id", "training_package"),
        ),
        defaults={"status": "Planned"},
    ),
    Table(
        "payment",
        {
            "payment_id": ID,
            "client_phone": TEXT,
            "package_id": ID,
            "discount_id": ID,
            "date_payment": TIME,
            "method": TEXT,
            "status": TEXT,
        },
        foreign_keys=(
            ForeignKey("client_phone", "client_profile"),
            ForeignKey("package_id", "training_package"),
            ForeignKey("discount_id", "discount"),
        ),
    ),
)

# Every table by name, parents before children.
TABLES = {table.name: table for table in _TABLE_DEFINITIONS}

# The tables that every database contains and that write requests may target. The country table is
# optional and maintained manually, so it is audited but never causes a request to be rejected.
CORE_TABLES = tuple(name for name in TABLES if name != "country")

# One delivery of a single-row write request. Keys are columns; other values are in a JSON payload.
WRITE_REQUEST = schema_of(
    {
        "request_id": ID,
        "batch_id": ID,
        "issued_at": TIME,
        "actor_role": TEXT,
        "verb": TEXT,
        "table_name": TEXT,
        "trainer_id": ID,
        "client_phone": TEXT,
        "schedule_id": ID,
        "slot_id": ID,
        "package_id": ID,
        "session_id": ID,
        "discount_id": ID,
        "payment_id": ID,
        "progress_id": ID,
        "news_id": ID,
        "payload": TEXT,
    }
)

# Rows loaded from a legacy system with constraints disabled. Each line names its target table.
BULK_TABLES = ("client_profile", "schedule_trainer", "news")
BULK_LOAD = schema_of(
    {"line_id": ID, "table_name": TEXT}
    | {
        column: dtype
        for name in BULK_TABLES
        for column, dtype in TABLES[name].columns.items()
    }
)

SCHEMAS = {name: table.schema for name, table in TABLES.items()} | {
    "write_request": WRITE_REQUEST,
    "followup_request": WRITE_REQUEST,
    "bulk_load": BULK_LOAD,
}

VERBS = ("insert", "update", "delete")

# The tables that each role may write to, by operation.
WRITE_PERMISSIONS = {
    "admin": {verb: CORE_TABLES for verb in VERBS},
    "trainer": {
        "insert": ("client_profile", "news", "schedule_trainer"),
        "update": ("client_profile", "news", "schedule_trainer"),
    },
    "client": {
        "insert": ("progress", "schedule_client", "payment", "review"),
        "update": ("progress", "schedule_client", "payment"),
    },
}


def enforced_foreign_keys(
    table: Table, extra_tables: Collection[str] = ()
) -> list[ForeignKey]:
    """Return the table's foreign keys that reference a core table or one of `extra_tables`."""
    return [
        fk
        for fk in table.foreign_keys
        if fk.parent in CORE_TABLES or fk.parent in extra_tables
    ]


def children_of(parent: str) -> list[tuple[Table, ForeignKey]]:
    """Return a (child table, foreign key) pair for every foreign key that references `parent`."""
    return [
        (t, fk) for t in TABLES.values() for fk in t.foreign_keys if fk.parent == parent
    ]


def dependency_levels(table_names: Collection[str]) -> list[list[Table]]:
    """Group the given tables into topological levels, with parents before their children."""
    depths: dict[str, int] = {}
    for table in TABLES.values():
        if table.name in table_names:
            parent_depths = [
                depths[fk.parent] for fk in table.foreign_keys if fk.parent in depths
            ]
            depths[table.name] = 1 + max(parent_depths, default=-1)
    return [
        [TABLES[name] for name in depths if depths[name] == level]
        for level in sorted(set(depths.values()))
    ]
