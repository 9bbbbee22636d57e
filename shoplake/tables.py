"""Declared schemas, keys and data-quality rules of every table.

Sources are schemaless document exports, so each one gets one declaration
here: the fields the warehouse reads (a missing field reads as NULL, extra
fields are ignored), the staging key, and the rules a document must pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STR = T.StringType()
TS = T.TimestampType()
INT = T.IntegerType()
LONG = T.LongType()
STRINGS = T.ArrayType(STR)

MESSAGE = T.StructType(
    [
        T.StructField("sender", STR),
        T.StructField("message", STR),
        T.StructField("timestamp", STR),
    ]
)
MESSAGES = T.ArrayType(MESSAGE)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_DOC = (("_id", STR),)
_EXPORT = (("exported_at", TS),)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "user_sessions": _struct(
        *_DOC,
        ("session_id", STR),
        ("user_id", STR),
        ("start_time", TS),
        ("end_time", TS),
        ("pages_visited", STRINGS),
        ("device", STR),
        ("actions", STRINGS),
        *_EXPORT,
    ),
    "event_logs": _struct(
        *_DOC,
        ("event_id", STR),
        ("timestamp", TS),
        ("event_type", STR),
        ("details", STR),
        *_EXPORT,
    ),
    "support_tickets": _struct(
        *_DOC,
        ("ticket_id", STR),
        ("user_id", STR),
        ("status", STR),
        ("issue_type", STR),
        ("messages", MESSAGES),
        ("created_at", TS),
        ("updated_at", TS),
        *_EXPORT,
    ),
    "moderation_queue": _struct(
        *_DOC,
        ("review_id", STR),
        ("user_id", STR),
        ("product_id", STR),
        ("review_text", STR),
        ("rating", INT),
        ("moderation_status", STR),
        ("flags", STRINGS),
        ("submitted_at", TS),
        *_EXPORT,
    ),
    "user_recommendations": _struct(
        *_DOC,
        ("user_id", STR),
        ("recommended_products", STRINGS),
        ("last_updated", TS),
        *_EXPORT,
    ),
}


@dataclass(frozen=True)
class StagingSpec:
    """How one source collection becomes one staging table."""

    source: str
    table: str
    entity: str
    key: tuple[str, ...]
    fields: tuple[str, ...]
    not_null: tuple[str, ...]
    max_length: dict[str, int] = field(default_factory=dict)
    ranges: dict[str, tuple[int, int]] = field(default_factory=dict)
    business_time: str = ""


SESSIONS = StagingSpec(
    source="user_sessions",
    table="stg_user_sessions",
    entity="sessions",
    key=("session_id",),
    fields=(
        "session_id",
        "user_id",
        "start_time",
        "end_time",
        "pages_visited",
        "device",
        "actions",
    ),
    not_null=("session_id", "user_id", "start_time", "end_time"),
    max_length={"session_id": 36, "user_id": 36, "device": 50},
    business_time="start_time",
)

EVENTS = StagingSpec(
    source="event_logs",
    table="stg_event_logs",
    entity="events",
    key=("event_id",),
    fields=("event_id", "timestamp", "event_type", "details"),
    not_null=("event_id", "timestamp", "event_type"),
    max_length={"event_id": 36, "event_type": 50},
    business_time="timestamp",
)

TICKETS = StagingSpec(
    source="support_tickets",
    table="stg_support_tickets",
    entity="tickets",
    key=("ticket_id",),
    fields=(
        "ticket_id",
        "user_id",
        "status",
        "issue_type",
        "messages",
        "created_at",
        "updated_at",
    ),
    not_null=("ticket_id", "user_id", "status", "issue_type", "created_at", "updated_at"),
    max_length={"ticket_id": 36, "user_id": 36, "status": 30, "issue_type": 50},
    business_time="updated_at",
)

REVIEWS = StagingSpec(
    source="moderation_queue",
    table="stg_moderation_queue",
    entity="reviews",
    key=("review_id",),
    fields=(
        "review_id",
        "user_id",
        "product_id",
        "review_text",
        "rating",
        "moderation_status",
        "flags",
        "submitted_at",
    ),
    not_null=("review_id", "user_id", "product_id", "moderation_status", "submitted_at"),
    max_length={"review_id": 36, "user_id": 36, "product_id": 36, "moderation_status": 30},
    ranges={"rating": (1, 5)},
    business_time="submitted_at",
)

RECOMMENDATIONS = StagingSpec(
    source="user_recommendations",
    table="stg_user_recommendations",
    entity="recommendations",
    key=("user_id", "last_updated"),
    fields=("user_id", "recommended_products", "last_updated"),
    not_null=("user_id", "recommended_products", "last_updated"),
    max_length={"user_id": 36},
    business_time="last_updated",
)

# The four collections the nightly replication loads, in load order.
REPLICATED = (SESSIONS, EVENTS, TICKETS, REVIEWS)
ALL_STAGING = (SESSIONS, EVENTS, TICKETS, REVIEWS, RECOMMENDATIONS)
BY_SOURCE = {s.source: s for s in ALL_STAGING}


@dataclass(frozen=True)
class FactSpec:
    """An insert-only fact table derived from one staging table."""

    table: str
    staging: StagingSpec
    key: tuple[str, ...]
    required: tuple[str, ...]
    quarter_of: str | None = None


FACT_SESSIONS = FactSpec(
    "fact_sessions", SESSIONS, ("session_id", "start_time"), ("pages_visited", "actions"), "start_time"
)
FACT_EVENTS = FactSpec("fact_events", EVENTS, ("event_id", "timestamp"), (), "timestamp")
FACT_TICKETS = FactSpec("fact_tickets", TICKETS, ("ticket_id",), ("messages",))
FACT_REVIEWS = FactSpec("fact_reviews", REVIEWS, ("review_id",), ("rating",))
FACTS = (FACT_SESSIONS, FACT_EVENTS, FACT_TICKETS, FACT_REVIEWS)

# Business columns of the derived tables, in stored order.
FACT_COLUMNS = {
    "fact_sessions": (
        "session_id",
        "user_id",
        "start_time",
        "end_time",
        "duration_seconds",
        "device",
        "pages_count",
        "actions_count",
    ),
    "fact_events": ("event_id", "timestamp", "event_type", "details"),
    "fact_tickets": (
        "ticket_id",
        "user_id",
        "status",
        "issue_type",
        "created_at",
        "updated_at",
        "resolution_time_hours",
        "messages_count",
    ),
    "fact_reviews": (
        "review_id",
        "user_id",
        "product_id",
        "review_text",
        "rating",
        "moderation_status",
        "submitted_at",
    ),
}

ENGAGEMENT_COLUMNS = (
    "user_id",
    "period_start",
    "period_end",
    "total_sessions",
    "total_duration_seconds",
    "avg_session_duration",
    "unique_pages_visited",
    "total_actions",
    "devices_used",
    "last_activity",
)
ENGAGEMENT_KEY = ("user_id", "period_start", "period_end")

SUPPORT_COLUMNS = (
    "metric_id",
    "period_start",
    "period_end",
    "issue_type",
    "total_tickets",
    "resolved_tickets",
    "avg_resolution_time_h",
    "max_resolution_time_h",
    "satisfaction_score",
)
SUPPORT_KEY = ("period_start", "period_end", "issue_type")

DIM_USER_COLUMNS = ("user_id", "first_seen", "last_seen", "total_sessions", "total_actions")
DIM_PRODUCT_COLUMNS = ("product_id", "first_mentioned", "review_count", "avg_rating")

# Ticket statuses that count as resolved in the support mart.
RESOLVED_STATUSES = ("resolved", "closed")
# Ticket statuses that count as still open.
OPEN_STATUSES = ("open", "in_progress", "reopened")

# Storage partition column of quarter-partitioned tables.
QUARTER = "period_quarter"


# -- stored tables --------------------------------------------------------------
NOW = "now"  # the default of audit times: when the rows are written


@dataclass(frozen=True)
class TableDefinition:
    """Declared columns of a stored table, the defaults of those that a writer leaves out, and its partition column."""

    ddl: str
    defaults: dict[str, object] = field(default_factory=dict)
    stored_by: str | None = None

    @property
    def columns(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)

    def conform(self, df: DataFrame) -> DataFrame:
        """The declared columns in order and with their types, then whatever else ``df`` has.

        A column that ``df`` lacks gets its default, or NULL if it has none.
        An explicit NULL stays.
        """
        values, columns = [], self.columns
        for c in columns:
            if c.name in df.columns:
                value = F.col(c.name)
            else:
                default = self.defaults.get(c.name)
                value = F.current_timestamp() if default == NOW else F.lit(default) if default != {} else F.create_map()
            values.append(value.cast(c.dataType).alias(c.name))
        return df.select(*values, *[c for c in df.columns if c not in columns.names])


def _staging_definition(spec: StagingSpec) -> TableDefinition:
    fields = [(c, SOURCE_SCHEMAS[spec.source][c].dataType) for c in spec.fields]
    if spec is RECOMMENDATIONS:
        fields.insert(0, ("rec_id", LONG))
    fields += [("_loaded_at", TS), ("_source_hash", STR)]
    return _declare(", ".join(f"{name} {kind.simpleString()}" for name, kind in fields), _loaded_at=NOW)


def _declare(ddl: str, stored_by: str | None = None, **defaults: object) -> TableDefinition:
    return TableDefinition(ddl, defaults, stored_by)


DEFINITIONS: dict[str, TableDefinition] = {spec.table: _staging_definition(spec) for spec in ALL_STAGING} | {
    "fact_sessions": _declare(
        "session_id string, user_id string, start_time timestamp, end_time timestamp, duration_seconds long, device string, "
        "pages_count int, actions_count int, _loaded_at timestamp, period_quarter string",
        QUARTER, _loaded_at=NOW,
    ),
    "fact_events": _declare(
        "event_id string, timestamp timestamp, event_type string, details string, _loaded_at timestamp, period_quarter string",
        QUARTER, _loaded_at=NOW,
    ),
    "fact_tickets": _declare(
        "ticket_id string, user_id string, status string, issue_type string, created_at timestamp, updated_at timestamp, "
        "resolution_time_hours decimal(8,2), messages_count int, _loaded_at timestamp",
        _loaded_at=NOW,
    ),
    "fact_reviews": _declare(
        "review_id string, user_id string, product_id string, review_text string, rating int, moderation_status string, "
        "submitted_at timestamp, _loaded_at timestamp",
        _loaded_at=NOW,
    ),
    "dim_users": _declare(
        "user_id string, first_seen timestamp, last_seen timestamp, total_sessions int, total_actions int, _updated_at timestamp",
        total_sessions=0, total_actions=0, _updated_at=NOW,
    ),
    "dim_products": _declare(
        "product_id string, first_mentioned timestamp, review_count int, avg_rating decimal(3,2), _updated_at timestamp",
        review_count=0, _updated_at=NOW,
    ),
    "dim_date": _declare(
        "date_key date, year int, month int, day int, day_of_week int, day_name string, is_weekend boolean, quarter int, month_name string"
    ),
    "mart_user_engagement": _declare(
        "user_id string, period_start date, period_end date, total_sessions int, total_duration_seconds long, "
        "avg_session_duration decimal(10,2), unique_pages_visited int, total_actions int, devices_used map<string,int>, "
        "last_activity timestamp, _calculated_at timestamp",
        "period_start", total_sessions=0, total_duration_seconds=0, unique_pages_visited=0, total_actions=0, devices_used={},
        _calculated_at=NOW,
    ),
    "mart_support_metrics": _declare(
        "metric_id long, period_start date, period_end date, issue_type string, total_tickets int, resolved_tickets int, "
        "avg_resolution_time_h decimal(10,2), max_resolution_time_h decimal(10,2), satisfaction_score decimal(3,2), _calculated_at timestamp",
        "period_start", total_tickets=0, resolved_tickets=0, _calculated_at=NOW,
    ),
}
