"""Game event fields, game rules and table schemas."""

from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class Field(NamedTuple):
    """An event field. Counters are integers; all other fields are strings."""

    json_name: str
    column: str
    is_counter: bool = False


PLAYER_ID = Field("playerId", "player_id")
TIMESTAMP = Field("timestamp", "timestamp_text")
GAME_TITLE = Field("gameTitle", "game_title")
CHARACTER = Field("character", "character_name")
ZONE = Field("zone", "zone_name")
RINGS = Field("ringsCollected", "rings_collected", is_counter=True)
SCORE = Field("currentScore", "current_score", is_counter=True)
EVENT_TYPE = Field("eventType", "event_type")

# Field order matches both the client payload and the lake schema.
FIELDS = (PLAYER_ID, TIMESTAMP, GAME_TITLE, CHARACTER, ZONE, RINGS, SCORE, EVENT_TYPE)
COUNTERS = (RINGS, SCORE)
JSON_NAMES = tuple(field.json_name for field in FIELDS)
LAKE_COLUMNS = tuple(field.column for field in FIELDS)

# These differ intentionally: unlike the edge, the lake accepts events without a timestamp.
REQUIRED_AT_EDGE = (PLAYER_ID, TIMESTAMP, EVENT_TYPE)
REQUIRED_IN_LAKE = (PLAYER_ID, EVENT_TYPE)

# Events have no ID, so requests are matched to log records on this composite key.
DELIVERY_KEY = tuple(field.column for field in REQUIRED_AT_EDGE)

# Event types, in the order they occur in a complete game.
GAME_START = "GAME_START"
RING_COLLECTION = "RING_COLLECTION"
BOSS_BATTLE = "BOSS_BATTLE"
GAME_OVER = "GAME_OVER"
EVENT_TYPES = (GAME_START, RING_COLLECTION, BOSS_BATTLE, GAME_OVER)

# Scoring rules of the game.
POINTS_PER_RING = 10
MAX_RINGS_PER_EVENT = 99

LAKE_SCHEMA = StructType(
    [
        StructField(
            field.column,
            IntegerType() if field.is_counter else StringType(),
            nullable=field not in REQUIRED_IN_LAKE,
        )
        for field in FIELDS
    ]
)

# Columns that identify a record's position in the log.
LOG_POSITION_COLUMNS = ("log_partition", "log_offset")

POSITIONED_LAKE_SCHEMA = StructType(
    [*(StructField(name, LongType()) for name in LOG_POSITION_COLUMNS), *LAKE_SCHEMA]
)

LOG_SCHEMA = (
    StructType()
    .add("log_offset", LongType())
    .add("log_partition", LongType())
    .add("topic", StringType())
    .add("logged_at", TimestampType())
    .add("msg_key", BinaryType())
    .add("msg_value", BinaryType())
)

REQUEST_SCHEMA = (
    StructType()
    .add("request_id", LongType())
    .add("received_at", TimestampType())
    .add("body", StringType())
)

CONSUMER_OFFSET_SCHEMA = (
    StructType()
    .add("consumer_name", StringType())
    .add("batch_id", LongType())
    .add("log_partition", LongType())
    .add("next_offset", LongType())
    .add("committed_at", TimestampType())
)

BUFFER_ENTRY_SCHEMA = (
    StructType()
    .add("push_id", LongType())
    .add("pushed_at", TimestampType())
    .add("entry_text", StringType())
)

ARCHIVE_LINE_SCHEMA = (
    StructType().add("line_id", LongType()).add("line_text", StringType())
)
