"""Definitions of the seven crawled tables: columns, keys and load modes.

Response schemas, flattening, lake schemas, row hashes and key checks are all derived from these
definitions, so a new column only needs to be added here.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Enum, StrEnum, auto

from pyspark.sql.types import DataType, LongType, StringType, StructField


class LoadMode(StrEnum):
    """How a batch is merged into a staging table. Keys missing from the batch are never deleted."""

    APPEND = "append"
    """Insert new keys only; existing rows are never updated."""
    OVERWRITE = "overwrite"
    """Upsert, keeping one current row per key."""
    SNAPSHOT = "snapshot"
    """Keep one row per key and crawl date."""
    HISTORY = "history"
    """Keep every version of a key with its validity date range (SCD Type 2)."""


class FieldType(Enum):
    """How a value is encoded in an API response."""

    TEXT = auto()
    INTEGER = auto()
    DURATION = auto()


@dataclass(frozen=True)
class Field:
    """A payload column and its dotted path in a response item."""

    name: str
    path: str
    kind: FieldType = FieldType.TEXT
    default: str | None = None

    @property
    def json_type(self) -> DataType:
        return LongType() if self.kind is FieldType.INTEGER else StringType()

    @property
    def lake_type(self) -> DataType:
        return StringType() if self.kind is FieldType.TEXT else LongType()


@dataclass(frozen=True)
class Entity:
    """A crawled table. The first field is its ID, and the row hash depends on the field order.

    `updated_at` is the update timestamp column of incrementally crawled tables. `nested_in` is the
    path to the array of rows for tables nested in another table's items. `variant` is the staging
    table name used when the load mode or key is overridden; see `loaded_as`.
    """

    name: str
    endpoint: str
    mode: LoadMode
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    updated_at: str | None = None
    nested_in: str | None = None
    variant: str | None = None

    @property
    def id(self) -> str:
        """The ID column of the crawled channel, video, playlist or post."""
        return self.fields[0].name

    @property
    def payload(self) -> list[str]:
        """The names of the columns extracted from a response item."""
        return [field.name for field in self.fields]

    @property
    def payload_types(self) -> list[StructField]:
        """The lake schema fields for the payload columns."""
        return [StructField(field.name, field.lake_type) for field in self.fields]

    @property
    def staged_columns(self) -> list[str]:
        """The columns stored as strings in staging and included in `row_hash`."""
        return [*self.payload, "export_date"]

    @property
    def staging_name(self) -> str:
        """The name of both the staging table and its ingestion-time watermark."""
        return self.variant or self.name

    @property
    def row_mark(self) -> str:
        """The name of the watermark that tracks row update timestamps."""
        return f"{self.name}_rows"

    def loaded_as(self, mode: str, key: Sequence[str]) -> "Entity":
        """Return this entity with the given load mode and key. Snapshot keys include `export_date`.

        A different mode or key gets its own staging table and watermark. Sharing the default table
        would break the models that rely on its key, and sharing its watermark would make one of
        the two loads skip rows. Raises `ValueError` for an unknown mode or column.
        """
        mode = LoadMode(mode)
        if not key or not set(key) <= set(self.staged_columns):
            raise ValueError(
                f"The key {list(key)} is not made of {self.staged_columns}."
            )
        id_columns = [column for column in key if column != "export_date"]
        key = (*id_columns, "export_date") if mode is LoadMode.SNAPSHOT else tuple(key)
        if (mode, key) == (self.mode, self.key):
            return self
        return replace(
            self, mode=mode, key=key, variant=f"{self.name}_{mode}_by_{'_'.join(key)}"
        )


NOT_AVAILABLE = "N/A"

CHANNEL_OVERVIEW = Entity(
    name="channel_overview",
    endpoint="channels",
    mode=LoadMode.SNAPSHOT,
    key=("channel_id", "export_date"),
    fields=(
        Field("channel_id", "id"),
        Field("channel_name", "snippet.title"),
        Field("description", "snippet.description"),
        Field("published_at", "snippet.publishedAt"),
        Field("country", "snippet.country"),
        Field("view_count", "statistics.viewCount"),
        Field("subscriber_count", "statistics.subscriberCount"),
        Field("video_count", "statistics.videoCount"),
        Field("playlist_id", "contentDetails.relatedPlaylists.uploads"),
    ),
)

_PLAYLIST_ENTRY = (
    Field("video_id", "contentDetails.videoId"),
    Field(
        "video_published_at", "contentDetails.videoPublishedAt", default=NOT_AVAILABLE
    ),
    Field("video_title", "snippet.title"),
    Field("video_description", "snippet.description"),
    Field("playlist_id", "snippet.playlistId"),
)

ALL_VIDEOS = Entity(
    name="all_videos",
    endpoint="uploads",
    mode=LoadMode.OVERWRITE,
    key=("video_id",),
    fields=_PLAYLIST_ENTRY,
)

VIDEO_PLAYLISTS = Entity(
    name="video_playlists",
    endpoint="playlist_items",
    mode=LoadMode.OVERWRITE,
    key=("video_id",),
    fields=_PLAYLIST_ENTRY,
)

VIDEO_DETAILS = Entity(
    name="video_details",
    endpoint="videos",
    mode=LoadMode.SNAPSHOT,
    key=("video_id", "export_date"),
    fields=(
        Field("video_id", "id"),
        Field("published_at", "snippet.publishedAt"),
        Field("video_title", "snippet.title"),
        Field("video_description", "snippet.description"),
        Field("category_id", "snippet.categoryId"),
        Field("video_duration", "contentDetails.duration", FieldType.DURATION),
        Field("video_view_count", "statistics.viewCount"),
        Field("video_like_count", "statistics.likeCount"),
        Field("video_comment_count", "statistics.commentCount"),
    ),
)

PLAYLIST = Entity(
    name="playlist",
    endpoint="playlists",
    mode=LoadMode.OVERWRITE,
    key=("playlist_id",),
    fields=(
        Field("playlist_id", "id"),
        Field("published_at", "snippet.publishedAt"),
        Field("channel_id", "snippet.channelId"),
        Field("playlist_title", "snippet.title"),
    ),
)

VIDEO_COMMENTS = Entity(
    name="video_comments",
    endpoint="comment_threads",
    mode=LoadMode.APPEND,
    key=("comment_id", "comment_updated_at"),
    updated_at="comment_updated_at",
    fields=(
        Field("comment_id", "id"),
        Field("channel_id", "snippet.channelId"),
        Field("video_id", "snippet.videoId"),
        Field("comment_text_display", "snippet.topLevelComment.snippet.textDisplay"),
        Field("comment_author", "snippet.topLevelComment.snippet.authorDisplayName"),
        Field("comment_author_url", "snippet.topLevelComment.snippet.authorChannelUrl"),
        Field(
            "comment_author_channel_id",
            "snippet.topLevelComment.snippet.authorChannelId.value",
        ),
        Field(
            "comment_like_count",
            "snippet.topLevelComment.snippet.likeCount",
            FieldType.INTEGER,
        ),
        Field("comment_published_at", "snippet.topLevelComment.snippet.publishedAt"),
        Field("comment_updated_at", "snippet.topLevelComment.snippet.updatedAt"),
        Field("comment_reply_count", "snippet.totalReplyCount", FieldType.INTEGER),
    ),
)

VIDEO_REPLIES = Entity(
    name="video_replies",
    endpoint="comment_threads",
    mode=LoadMode.APPEND,
    key=("reply_comment_id", "reply_updated_at"),
    updated_at="reply_updated_at",
    nested_in="replies.comments",
    fields=(
        Field("reply_comment_id", "id"),
        # The misspelling is kept for compatibility with existing tables.
        Field("comment_id_parrent", "snippet.parentId"),
        Field("reply_text_display", "snippet.textDisplay"),
        Field("reply_author", "snippet.authorDisplayName"),
        Field("reply_author_url", "snippet.authorChannelUrl"),
        Field("reply_channel_id", "snippet.authorChannelId.value"),
        Field("reply_like_count", "snippet.likeCount", FieldType.INTEGER),
        Field("reply_published_at", "snippet.publishedAt"),
        Field("reply_updated_at", "snippet.updatedAt"),
    ),
)

ENTITIES = (
    CHANNEL_OVERVIEW,
    ALL_VIDEOS,
    VIDEO_DETAILS,
    PLAYLIST,
    VIDEO_PLAYLISTS,
    VIDEO_COMMENTS,
    VIDEO_REPLIES,
)
ENTITY_BY_NAME = {entity.name: entity for entity in ENTITIES}

CHANNEL_COUNTERS = ("view_count", "subscriber_count", "video_count")
VIDEO_COUNTERS = ("video_view_count", "video_like_count", "video_comment_count")
