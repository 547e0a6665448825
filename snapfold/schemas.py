"""Explicit schemas for every dataset the jobs read or write."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


# Landed rows of daily channel snapshots, one row per CSV data row.
VIDEO_SNAPSHOTS = _s(
    ("file_name", StringType()),
    ("captured_at", TimestampNTZType()),
    ("landed_at", TimestampNTZType()),
    ("title", StringType()),
    ("publish_date", StringType()),
    ("duration", DoubleType()),
    ("tags", StringType()),
    ("category", StringType()),
    ("view_count", LongType()),
    ("like_count", LongType()),
)

# The seven fields of a snapshot CSV, in file order.
SNAPSHOT_CSV = _s(
    ("title", StringType()),
    ("publish_date", StringType()),
    ("duration", DoubleType()),
    ("tags", StringType()),
    ("category", StringType()),
    ("view_count", LongType()),
    ("like_count", LongType()),
)

# Landed API responses.
API_PAGES = _s(
    ("page_id", LongType()),
    ("run_id", LongType()),
    ("channel_id", StringType()),
    ("endpoint", StringType()),
    ("page_token", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("payload", StringType()),
)

QUOTE_PAGES = _s(
    ("page_id", LongType()),
    ("url", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("status_code", IntegerType()),
    ("html", StringType()),
)

TICK_LINES = _s(
    ("file_name", StringType()),
    ("line_no", IntegerType()),
    ("datetime", StringType()),
    ("value", StringType()),
    ("store", StringType()),
)

EXPIRY_FILES = _s(
    ("path", StringType()),
    ("underlying", StringType()),
    ("expiry_label", StringType()),
    ("file_name", StringType()),
    ("size_bytes", LongType()),
    ("modified_at", TimestampNTZType()),
)

MARKET_HOLIDAYS = _s(
    ("holiday_date", DateType()),
    ("description", StringType()),
)

# Daily snapshots of channels exported with the video id.
VIDEO_ID_SNAPSHOTS = _s(
    ("file_name", StringType()),
    ("captured_at", TimestampNTZType()),
    ("video_id", LongType()),
    ("title", StringType()),
    ("publish_date", StringType()),
    ("duration", DoubleType()),
    ("category", StringType()),
    ("view_count", LongType()),
    ("like_count", LongType()),
)

# What writers reported for the files they landed, one row per written batch.
LANDING_MANIFEST = _s(
    ("entry_id", LongType()),
    ("file_name", StringType()),
    ("captured_at", TimestampNTZType()),
    ("rows_written", LongType()),
)

TABLES = {
    "video_snapshots": VIDEO_SNAPSHOTS,
    "video_id_snapshots": VIDEO_ID_SNAPSHOTS,
    "landing_manifest": LANDING_MANIFEST,
    "api_pages": API_PAGES,
    "quote_pages": QUOTE_PAGES,
    "tick_lines": TICK_LINES,
    "expiry_files": EXPIRY_FILES,
    "market_holidays": MARKET_HOLIDAYS,
}

# Staging table: five snapshot columns plus the date taken from the file name.
STAGING = _s(
    ("title", StringType()),
    ("publish_date", StringType()),
    ("duration_in_seconds", DoubleType()),
    ("view_count", LongType()),
    ("like_count", LongType()),
    ("extraction_date", DateType()),
)

# One element of a title's history.
VIDEO_STAT = _s(
    ("extraction_date", DateType()),
    ("view_count", LongType()),
    ("like_count", LongType()),
)

# Cumulative history, one row per title per run.
HISTORY = _s(
    ("run_date", DateType()),
    ("title", StringType()),
    ("guest_name", StringType()),
    ("publish_date", DateType()),
    ("duration_in_seconds", LongType()),
    ("main_episode", BooleanType()),
    ("mma_episode", BooleanType()),
    ("toon_episode", BooleanType()),
    ("extraction_date", DateType()),
    ("video_stats", ArrayType(VIDEO_STAT, True)),
)

# The history as it is stored: ``video_stats`` has the records that the run added, and
# ``since`` is the run at which the row's list begins, null if the row holds all of it.
STORED_HISTORY = StructType([*HISTORY.fields, StructField("since", DateType())])

HISTORY_COLUMNS = [f.name for f in HISTORY.fields]
STAGING_COLUMNS = [f.name for f in STAGING.fields]

# Clean ticks.
TICKS = _s(
    ("page_id", LongType()),
    ("symbol", StringType()),
    ("datetime", TimestampNTZType()),
    ("value", DoubleType()),
)

# API payload shapes.
CHANNEL_RESPONSE = StructType(
    [
        StructField(
            "items",
            ArrayType(
                _s(
                    (
                        "contentDetails",
                        _s(("relatedPlaylists", _s(("uploads", StringType())))),
                    ),
                )
            ),
        ),
        StructField("_corrupt", StringType()),
    ]
)

PLAYLIST_PAGE = StructType(
    [
        StructField("nextPageToken", StringType()),
        StructField(
            "items",
            ArrayType(
                _s(("snippet", _s(("resourceId", _s(("videoId", StringType())))))),
            ),
        ),
        StructField("_corrupt", StringType()),
    ]
)

VIDEO_DETAILS_PAGE = StructType(
    [
        StructField(
            "items",
            ArrayType(
                _s(
                    ("id", StringType()),
                    (
                        "snippet",
                        _s(
                            ("title", StringType()),
                            ("publishedAt", StringType()),
                            ("tags", ArrayType(StringType())),
                            ("categoryId", StringType()),
                        ),
                    ),
                    ("contentDetails", _s(("duration", StringType()))),
                    (
                        "statistics",
                        _s(("viewCount", StringType()), ("likeCount", StringType())),
                    ),
                )
            ),
        ),
        StructField("_corrupt", StringType()),
    ]
)

# Generic probe used to tell valid JSON from invalid JSON.
ANY_JSON = StructType([StructField("_corrupt", StringType())])
