"""Fixed schemas of the feed records and of the stored tables.

Nothing is inferred: every read names its schema, so a malformed or empty input
cannot change column types.
"""

from __future__ import annotations

# One <track> record of a feed page, as Spark's XML reader sees it. Attributes are
# prefixed with "_", element text of an element with attributes is "_VALUE".
TRACK_DDL = (
    "_nowplaying string, "
    "artist struct<_VALUE:string, _mbid:string>, "
    "name string, streamable string, mbid string, "
    "album struct<_VALUE:string, _mbid:string>, "
    "url string, "
    "image array<struct<_VALUE:string, _size:string>>, "
    "date struct<_VALUE:string, _uts:string>"
)

CORRUPT_COLUMN = "_corrupt_record"

# A whole landed file: the <page> envelope with its repeated <track> children.
PAGE_DDL = (
    "_user string, _number string, _pages string, _total string, "
    "track array<struct<"
    "_nowplaying:string, "
    "artist:struct<_VALUE:string, _mbid:string>, "
    "name:string, streamable:string, mbid:string, "
    "album:struct<_VALUE:string, _mbid:string>, "
    "url:string, "
    "image:array<struct<_VALUE:string, _size:string>>, "
    "date:struct<_VALUE:string, _uts:string>>>, "
    f"{CORRUPT_COLUMN} string"
)

# Options for Spark's XML parser: keep text exactly as decoded (no trimming).
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "ignoreSurroundingSpaces": "false",
}

# Landed feed pages, one row per file.
FEED_PAGES_DDL = (
    "page_id bigint, listener string, path string, landed_at timestamp, "
    "page_number int, total_pages int, xml string"
)

ACTIVITY_DDL = (
    "id bigint, uts bigint, dt timestamp, title string, mbid string, url string, "
    "artist string, artist_id bigint, album string, album_id bigint, image_id bigint, "
    "duplicate boolean, listener string, occurrence int, ym int"
)
ARTIST_DDL = "id bigint, name string, mbid string"
ALBUM_DDL = "id bigint, name string, mbid string"
IMAGE_DDL = "id bigint, url string"
LISTENER_ZONE_DDL = "listener string, tz string, set_at timestamp"

TABLE_DDL = {
    "activity": ACTIVITY_DDL,
    "artist": ARTIST_DDL,
    "album": ALBUM_DDL,
    "image": IMAGE_DDL,
    "listener_zone": LISTENER_ZONE_DDL,
    "feed_pages": FEED_PAGES_DDL,
}

# A stored play is identified by these columns; occurrence tells identical
# same-second records of one landed file apart.
PLAY_IDENTITY = ["listener", "uts", "artist", "title", "album", "occurrence"]

ACTIVITY_COLUMNS = [c.split()[0] for c in ACTIVITY_DDL.split(", ")]
