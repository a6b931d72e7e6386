"""Explicit schemas for the raw inputs and stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
TIME = TimestampNTZType()


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the columns of ``bases``, followed by ``fields`` as nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def string_schema(names: list[str]) -> StructType:
    """Build a schema of string columns with the given names."""
    return struct(**dict.fromkeys(names, STRING))


CREDITS = ArrayType(struct(id=STRING, name=STRING))
IMAGES = ArrayType(struct(height=INT, url=STRING, width=INT))
LINKS = struct(external_url=STRING, href=STRING, type=STRING, uri=STRING)

CHART_FILE = struct(
    rank=STRING,
    uri=STRING,
    artist_names=STRING,
    track_name=STRING,
    source=STRING,
    peak_rank=STRING,
    previous_rank=STRING,
    weeks_on_chart=STRING,
    days_on_chart=STRING,
    streams=STRING,
)
CHART_DOWNLOADS = struct(struct(file_name=STRING, downloaded_at=TIME), CHART_FILE)

API_RESPONSES = struct(
    response_id=LONG,
    run_date=DATE,
    fetched_at=TIME,
    endpoint=STRING,
    requested_ids=STRING,
    status_code=INT,
    body=STRING,
)

FORUM_POSTS = struct(
    fetch_id=LONG,
    run_date=DATE,
    type=STRING,
    id=STRING,
    forum=STRING,
    title=STRING,
    body=STRING,
    url=STRING,
    score=INT,
    num_comments=INT,
    created=LONG,
)
FORUM_COMMENTS = struct(post_id=STRING, run_date=DATE, body=STRING, created=LONG)
FORUM_RATED_TEXTS = struct(
    text_id=LONG, post_id=STRING, kind=STRING, body=STRING, label=STRING
)

LISTED_POST = struct(
    type=STRING,
    title=STRING,
    score=INT,
    id=STRING,
    forum=STRING,
    url=STRING,
    num_comments=INT,
    body=STRING,
    created=TIME,
    run_date=DATE,
)
LISTED_COMMENT = struct(
    type=STRING, post_id=STRING, body=STRING, created=TIME, run_date=DATE
)

CHART_ENTRY = struct(
    rank=INT,
    track_id=STRING,
    artist_names=STRING,
    track_name=STRING,
    peak_rank=INT,
    previous_rank=INT,
    weeks_on_chart=INT,
    streams=LONG,
)
COUNTRY_WEEKLY_CHART = struct(CHART_ENTRY, country_code=STRING, chart_date=DATE)
GLOBAL_WEEKLY_CHART = struct(CHART_ENTRY, chart_date=DATE)
GLOBAL_YEARLY_CHART = struct(CHART_ENTRY, chart_date=TIME, days_on_chart=INT)

ARTIST = struct(
    struct(
        id=STRING,
        name=STRING,
        genres=STRING_ARRAY,
        popularity=INT,
        followers_total=LONG,
        followers_href=STRING,
        images=IMAGES,
    ),
    LINKS,
)

ALBUM = struct(
    struct(
        id=STRING,
        name=STRING,
        album_group=STRING,
        album_type=STRING,
        artists=CREDITS,
        available_markets=STRING_ARRAY,
        release_date=DATE,
        release_date_precision=STRING,
        total_tracks=INT,
        images=IMAGES,
    ),
    LINKS,
)

TRACK = struct(
    struct(
        id=STRING,
        name=STRING,
        album_id=STRING,
        artists=CREDITS,
        available_markets=STRING_ARRAY,
        disc_number=INT,
        track_number=INT,
        duration_ms=INT,
        explicit=BOOLEAN,
        is_local=BOOLEAN,
        preview_url=STRING,
    ),
    LINKS,
)

AUDIO = struct(
    id=STRING,
    danceability=DOUBLE,
    energy=DOUBLE,
    key=INT,
    loudness=DOUBLE,
    mode=INT,
    speechiness=DOUBLE,
    acousticness=DOUBLE,
    instrumentalness=DOUBLE,
    liveness=DOUBLE,
    valence=DOUBLE,
    tempo=DOUBLE,
    type=STRING,
    uri=STRING,
    track_href=STRING,
    analysis_url=STRING,
    duration_ms=INT,
    time_signature=INT,
)
FAMOUS_AUDIO = struct(AUDIO, recorded_at=DATE)
