"""Column names and declared schemas of the feeds."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge schemas and named columns into a nullable schema, using the last type given for each name."""
    column_types = {
        field.name: field.dataType for base in base_schemas for field in base
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


# An event record as delivered by the publisher.
RECORD_SCHEMA = build_schema(
    id=LONG,
    year=LONG,
    active_year=BOOLEAN,
    type_of_violence=LONG,
    conflict_name=STRING,
    side_a=STRING,
    side_b=STRING,
    number_of_sources=LONG,
    source_headline=STRING,
    source_original=STRING,
    where_coordinates=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    country=STRING,
    region=STRING,
    date_start=STRING,
    date_end=STRING,
    deaths_a=LONG,
    deaths_b=LONG,
    deaths_civilians=LONG,
    deaths_unknown=LONG,
)

# The 19 event attribute columns, and the four of them that hold death counts.
EVENT_COLUMNS = tuple(
    name for name in RECORD_SCHEMA.names if name not in ("id", "source_headline")
)
DEATH_COLUMNS = ("deaths_a", "deaths_b", "deaths_civilians", "deaths_unknown")

# Event columns used by the fatalities report.
REPORTED_COLUMNS = (
    "country",
    "year",
    "conflict_name",
    "type_of_violence",
    *DEATH_COLUMNS,
)

# A candidate (provisional) event in a CSV release, and the same event after ingestion and type casting.
RELEASE_RECORD_SCHEMA = build_schema(RECORD_SCHEMA, code_status=STRING)
CANDIDATE_SCHEMA = build_schema(
    RELEASE_RECORD_SCHEMA, batch=STRING, landed_at=TIMESTAMP
)

# The stored candidate feed, which has schema drift because types were inferred per file.
DRIFTED_CANDIDATE_SCHEMA = build_schema(
    CANDIDATE_SCHEMA,
    year=STRING,
    active_year=LONG,
    type_of_violence=DOUBLE,
    deaths_a=DOUBLE,
)

# A revision of an event from a later dataset version.
REVISION_SCHEMA = build_schema(
    RECORD_SCHEMA, api_version=STRING, revised_at=TIMESTAMP, withdrawn=BOOLEAN
)

# One response from the paginated API.
RESPONSE_SCHEMA = build_schema(
    response_id=LONG,
    pull_id=LONG,
    api_version=STRING,
    page=LONG,
    page_size=LONG,
    attempt=LONG,
    fetched_at=TIMESTAMP,
    http_status=LONG,
    body=STRING,
)

# One download of a CSV release.
DOWNLOAD_SCHEMA = build_schema(
    file_id=LONG, folder=STRING, file_name=STRING, fetched_at=TIMESTAMP, content=STRING
)

# Sort columns for the versions of an event, page or file, oldest first.
RELEASE_ORDER = ("landed_at", "batch")
REVISION_ORDER = ("revised_at", "api_version")
RESPONSE_ORDER = ("fetched_at", "response_id")
DOWNLOAD_ORDER = ("fetched_at", "file_id")

# The dataset version of the historical feed.
HISTORICAL_VERSION = "22.1"
