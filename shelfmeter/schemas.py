"""Declared schemas of every table that the library reads."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when stored data is missing a declared column or has an unexpected layout."""


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `columns` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The tracker's live tables.
LOG_VISITS = schema(
    idvisit=BIGINT,
    idsite=BIGINT,
    idvisitor=TEXT,
    visit_first_action_time=TIMESTAMP_NTZ,
    visit_last_action_time=TIMESTAMP_NTZ,
    visit_total_actions=INT,
    location_country=TEXT,
    referer_type=INT,
    config_device_type=INT,
    config_browser_name=TEXT,
)
LOG_EVENTS = schema(
    idlink_va=BIGINT,
    idvisit=BIGINT,
    idsite=BIGINT,
    server_time=TIMESTAMP_NTZ,
    idaction_url=BIGINT,
    custom_var_v1=TEXT,
    custom_var_v2=TEXT,
    custom_var_v6=TEXT,
)
LOG_ACTIONS = schema(idaction=BIGINT, name=TEXT, type=INT, url_prefix=INT)

# Archive tables: log rows with date partition columns.
STORED_VISITS = schema(LOG_VISITS, year=INT, month=INT, day=INT)
STORED_EVENTS = schema(
    LOG_EVENTS,
    action_type=INT,
    action_url=TEXT,
    action_url_prefix=INT,
    year=INT,
    month=INT,
    day=INT,
)

# Site registry, batch run arguments and manual visit labels.
SITES = schema(
    idsite=BIGINT,
    type=TEXT,
    country_iso=TEXT,
    identifier_map_type=INT,
    identifier_map_regex=TEXT,
    identifier_map_replace=TEXT,
    identifier_map_filename=TEXT,
)
BATCH_RUNS = schema(
    run_id=BIGINT,
    idsite=BIGINT,
    exclude_sites=ArrayType(BIGINT),
    from_site=BIGINT,
    to_site=BIGINT,
    year=INT,
    from_month=INT,
    to_month=INT,
    from_day=INT,
    to_day=INT,
    run_date=TEXT,
    dry_run=BOOLEAN,
)
VISIT_LABELS = schema(idvisit=BIGINT, is_robot=BOOLEAN)

# Text files stored as one row per line.
LINES = schema(file_name=TEXT, line_no=BIGINT, line=TEXT)
