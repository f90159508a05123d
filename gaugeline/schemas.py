"""Fixed schemas and key columns for all tables."""

FILE_KEY = ["batch_dir", "file_name"]
STAGED_KEY = ["delivery_id", "row_no"]

# A series is one (site, type, method, sample). Senders identify it by five IDs, the store by four surrogate keys.
SERIES_IDS = ["site_id", "type_id", "method_id", "sample_id", "system_id"]
SERIES_KEY = ["site_pk", "type_pk", "method_pk", "sample_pk"]

# Two samples can share both sample_id and system_id, so reports use sample_pk alongside the other three IDs.
SERIES_NAME = ["site_id", "type_id", "method_id", "sample_pk"]

# A scope is the unit that a sync overwrites: one site and type, across all methods and samples.
SCOPE_KEY = ["site_pk", "type_pk"]

MEASUREMENT_COLUMNS = ["obs_value", "obs_error"]
READING_COLUMNS = ["obs_time", *MEASUREMENT_COLUMNS]
OBSERVATION_KEY = [*SERIES_KEY, "obs_time"]
OBSERVATION_COLUMNS = [*SERIES_KEY, *READING_COLUMNS]
SITE_DETAILS = ["site_name", "longitude", "latitude", "height", "ground_relationship"]

DEFAULT_SAMPLE_ID = "none"
WGS84_SRID = 4326

UPSERT = "upsert"
SYNC = "sync"
LOAD_MODES = (UPSERT, SYNC)

DELIVERY_SCHEMAS = {
    "landing_files": "batch_dir string, file_name string, modified_at timestamp, file_text string",
    "spool_archives": "object_key string, bucket_name string, uploaded_at timestamp, archive_bytes binary",
    "queue_polls": "poll_id bigint, received_at timestamp, response string",
    "staged_observations": (
        "delivery_id bigint, row_no int, received_at timestamp, site_id string, type_id string, "
        "method_id string, sample_id string, system_id string, "
        "obs_time timestamp, obs_value double, obs_error double"
    ),
}

# Listed in dependency order: each table follows the tables it references.
STORE_SCHEMAS = {
    "obs_types": (
        "type_pk bigint, type_id string, type_name string, description string, unit_symbol string, unit_name string"
    ),
    "obs_methods": "method_pk bigint, method_id string, method_name string, description string, reference_url string",
    "type_methods": "type_pk bigint, method_pk bigint",
    "sample_systems": "system_pk bigint, system_id string, description string",
    "obs_samples": "sample_pk bigint, system_pk bigint, sample_id string",
    "sites": (
        "site_pk bigint, site_id string, site_name string, "
        "site_point struct<longitude: double, latitude: double, srid: int>, "
        "height double, ground_relationship double"
    ),
    "observations": (
        "site_pk bigint, type_pk bigint, method_pk bigint, sample_pk bigint, "
        "obs_time timestamp, obs_value double, obs_error double"
    ),
    "visual_observations": "site_pk bigint, obs_time timestamp, image_url string, notes string",
}

TABLE_SCHEMAS = DELIVERY_SCHEMAS | STORE_SCHEMAS

PRIMARY_KEYS = {
    "obs_types": ["type_pk"],
    "obs_methods": ["method_pk"],
    "type_methods": ["type_pk", "method_pk"],
    "sample_systems": ["system_pk"],
    "obs_samples": ["sample_pk"],
    "sites": ["site_pk"],
    "observations": OBSERVATION_KEY,
    "visual_observations": ["site_pk", "obs_time"],
}

# Unique constraints in addition to the primary keys. system_id is not required to be unique.
NATURAL_KEYS = {
    "obs_types": ["type_id"],
    "obs_methods": ["method_id"],
    "obs_samples": ["system_pk", "sample_id"],
    "sites": ["site_id"],
}
