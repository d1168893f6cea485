"""Fixed schemas of the inputs.  Schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

NODE_REF = StructType([StructField("ref", LongType())])
MEMBER = StructType(
    [
        StructField("type", StringType()),
        StructField("ref", LongType()),
        StructField("role", StringType()),
    ]
)

# The 13 columns of a map extract (OpenStreetMap objects converted to ORC or Parquet).
MAP_OBJECT_FIELDS = [
    StructField("id", LongType()),
    StructField("type", StringType()),
    StructField("tags", MapType(StringType(), StringType())),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
    StructField("nds", ArrayType(NODE_REF)),
    StructField("members", ArrayType(MEMBER)),
    StructField("changeSet", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("uid", LongType()),
    StructField("user", StringType()),
    StructField("version", LongType()),
    StructField("visible", BooleanType()),
]
MAP_OBJECT_SCHEMA = StructType(MAP_OBJECT_FIELDS)

# Terrain height samples.  Extra columns in the files (such as a tile label) are ignored.
ELEVATION_SCHEMA = StructType(
    [
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("elevation", IntegerType()),
    ]
)

# Elevation samples with their one-degree source tile label.
TILED_ELEVATION_SCHEMA = StructType(ELEVATION_SCHEMA.fields + [StructField("tile", StringType())])

# Map edits after the extract: delivery metadata around one object version.
OBJECT_CHANGE_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("seq", LongType()),
        StructField("action", StringType()),
    ]
    + MAP_OBJECT_FIELDS
    + [StructField("received_at", TimestampType())]
)

SCENARIO_SCHEMA = StructType(
    [
        StructField("scenario_id", LongType()),
        StructField("sea_level", StringType()),
        StructField("region", StringType()),
        StructField("lat_min", DoubleType()),
        StructField("lat_max", DoubleType()),
        StructField("lon_min", DoubleType()),
        StructField("lon_max", DoubleType()),
        StructField("output", StringType()),
    ]
)
