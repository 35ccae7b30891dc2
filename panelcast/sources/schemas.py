"""Declared schemas of the input tables and of the stored tables.

Inputs are read under these schemas rather than inferred, so a file whose
columns drift (a timestamp stored with a zone, a key stored as a number)
fails at the scan instead of producing quietly different days or groups.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


INCIDENTS = _schema(
    ("id", LongType()),
    ("case_number", StringType()),
    ("ts", TimestampNTZType()),
    ("block", StringType()),
    ("iucr", StringType()),
    ("primary_type", StringType()),
    ("description", StringType()),
    ("location_description", StringType()),
    ("arrest", BooleanType()),
    ("domestic", BooleanType()),
    ("beat", StringType()),
    ("district", StringType()),
    ("ward", IntegerType()),
    ("area", StringType()),
    ("fbi_code", StringType()),
    ("x_coordinate", LongType()),
    ("y_coordinate", LongType()),
    ("year", IntegerType()),
    ("updated_on", TimestampNTZType()),
    ("lat", StringType()),
    ("lon", StringType()),
    ("location", StringType()),
)

INCIDENT_COLUMNS = [f.name for f in INCIDENTS.fields]

REVISIONS = _schema(
    ("id", LongType()),
    ("change", StringType()),
    ("updated_on", TimestampNTZType()),
    ("ts", TimestampNTZType()),
    ("primary_type", StringType()),
    ("description", StringType()),
    ("arrest", BooleanType()),
    ("domestic", BooleanType()),
    ("ward", IntegerType()),
    ("area", StringType()),
    ("lat", StringType()),
    ("lon", StringType()),
)

# Zone features, one row each: GeoJSON properties as text plus the geometry text.
BOUNDARIES = _schema(
    ("area_num_1", StringType()),
    ("community", StringType()),
    ("area", StringType()),
    ("shape_area", StringType()),
    ("perimeter", StringType()),
    ("area_numbe", StringType()),
    ("comarea_id", StringType()),
    ("comarea", StringType()),
    ("shape_len", StringType()),
    ("geometry", StringType()),
)

RUNS = _schema(
    ("run_id", StringType()),
    ("experiment", StringType()),
    ("logged_at", TimestampNTZType()),
    ("status", StringType()),
    ("sequence_length", StringType()),
    ("train_max_date", StringType()),
    ("test_mae", DoubleType()),
    ("base_mae", DoubleType()),
    ("train_seconds", DoubleType()),
    ("model_path", StringType()),
)

RUN_HISTORY = _schema(
    ("run_id", StringType()),
    ("iteration", IntegerType()),
    ("loss", DoubleType()),
    ("val_loss", DoubleType()),
)

# The stored daily panel: one row per (day, area), no NULLs.
PANEL = StructType([
    StructField("day", DateType(), False),
    StructField("area", StringType(), False),
    StructField("n", LongType(), False),
])

COUNTS = _schema(("day", DateType()), ("area", StringType()), ("n", LongType()))

# Sparse counts per incident file; the file's name includes its size and time.
FILE_COUNTS = _schema(("file", StringType()), ("day", DateType()), ("area", StringType()), ("n", LongType()))

SCALER = _schema(("area", StringType()), ("pos", IntegerType()),
                 ("lo", DoubleType()), ("hi", DoubleType()))

SAMPLES = _schema(
    ("area", StringType()), ("day", DateType()), ("idx", LongType()),
    ("x", ArrayType(DoubleType())), ("x_scaled", ArrayType(DoubleType())),
    ("y", DoubleType()), ("split", StringType()),
)
