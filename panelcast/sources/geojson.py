"""Zone boundaries from a GeoJSON FeatureCollection file.

The file is read with Spark's JSON reader under an explicit schema in which
each feature's geometry is kept as its raw JSON text and its properties as a
text map. The result has the columns of the boundaries table (the listed
properties plus ``geometry``), so it feeds the same zone parsing,
validation and index. Only longitude/latitude files are accepted: a file
that names a coordinate system other than EPSG:4326 or CRS84 is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from panelcast.sources.schemas import BOUNDARIES

# Names under which GeoJSON files declare plain longitude/latitude on WGS84.
LONLAT_CRS_NAMES = (
    "urn:ogc:def:crs:OGC:1.3:CRS84",
    "urn:ogc:def:crs:OGC::CRS84",
    "OGC:CRS84",
    "CRS84",
    "urn:ogc:def:crs:EPSG::4326",
    "urn:ogc:def:crs:EPSG:6.6:4326",
    "EPSG:4326",
)

FEATURE_COLLECTION = StructType([
    StructField("type", StringType()),
    StructField("crs", StructType([
        StructField("type", StringType()),
        StructField("properties", MapType(StringType(), StringType())),
    ])),
    StructField("features", ArrayType(
        StructType([
            StructField("type", StringType()),
            StructField("properties", MapType(StringType(), StringType())),
            StructField("geometry", StringType()),
        ]))),
])


class CoordinateSystemError(ValueError):
    """The file's coordinates are not longitude/latitude."""


def read_geojson_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature with the boundaries table's columns."""
    doc = spark.read.option("multiLine", True).schema(FEATURE_COLLECTION).json(path)
    declared = [r["name"] for r in doc.select(F.col("crs.properties")["name"].alias("name"))
                .where(F.col("name").isNotNull()).distinct().collect()]
    bad = [name for name in declared if name not in LONLAT_CRS_NAMES]
    if bad:
        raise CoordinateSystemError(
            f"boundaries must be longitude/latitude (EPSG:4326 or CRS84), not {', '.join(bad)}")
    features = doc.select(F.inline("features"))
    props = [F.col("properties")[f.name].alias(f.name) for f in BOUNDARIES.fields
             if f.name != "geometry"]
    return features.select(*props, F.col("geometry"))
