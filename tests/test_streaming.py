"""Streaming jobs over a feed that arrives in several files, with a restart
in the middle; the final results must equal the batch jobs'."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from panelcast.plans import zones
from panelcast.sources import store
from panelcast.sources.tables import read_incidents


@pytest.fixture(scope="module")
def arrival_files(spark, sf001):
    """The smallest incident table cut into three arrival-ordered files."""
    import tempfile
    root = tempfile.mkdtemp(prefix="panelcast-feed-")
    inc = read_incidents(spark, sf001)
    ordered = inc.withColumn("_k", F.ntile(3).over(Window.orderBy("updated_on", "id")))
    paths = []
    for k in (1, 2, 3):
        path = os.path.join(root, f"part{k}")
        ordered.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(path)
        [name] = [f for f in os.listdir(path) if f.endswith(".parquet")]
        paths.append(os.path.join(path, name))
    return paths


def land(paths, folder):
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        target = os.path.join(folder, os.path.basename(os.path.dirname(p)) + ".parquet")
        if not os.path.exists(target):
            with open(p, "rb") as src, open(target, "wb") as dst:
                dst.write(src.read())


def test_reader_ignores_unfinished_version(spark, tmp_dir):
    table = f"{tmp_dir}/t"
    store.replace(spark.range(3), table)
    half = store.new_version_path(table)
    spark.range(10).write.parquet(half)
    os.remove(os.path.join(half, "_SUCCESS"))
    assert store.read(spark, table).count() == 3
