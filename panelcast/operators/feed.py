"""Keeping the incident feed current: re-deliveries, revisions and updates.

Newest-version selection is an ordinary ``max`` over a struct whose first
field is the version time: it aggregates partially on the map side, so an id
delivered a million times costs one row per task in the shuffle instead of a
sorted group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digest(columns: list[str]) -> Column:
    """128 bits of SHA-256 that tell rows apart by ``columns``. The values are
    followed by their lengths, -1 for NULL, so no two rows read the same."""
    text = [F.col(c).cast("string") for c in columns]
    lengths = [F.coalesce(F.octet_length(t), F.lit(-1)).cast("string") for t in text]
    return F.substring(F.unhex(F.sha2(F.concat_ws(",", *text, *lengths), 256)), 1, 16)


def duplicate_ids(incidents: DataFrame) -> DataFrame:
    """Ids delivered more than once: rows, distinct versions (whole rows,
    NULLs equal), distinct non-NULL areas, first and last update.

    Versions are told apart by a digest of their other columns, so that the
    wide rows of incidents delivered once need not be shuffled."""
    own = ["id", "area", "updated_on"]
    rest = _digest([c for c in incidents.columns if c not in own]).alias("rest")
    versions = incidents.select(*own, rest).groupBy(*own, "rest").agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("id").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.countDistinct("area").alias("n_areas"),
        F.min("updated_on").alias("first_update"),
        F.max("updated_on").alias("last_update"),
    ).where(F.col("n_rows") >= 2))


def latest_versions(df: DataFrame, key: str = "id", version: str = "updated_on",
                    prefer: list | None = None) -> DataFrame:
    """One row per key: the row with the greatest version.

    Ties on the version are broken by the ``prefer`` columns (greatest
    first), then by the remaining columns, so the choice is deterministic and
    independent of file order.
    """
    prefer = prefer or []
    rest = [c for c in df.columns if c not in (key, version)]
    ordered = F.struct(F.col(version).alias("_v"),
                       *[c.alias(f"_p{i}") for i, c in enumerate(prefer)],
                       *[F.col(c) for c in rest])
    best = df.groupBy(key).agg(F.max(ordered).alias("_best"))
    return best.select(key, F.col(f"_best._v").alias(version),
                       *[F.col(f"_best.{c}").alias(c) for c in rest])


def dedupe_incidents(incidents: DataFrame) -> DataFrame:
    """The latest delivered version of each incident number, all columns."""
    return latest_versions(incidents).select(*incidents.columns)


REVISED_COLUMNS = ["id", "updated_on", "ts", "primary_type", "description", "arrest",
                   "domestic", "ward", "area", "lat", "lon"]


def apply_revisions(incidents: DataFrame, revisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge the revision feed into the incident table by id.

    Every incident row is an upsert version and every revision a version of
    its own; per id the newest version wins, a delete wins a tie, and a
    deleted id disappears. Returns (current table, summary) where the summary
    counts ids inserted, updated and deleted, and revisions ignored as stale,
    one row per kind.
    """
    base = incidents.select(*REVISED_COLUMNS).withColumn("change", F.lit("upsert"))
    feed = revisions.select(*REVISED_COLUMNS, "change").distinct()
    versions = base.unionByName(feed).withColumn(
        "is_delete", F.col("change") == "delete")
    newest = latest_versions(versions.drop("change"), prefer=[F.col("is_delete")])
    current = newest.where(~F.col("is_delete")).select(*REVISED_COLUMNS)

    before = (incidents.groupBy("id").agg(F.max("updated_on").alias("old_version"))
              .withColumn("existed", F.lit(True)))
    outcome = (newest.select("id", F.col("updated_on").alias("new_version"), "is_delete")
               .join(before, "id", "left"))
    existed = F.col("existed").isNotNull()
    changed = F.col("new_version") > F.col("old_version")
    stale = (feed.join(before, "id", "inner")
             .where(F.col("updated_on") < F.col("old_version")))
    kinds = outcome.select(
        F.when(~existed & ~F.col("is_delete"), "inserted")
        .when(existed & F.col("is_delete"), "deleted")
        .when(existed & changed, "updated").alias("change"))
    summary = (kinds.where(F.col("change").isNotNull())
               .unionByName(stale.select(F.lit("stale_ignored").alias("change")))
               .groupBy("change").agg(F.count(F.lit(1)).cast("long").alias("n")))
    return current, summary


class AmbiguousUpdateError(ValueError):
    """An update would give one target row several new values."""


def update_from(target: DataFrame, source: DataFrame, key: str = "id",
                column: str = "area") -> DataFrame:
    """``UPDATE target SET column = source.column FROM source WHERE key``.

    A matched row takes the source value even when it is NULL; other rows and
    columns stay as they are. Raises before anything is written when a key
    has two or more source rows (checked with one aggregate on the source).
    """
    clash = (source.groupBy(key).agg(F.count(F.lit(1)).alias("k"))
             .where(F.col("k") > 1).limit(1).collect())
    if clash:
        raise AmbiguousUpdateError(
            f"{key} {clash[0][key]} has {clash[0]['k']} source rows; an update needs at most one")
    src = source.select(F.col(key).alias("_key"), F.col(column).alias("_new"),
                        F.lit(True).alias("_matched"))
    joined = target.join(src, target[key] == src["_key"], "left")
    return joined.select(*[
        F.when(F.col("_matched"), F.col("_new")).otherwise(F.col(c)).alias(c)
        if c == column else target[c] for c in target.columns])
