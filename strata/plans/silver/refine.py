"""Bronze to silver: one current row per key, refined by the entity's profile.

``refine`` is the whole step as a DataFrame plan: keep the newest row per key
(``updated_at``; distinct rows for entities without a change stamp), then
apply the entity's expression groups.  Keeping the latest row first means the
expressions run on current rows only.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.plans.silver.profiles import added_columns, apply_transformations
from strata.sinks.merge import DELIVERY, delivery_path, merge_latest, read_keyed_table, write_delivery
from strata.sinks.tables import MERGED, path_exists, read_deliveries, subfolders
from strata.tables import TABLES, current_rows, read_table, table_spec

STAMP = "_silver_created_at"


def refine(bronze: DataFrame, entity: str) -> DataFrame:
    """The silver rows of one entity from its delivered (bronze) rows."""
    delivered = bronze.select(*[c for c in bronze.columns if not c.startswith("_")])
    return apply_transformations(current_rows(delivered, entity), added_columns(entity))


def upsert_silver(delivered: DataFrame, path: str, entity: str, delivery: str) -> None:
    """Merge the delivery of that name into the silver table of ``entity`` at ``path``.

    The delivery is refined like a full load; a refined row counts only if its
    ``updated_at`` is greater than that of earlier deliveries.  What is stored
    stays as it is.  A delivery that is merged again keeps its run stamp.
    """
    spec, spark = table_spec(entity), delivered.sparkSession
    if spec.sequence is None:
        raise ValueError(f"{entity} has no change stamp to merge by")
    rows, folder = refine(delivered, entity), delivery_path(path, delivery)
    if path_exists(spark, folder):
        stamp = spark.read.parquet(folder).agg(F.min(STAMP)).first()[0]
        rows = rows.withColumn(STAMP, F.coalesce(F.lit(stamp), STAMP))
    merge_latest(rows, path, spec.keys, spec.sequence, delivery)


def read_silver(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """The current rows of a table kept by ``upsert_silver``."""
    spec = table_spec(entity)
    return read_keyed_table(spark, path, spec.keys, spec.sequence or spec.keys[-1])


def catch_up(spark: SparkSession, bronze: str, silver: str, entity: str) -> DataFrame:
    """Merge the bronze deliveries that silver hasn't taken yet; no others are read.

    Returns one row: ``taken_rows`` of bronze, ``added_rows`` with new keys,
    ``replaced_rows`` that gave way to newer versions, and the ``silver_rows`` after it.
    Only added and newer rows are written.  What was taken is recorded beside them once
    they are stored, so a run that stopped is repaired by the next one.
    """
    spec, record = table_spec(entity), f"{silver.rstrip('/')}/_taken"
    keys, sequence = list(spec.keys), spec.sequence or spec.keys[-1]
    loads = subfolders(spark, record, "load=")
    told = [r for n in loads[-1:] for r in spark.read.parquet(f"{record}/{n}").select("silver_rows").take(1)]
    stored_rows = told[0]["silver_rows"] if told else 0
    taken = {r["delivery"] for r in spark.read.parquet(record).select("delivery").collect()} if loads else set()
    new = [n for n in subfolders(spark, bronze, f"{DELIVERY}=") if n not in taken and not n.startswith(MERGED)]
    counts = (0, 0, 0, stored_rows)
    if new:
        delivered = read_deliveries(spark, bronze, new)
        rows = refine(delivered, entity)
        if loads:
            known = (spark.read.option("mergeSchema", True).parquet(silver).select(*keys, sequence)
                     .join(rows.select(*keys), keys, "left_semi").groupBy(*keys).agg(F.max(sequence).alias("_known")))
            rows = rows.join(known, keys, "left")
        else:
            rows = rows.withColumn("_known", F.lit(None).cast("long"))
        seen = Observation()
        name = f"{len(loads) + 1:09d}"
        changed = (rows.where(F.col("_known").isNull() | (F.col(sequence) > F.col("_known")))
                   .observe(seen, F.count_if(F.col("_known").isNull()).alias("added"),
                            F.count("_known").alias("replaced")))
        write_delivery(changed.drop("_known"), silver, name)
        added, replaced = seen.get["added"], seen.get["replaced"]
        counts = (delivered.count(), added, replaced, stored_rows + added)
        spark.createDataFrame([(n, counts[3]) for n in new], "delivery string, silver_rows bigint").write.mode(
            "overwrite").parquet(f"{record}/load={name}")
    return spark.createDataFrame([(entity, *counts)], "table_name string, taken_rows bigint, added_rows bigint, "
                                                      "replaced_rows bigint, silver_rows bigint")


def catch_up_all(spark: SparkSession, lake: str) -> DataFrame:
    """``catch_up`` for every table of the lake, four at a time."""
    with ThreadPoolExecutor(4) as pool:
        reports = list(pool.map(lambda name: catch_up(
            spark, f"{lake}/bronze/{name}", f"{lake}/silver/{name}", name), TABLES))
    return reduce(DataFrame.unionByName, reports)


def silver_entity(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Silver rows of one landing table read from the folder ``root``."""
    return refine(read_table(spark, root, entity), entity)


def _silver_job(entity: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return silver_entity(spark, root, entity)
    job.__name__ = f"silver_{entity}"
    job.__doc__ = f"Silver {entity}: current rows with the entity's refinements."
    return job


silver_games = _silver_job("games")
silver_companies = _silver_job("companies")
silver_release_dates = _silver_job("release_dates")
silver_time_to_beats = _silver_job("game_time_to_beats")
silver_involved_companies = _silver_job("involved_companies")
silver_language_supports = _silver_job("language_supports")
silver_franchises = _silver_job("franchises")
silver_platforms = _silver_job("platforms")
silver_popularity_primitives = _silver_job("popularity_primitives")
silver_multiplayer_modes = _silver_job("multiplayer_modes")
silver_age_ratings = _silver_job("age_ratings")
silver_lookups = _silver_job("lookups")
