"""Which fields landed files carry, against the layout declared for their
feed, so that a sender's change is seen before it harms the load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.plans import job
from salesloom.sources import Landing, read_feed_france
from salesloom.sources.feeds import read_feed_layout, read_file_header
from salesloom.sources.france import keys_of_objects, spread_files

# Most edits between a misspelt name and the declared name it stands for.
MAX_EDITS = 2


def file_fields(headers: DataFrame, france: DataFrame) -> DataFrame:
    """One row per landed file with its distinct field names and, for each
    name, a position in the file (``found``: array of position and name)."""
    listed = headers.select(F.lower("feed").alias("feed"), "source_file", "landed_at",
                            F.coalesce("fields", F.array().cast("array<string>")).alias("fields"))
    keyed = spread_files(france).select(F.lit("france").alias("feed"), "source_file", "landed_at",
                                        keys_of_objects("body").alias("fields")).where("fields IS NOT NULL")
    found = F.expr("filter(transform(fields, (name, i) -> struct(i + 1 AS position, name AS name)), f -> f.name IS NOT NULL)")
    return (listed.unionByName(keyed).select("feed", "source_file", "landed_at", found.alias("found"))
            .groupBy("feed", "source_file")
            .agg(F.max("landed_at").alias("landed_at"), F.flatten(F.collect_set("found")).alias("found")))


def drift(files: DataFrame, layout: DataFrame) -> DataFrame:
    """Compare each file's fields with its feed's declared ones.  A declared
    layout is a few names, so it travels as one array per feed and every
    file is judged in its own row."""
    declared = (layout.where("field_name IS NOT NULL").groupBy(F.lower("feed").alias("feed"), "field_name")
                .agg(F.min("position").alias("position"))
                .groupBy("feed").agg(F.array_sort(F.collect_list(F.struct("position", "field_name"))).alias("declared")))
    nearest = f"""array_min(filter(transform(declared, d -> struct(
        levenshtein(lower(name), lower(d.field_name)) AS edits, d.position AS position, d.field_name AS field_name)),
        d -> d.edits <= {MAX_EDITS}))"""
    judged = (files.join(declared, "feed")
              .withColumn("names", F.expr("array_distinct(transform(found, f -> f.name))"))
              .withColumn("judged", F.expr(f"""transform(names, name -> CASE
                  WHEN exists(declared, d -> d.field_name = name) THEN struct(name AS field_name, name AS declared_field,
                      CASE WHEN feed = 'india' AND NOT exists(declared, d -> d.field_name = name
                                AND exists(found, f -> f.name = name AND f.position = d.position))
                           THEN 'moved' ELSE 'present' END AS status)
                  ELSE struct(name AS field_name, {nearest}.field_name AS declared_field,
                      CASE WHEN {nearest} IS NULL THEN 'unexpected' ELSE 'misspelt' END AS status) END)""")))
    missing = """transform(array_except(transform(declared, d -> d.field_name), transform(judged, j -> j.declared_field)),
        name -> struct(CAST(NULL AS STRING) AS field_name, name AS declared_field, 'missing' AS status))"""
    return (judged.select(F.upper("feed").alias("feed"), "source_file", "landed_at",
                          F.expr(f"inline(concat(judged, {missing}))")))


@job
def feed_schema_drift(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landed file, each field as present, moved (India files are read by
    position), misspelt, unexpected or missing."""
    landing = Landing(landing_dir)
    files = file_fields(read_file_header(spark, landing), read_feed_france(spark, landing))
    return drift(files, read_feed_layout(spark, landing))
