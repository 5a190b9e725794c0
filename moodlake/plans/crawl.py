"""One schema over raw JSON objects of any shape, kept as a catalog table.

Fields are found level by level: one aggregation counts the fields of all objects at a
level, and only those that hold an object in every row lead further down.  The catalog
table then has a typed column per field and a row per object.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.functions import codec
from moodlake.operators import messages
from moodlake.plans import feeds, sinks, versions
from moodlake.session import output_dir, prepare, run_dir, write_stage
from moodlake.sources.tables import catalog_table, read_table, replace_table

# How JSON values are named by Spark, and the column type of a field that holds only such.
TYPES = {"STRING": "string", "BOOLEAN": "boolean", "BIGINT": "bigint", "DECIMAL": "double", "DOUBLE": "double",
         "OBJECT": "struct", "ARRAY": "array"}
STORED = {"array": "array<string>"}


@dataclass(frozen=True)
class Field:
    """A field of the merged schema: its lower-cased names from the top down."""

    path: tuple[str, ...]
    type: str
    objects: int


def raw_objects(topic_df: DataFrame) -> DataFrame:
    """(record_key, object) of every distinct news message that is one JSON object."""
    staged = (messages.distinct_messages(topic_df, messages.NEWS_TOPIC)
              .withColumn("_text", codec.body_text("value"))
              .withColumn("_json", codec.parse_single_json("_text")))
    # A generator's output keeps the filter, and the parsing, behind the removal of copies.
    decoded = F.struct(codec.json_object_reason("value", "_text", "_json").alias("reason"),
                       F.try_variant_get("_json", "$[0]", "variant").alias("object"))
    return (staged.select(codec.record_key("topic", "partition", "offset").alias("record_key"),
                          F.inline(F.array(decoded)))
            .where("reason IS NULL").select("record_key", "object"))


def _members(value: Column) -> Column:
    """The fields of a JSON object as (name, value), names lower-cased; none of other values."""
    found = F.transform(F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")),
                        lambda e: F.struct(F.lower(e["key"]).alias("name"), e["value"].alias("value")))
    return F.coalesce(found, F.array().cast("array<struct<name:string,value:variant>>"))


def _named(members: Column, name: str) -> Column:
    """The first value under a name that is not null."""
    return F.get(F.filter(members, lambda m: (m["name"] == name) & ~F.is_variant_null(m["value"])), F.lit(0))["value"]


def _fields_below(parent: tuple[str, ...]) -> Column:
    """(path, kind) of each field directly below ``parent`` in one object."""
    value = reduce(lambda value, name: _named(_members(value), name), parent, F.col("object"))
    above = F.array(*map(F.lit, parent)).cast("array<string>")
    return F.transform(_members(value), lambda m: F.struct(
        F.concat(above, F.array(m["name"])).alias("path"),
        F.regexp_extract(F.schema_of_variant(m["value"]), "^[A-Z]+", 0).alias("kind")))


def _merged(kinds: list[str]) -> str:
    types = {TYPES.get(kind, "string") for kind in kinds if kind != "VOID"}
    if types == {"bigint", "double"}:
        return "double"
    return types.pop() if len(types) == 1 else "string"


def merged_schema(objects: DataFrame) -> list[Field]:
    """The fields of all ``objects``, parents first.

    ``objects`` has a VARIANT column ``object``.  A field's type covers every value that is
    not null: whole and other numbers give ``double``, other mixtures ``string``, and so
    does a field that is always null.  Names that differ only in case are one field, of
    which an object has the first value that is not null.  Fields inside arrays don't count.
    """
    found, parents = [], [()]
    while parents:
        held = objects.select(F.concat(*[_fields_below(parent) for parent in parents]).alias("held"))
        paths = F.transform("held", lambda h: h["path"])
        counted = F.transform("held", lambda h, i: F.struct(
            h["path"].alias("path"), h["kind"].alias("kind"),
            (F.array_position(paths, h["path"]) == i + 1).cast("long").alias("first")))
        rows = (held.select(F.inline(counted)).groupBy("path")
                .agg(F.collect_set("kind").alias("kinds"), F.sum("first").alias("objects")).collect())
        fields = sorted((Field(tuple(r.path), _merged(r.kinds), r.objects) for r in rows), key=lambda f: f.path)
        found += fields
        parents = [f.path for f in fields if f.type == "struct"]
    return found


def as_table(objects: DataFrame, fields: list[Field], key: str) -> DataFrame:
    """One row per object with a column per top-level field, NULL where it has none."""

    def column(members: Column, field: Field) -> Column:
        value = _named(members, field.path[-1])
        if field.type != "struct":
            return F.try_variant_get(value, "$", STORED.get(field.type, field.type)).alias(field.path[-1])
        below = [f for f in fields if f.path[:-1] == field.path]
        if not below:   # objects without any field
            return F.try_variant_get(value, "$", "string").alias(field.path[-1])
        return F.when(value.isNotNull(), F.struct(*[column(_members(value), f) for f in below])).alias(field.path[-1])

    return objects.select(F.col("record_key").alias(key),
                          *[column(_members(F.col("object")), f) for f in fields if len(f.path) == 1])


def crawl(objects: DataFrame, name: str, path: str) -> list[Field]:
    """Store ``objects`` at ``path`` as the catalog table ``name``; returns its fields.

    The first column is the record key.  It is called ``record_key``, with underscores in
    front if the objects have a field of that name.
    """
    fields, key = merged_schema(objects), "record_key"
    while (key,) in {f.path for f in fields}:
        key = f"_{key}"
    spark = objects.sparkSession
    stored = sinks.replace_parquet(as_table(objects, fields, key), path)
    replace_table(spark, name, versions.current(spark, path), stored.schema)
    return fields


def clean_table(table: DataFrame) -> DataFrame:
    """A crawled news table in the common columns; fields that it lacks are NULL."""
    key, *names = table.columns
    wanted = {"url": "url", "description": "description", "published_at": "publishedat"}
    return feeds.clean_news(table.select(F.col(key).alias("record_key"), *[
        (F.col(source) if source in names else F.lit(None).cast("string")).alias(target)
        for target, source in wanted.items()]))


def run_raw_zone_crawl(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Columns of all raw news objects, which become a catalog table that the news feed is cleaned from."""
    prepare(spark)
    base = f"{out_dir or output_dir(spark, root)}/crawled"
    objects = write_stage(raw_objects(read_table(spark, root, "topic_messages")), f"{run_dir(spark, 'crawl')}/objects")
    name = f"raw_news_{hashlib.sha256(base.encode()).hexdigest()[:16]}"
    fields = crawl(objects, name, f"{base}/objects")
    sinks.replace_parquet(clean_table(catalog_table(spark, name)), f"{base}/clean")
    return spark.createDataFrame([(".".join(f.path), f.type, f.objects) for f in fields],
                                 "column_name STRING, type STRING, objects BIGINT")
