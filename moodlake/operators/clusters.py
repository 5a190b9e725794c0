"""Story clusters: connected components of posts and articles.

Two nodes are linked when they share a non-NULL url or a non-empty normalized
title.  Instead of emitting every pair of nodes that share a key, each node is
linked to the smallest node that holds the key, which connects the same nodes
with one link per node and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.functions import text
from moodlake.operators.components import connected_components
from moodlake.session import run_dir, write_stage


def story_nodes(posts: DataFrame, articles: DataFrame) -> DataFrame:
    """(node, url, title) of posts and articles, titles normalized."""
    post_nodes = posts.select(F.concat(F.lit("post:"), F.col("id")).alias("node"), "url", "title")
    art_nodes = articles.select(F.col("record_key").alias("node"), "url", "title")
    return post_nodes.unionByName(art_nodes).withColumn("title", text.normalized_title("title"))


def story_links(nodes: DataFrame) -> DataFrame:
    """(node, first): each node with the smallest node of every key it holds."""
    keys = (nodes.select("node", F.explode(F.array(
        F.concat(F.lit("u:"), F.col("url")),
        F.when(F.col("title") != "", F.concat(F.lit("t:"), F.col("title"))))).alias("key"))
        .where(F.col("key").isNotNull()))
    firsts = keys.groupBy("key").agg(F.min("node").alias("first"))
    return keys.join(firsts, "key").select("node", "first")


def story_clusters(posts: DataFrame, articles: DataFrame) -> DataFrame:
    """One row per node: its cluster (smallest node key) and the cluster size."""
    folder = run_dir(posts.sparkSession, "story_clusters")
    nodes = write_stage(story_nodes(posts, articles), f"{folder}/nodes")
    linked = connected_components(story_links(nodes))
    labels = nodes.select("node").join(linked, "node", "left").select(
        "node", F.coalesce("component", "node").alias("cluster"))
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster").select("node", "cluster", "size")
