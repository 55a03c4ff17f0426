"""Cluster product listings by fuzzy name matching that tolerates case, whitespace and typos."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    trim,
)

from pricetide.operators.components import connected_components
from pricetide.operators.edit_links import find_single_edit_edges
from pricetide.operators.skew import lookup_join, get_shuffle_partitions
from pricetide.sources.dataset import Dataset
from pricetide.sources.scratch import checkpoint_rows


def normalize_name(item: Column | str) -> Column:
    """Lowercase the name, collapse each run of ASCII whitespace to one space, and trim it."""
    return trim(regexp_replace(lower(item), r"\s+", " "))


def cluster_names(prices: DataFrame) -> DataFrame:
    """Cluster items into connected components, linking normalized names at edit distance 1."""
    items = prices.select("id", normalize_name("item").alias("text"))
    name_stats = items.groupBy("text").agg(
        F.min("id").alias("first_id"), count("*").alias("items")
    )
    # Names explode to one row per character, so repartition to use all cores even with few names.
    repartitioned = name_stats.repartition(get_shuffle_partitions(prices), "text")
    names = checkpoint_rows(
        repartitioned.withColumn("node", monotonically_increasing_id())
    )

    components = connected_components(
        find_single_edit_edges(names.select("node", "text"))
    )
    joined = names.join(components, "node", "left")
    labelled = checkpoint_rows(
        joined.withColumn("component", coalesce("component", "node"))
    )
    clusters = labelled.groupBy("component").agg(
        F.min("first_id").alias("cluster_id"),
        F.sum("items").alias("cluster_size"),
        count("*").alias("name_count"),
    )
    name_lookup = lookup_join(
        labelled.select("text", "component"), clusters, ["component"], "text"
    )
    return lookup_join(items, name_lookup.drop("component"), ["text"], "id").drop(
        "text"
    )


def item_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored items into products so that their prices can be compared."""
    return cluster_names(Dataset(spark, data_dir).prices)
