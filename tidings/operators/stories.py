"""Article lifetimes, headline version history and story clustering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings import schemas
from tidings.functions import text
from tidings.operators import articles, graphs, sequences
from tidings.sources.storage import materialize


def article_lifetimes(entries: DataFrame) -> DataFrame:
    """Summarise when and where each article id was listed, count its summary variants and flag id collisions."""
    sightings = articles.deduplicate_sightings(
        entries,
        "source",
        "fetched_at",
        text.article_id().alias("id"),
        text.digest(text.null_to_empty("summary")).alias("summary"),
        F.xxhash64(text.null_to_empty("title"), text.null_to_empty("link")).alias(
            "parts"
        ),
    )
    variants = sightings.groupBy("id", "source", "summary", "parts").agg(
        F.count("*").alias("n"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.min(F.struct(*schemas.ENTRY_POSITION_COLUMNS)).alias("position"),
    )
    return variants.groupBy("id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min_by("source", "position").alias("first_source"),
        F.sum("n").alias("n_sightings"),
        F.count_distinct("source").alias("n_sources"),
        F.count_distinct("summary").alias("n_summaries"),
        (F.min("parts") != F.max("parts")).alias("collides"),
    )


def headline_history(entries: DataFrame) -> DataFrame:
    """Build the title history of each source and link, with a validity interval per version (SCD Type 2)."""
    keys = ["source", "link"]
    partitioned = sequences.partition_by_range(
        entries.filter(F.col("link") != ""), keys, schemas.ENTRY_POSITION_COLUMNS
    )
    sightings = articles.deduplicate_sightings(
        partitioned,
        *keys,
        text.null_to_empty("title").alias("title"),
        "fetched_at",
        sequences.BLOCK_COLUMN
    )
    runs = sequences.summarise_runs(
        sightings, keys, schemas.ENTRY_POSITION_COLUMNS, "title", "fetched_at"
    )
    return runs.select(
        "source",
        "link",
        F.col("run_no").alias("version"),
        "title",
        F.col("first_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
        F.col("n_rows").alias("n_sightings"),
    )


def story_clusters(entries: DataFrame) -> DataFrame:
    """Cluster article ids into stories: connected components of ids that share a title or a link."""
    match_keys = F.array(_match_key("title"), _match_key("link")).alias("handles")
    keyed_ids = materialize(
        entries.select(text.article_id().alias("id"), match_keys).distinct()
    )
    members = materialize(
        graphs.connected_components(_build_star_edges(keyed_ids)).withColumnRenamed(
            "node", "id"
        )
    )
    stories = materialize(
        members.groupBy("component").agg(
            F.min("id").alias("story_id"), F.count("*").alias("story_size")
        )
    )
    return (
        keyed_ids.select("id")
        .distinct()
        .join(members.join(stories, "component"), "id", "left")
        .select(
            "id",
            F.coalesce("story_id", "id").alias("story_id"),
            F.coalesce("story_size", F.lit(1)).alias("story_size"),
        )
    )


def _match_key(col_name: str) -> Column:
    """Hash a non-empty title or link, prefixed with the column name so that titles never match links."""
    return F.when(
        F.col(col_name) != "", text.digest(F.concat(F.lit(col_name), col_name))
    )


def _build_star_edges(keyed_ids: DataFrame) -> DataFrame:
    """Build edges from each id to the minimum id with the same match key.

    This keeps the edge count linear, rather than quadratic, in the number of articles sharing a key.
    """
    match_keys = keyed_ids.select("id", F.explode("handles").alias("handle")).dropna()
    id_bounds = match_keys.groupBy("handle").agg(
        F.min("id").alias("a"), F.max("id").alias("last")
    )
    hubs = materialize(id_bounds.filter(F.col("a") != F.col("last")).drop("last"))
    return match_keys.join(hubs, "handle").select("a", F.col("id").alias("b"))


def first_per_story(sightings: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the first sighting of each story, with the story id as ``id``. Expects one sighting per article."""
    clustered = sightings.join(clusters.select("id", "story_id"), "id")
    return articles.first_per_id(
        clustered.withColumn("id", F.col("story_id")).drop("story_id")
    )
