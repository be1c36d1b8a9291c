"""Queries that run the corpus operators on the tables in a data directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import (
    chats,
    decontamination,
    language_model,
    mixing,
    near_duplicates,
    prefix_trie,
    quality,
    token_store,
    toxicity,
    url_rules,
)
from tidings.llm.frames import is_held_out
from tidings.llm.main_text import extraction, layouts
from tidings.llm.pii import candidates, examples, redaction
from tidings.llm.search import SearchIndex
from tidings.llm.tables import read_documents, read_table, read_texts
from tidings.sources import storage

# Crawl policy rules as (verdict, host, path).
CRAWL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl policy's allow/block verdict and the matching rule for each page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = url_rules.apply_url_rules(
        pages, url_rules.create_rule_table(spark, CRAWL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training with loss spans, dropping any that are a prefix of another."""
    return chats.format_chats(read_table(spark, data_dir, "conversations"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and identify the matching item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(read_documents(spark, data_dir), benchmark)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each one's location, length and checksum."""
    path = storage.new_staging_path(spark, "tokens")
    token_store.write_tokens(
        read_table(spark, data_dir, "documents"), path, token_store.tokenizer_path()
    )
    return token_store.read_checksums(spark, path)


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression metrics and quality filter result."""
    return quality.evaluate_quality(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return near_duplicates.assign_duplicate_clusters(read_documents(spark, data_dir))


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the well-formed ones."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    detections = redaction.detect_pii(
        docs, redaction.train(examples.generate_synthetic_examples(docs))
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *map(count_spans, candidates.PII_KINDS),
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 90% of the corpus and a unigram model."""
    held_out = is_held_out(folds=10)
    scored = language_model.train_and_score(read_documents(spark, data_dir), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(folds=5)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the documents and return the top 50 matches for each benchmark item."""
    index = SearchIndex.build(
        read_documents(spark, data_dir), storage.new_staging_path(spark, "index")
    )
    return index.search(read_table(spark, data_dir, "benchmark"), k=50)


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prefix trie, grafting up to three opening turns from the first conversation of every 20 IDs."""
    turns = read_table(spark, data_dir, "conversations")
    conv_id = F.col("conv_id")
    n_head = F.crc32(conv_id.cast("string")) % 4
    grafts = turns.select(
        conv_id, (conv_id - conv_id % 20).alias("base_id"), n_head.alias("n_head")
    )
    return (
        prefix_trie.build_trie(turns, grafts)
        .with_end_digests()
        .drop("node_id", "stored_at")
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    model = extraction.train(layouts.generate_synthetic_pages(spark))
    extracted = extraction.extract_main_text(
        read_texts(spark, data_dir, "pages"), model
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
