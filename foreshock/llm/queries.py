"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and summarises one operator's output on a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from foreshock.llm import (
    credentials,
    decontamination,
    exact_duplicates,
    infilling,
    lexical_search,
    mixing,
    quality,
    sharding,
    simhash,
    site_templates,
    toxicity,
    urls,
)
from foreshock.llm.lexicon import Lexicon, learn_lexicon
from foreshock.llm.tables import load

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 8

URL_RULES = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)

# Hold out a quarter of the labels from training to evaluate the toxicity scores.
HELD_OUT = "crc32(cast(doc_id AS string)) % 4 <=> 2"


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter for its language and source."""
    return quality.evaluate_quality(load(spark, data_dir, "documents")).select(
        "doc_id",
        *quality.STATISTICS[:5],
        "base_failed",
        "kept",
        "distance",
        "own_weight",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap: the matched word count, spans and items."""
    matches = decontamination.find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return matches.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
        "array_join(transform(spans, span -> span.start || ':' || span.end), ',') AS spans",
    )


def url_verdicts(spark: SparkSession, data_dir: str, labelled: DataFrame) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a classifier trained on ``labelled`` URLs."""
    classified = urls.classify_urls(
        load(spark, data_dir, "pages"), urls.UrlClassifier(labelled), URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the fixed-format spans."""
    documents = load(spark, data_dir, "documents")
    scanned = credentials.find_secrets(
        documents, credentials.rank_words_by_frequency(documents)
    )

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = {
        kind: size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in credentials.SECRET_KINDS
    }
    return scanned.select(
        "doc_id",
        *[counts[kind] for kind in credentials.FORMAT_KINDS],
        sha2(format_spans(filter_secrets(*credentials.FORMAT_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        counts["strong"],
        counts["weak"],
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article as plain text, with the site template removed."""
    return site_templates.extract_main_text(load(spark, data_dir, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "template_chars",
        "furniture_chars",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 5, 2 and 1."""
    plan = standard_mixture(load(spark, data_dir, "documents")).plan()
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and near-duplicate group."""
    return simhash.near_duplicate_groups(load(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "representative",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of eight size-balanced shards, with each document's shard, slot, byte size and checksum."""
    documents = load(spark, data_dir, "documents").withColumn(
        "text_crc32", expr("crc32(coalesce(text, ''))")
    )
    return sharding.assign_shards(documents, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = toxicity.score_toxicity(
        load(spark, data_dir, "documents"), standard_lexicon(spark, data_dir)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        expr(HELD_OUT).alias("held_out"),
        "score",
        predicted,
        size("clauses").alias("n_clauses"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25."""
    return lexical_search.search(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the transformed and restored text."""
    return infilling.fill_in_middle(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(infilling.restore_text(), 256).alias("restored_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the id to keep and a digest of the normalised text."""
    digest = sha2(exact_duplicates.normalise_text("text"), 256).alias("text_sha256")
    groups = exact_duplicates.find_exact_duplicates(
        load(spark, data_dir, "documents").select("doc_id", "text", digest)
    )
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256", "hashed"
    )


def standard_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Learn the toxicity lexicon from the training split of the labels."""
    return learn_lexicon(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "labels").filter(f"NOT ({HELD_OUT})"),
    )


def standard_mixture(documents: DataFrame) -> mixing.Mixture:
    return mixing.Mixture(documents, mixing.cyclic_weights(documents, SOURCE_WEIGHTS))
