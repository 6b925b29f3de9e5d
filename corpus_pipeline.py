"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate, then mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the corpus tables, and processes the full output
of the previous stage. All stages except the last preserve the input columns. See each stage's operator for how it
handles nulls, empty and long texts, duplicate rows, empty tables and extra columns.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foreshock.llm.decontamination import drop_contaminated
from foreshock.llm.queries import SHARDS, standard_lexicon, standard_mixture
from foreshock.llm.sharding import assign_shards, write_shards
from foreshock.llm.simhash import drop_near_duplicates
from foreshock.llm.tables import load
from foreshock.llm.toxicity import drop_toxic
from foreshock.session import build_session
from foreshock.sources.folders import Folder
from foreshock.sources.workspace import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring at least 0.3 on the lexicon learned from the labelled corpus. Keep null and empty texts."""
    return drop_toxic(docs, standard_lexicon(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Keep null and empty texts."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match the source weights, preserving its id. Drop rows with no words."""
    return standard_mixture(docs).documents()


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every row, overwriting any existing columns with those names."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "tables",
        help="the folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="a new folder, which gets one sub-folder of Parquet files per shard",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    if Folder(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    write_shards(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
