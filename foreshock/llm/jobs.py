"""Corpus jobs that read Parquet tables and write each result as a new version of its output directory."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foreshock.cli import add_command
from foreshock.llm import exact_duplicates, infilling, lexical_search
from foreshock.session import build_session
from foreshock.sources.folders import resolve_latest_version
from foreshock.sources.storage import replace_table


def _read_input(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, or the latest version of another job's output."""
    return spark.read.parquet(resolve_latest_version(spark, path))


def deduplicate(
    spark: SparkSession,
    documents_path: str,
    output_dir: str,
    prefix_chars: int = exact_duplicates.PREFIX_CHARS,
) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the highest id and all its columns."""
    return replace_table(
        exact_duplicates.drop_exact_duplicates(
            _read_input(spark, documents_path), prefix_chars
        ),
        output_dir,
    )


def search(
    spark: SparkSession,
    documents_path: str,
    items_path: str,
    output_dir: str,
    top: int = lexical_search.TOP_K,
    k1_tenths: int = lexical_search.Bm25.k1_tenths,
    b_percent: int = lexical_search.Bm25.b_percent,
) -> DataFrame:
    """Rank all documents by BM25, using the text of each item as a query."""
    documents = _read_input(spark, documents_path)
    items = _read_input(spark, items_path)
    results = lexical_search.search(
        documents, items, top, lexical_search.Bm25(k1_tenths, b_percent)
    )
    return replace_table(results, output_dir)


def infill(
    spark: SparkSession,
    documents_path: str,
    output_dir: str,
    unit: str = "token",
    transformed_percent: int = infilling.TRANSFORMED_PERCENT,
    spm_percent: int = infilling.SPM_PERCENT,
    seed: int = 1,
) -> DataFrame:
    """Replace each text with a fill-in-the-middle example, recording its form and split points."""
    examples = infilling.fill_in_middle(
        _read_input(spark, documents_path), unit, transformed_percent, spm_percent, seed
    )
    return replace_table(
        examples.withColumn("text", examples["output"]).drop("output"), output_dir
    )


def restore(spark: SparkSession, examples_path: str, output_dir: str) -> DataFrame:
    """Restore the original documents from fill-in-the-middle examples. Null texts are restored as empty strings."""
    restored = _read_input(spark, examples_path).withColumn(
        "text", infilling.restore_text("text")
    )
    return replace_table(
        restored.drop("n", "form", "prefix_chars", "middle_chars"), output_dir
    )


COMMANDS = {
    "dedup": deduplicate,
    "search": search,
    "infill": infill,
    "restore": restore,
}

OPTION_HELP = {
    "b_percent": "how far a document's length discounts its terms",
    "k1_tenths": "how slowly the repeats of a term saturate",
    "prefix_chars": "the opening that is hashed first; it changes only the work",
    "seed": "chooses the cuts and forms",
    "spm_percent": "the share of the transformed texts that begin with their suffix",
    "top": "documents per item",
    "transformed_percent": "the share of the texts that are transformed",
    "unit": '"token" or "character": between what a text may be cut',
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="foreshock.llm", description="Prepare and search text corpora."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        add_command(commands, name, job, OPTION_HELP)
    arguments = vars(parser.parse_args(argv))
    COMMANDS[arguments.pop("command")](build_session(), **arguments)
