"""The text-preparation jobs over the tables of a data folder, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (decontaminate, exact_duplicates, html_text, mixing, personal_data, quality, simhash,
                        token_alignment, toxicity, web_archive)
from quarry.llm.labels import held_out
from quarry.session import new_run_dir
from quarry.sources.tables import read_table, write_parquet

# The pages table does not say when a page was fetched.
CAPTURED_AT = "2024-01-01T00:00:00Z"


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def documents_with_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items and where they are."""
    return decontaminate.benchmark_matches(read_table(spark, data_dir, "documents"),
                                           read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    return _with_split(quality.score_quality(docs, model))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and return the merged index of what was read back."""
    run = new_run_dir(spark, "page_archives")
    web_archive.write_archives(read_table(spark, data_dir, "pages"), f"{run}/archives", CAPTURED_AT)
    entries = write_parquet(web_archive.read_archives(spark, f"{run}/archives"), f"{run}/entries")
    index = web_archive.merge_captures(entries)
    return _first(index, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix that meets each source's target takes every document."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return _first(mix, "doc_id", "size", "source_size", "target", "taken")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return _with_split(toxicity.score_toxicity(docs, model))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of personal data in every document, its spans, and a digest of the base kinds' spans."""
    found = personal_data.personal_data(read_table(spark, data_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = personal_data.KINDS[:4]
    listed = F.filter("spans", lambda s: s["kind"].isin(*base))
    return found.select("doc_id", *map(count, base), F.sha2(joined(listed), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_duplicates.exact_duplicates(read_table(spark, data_dir, "documents"))


def aligned_document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer overlap in every document.

    ``tokenizers`` is the folder of both definitions; without it, ``TOKENIZER_DIR`` names the folder.
    """
    folder = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    return token_alignment.align_tokens(read_table(spark, data_dir, "documents"),
                                        (folder / "byte_bpe_50k.json").read_bytes(),
                                        (folder / "piece_bpe_32k.model").read_bytes())


def _first(table: DataFrame, *columns: str) -> DataFrame:
    """The table with these columns before the others."""
    return table.select(*columns, *[c for c in table.columns if c not in columns])


def _with_split(scores: DataFrame) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
