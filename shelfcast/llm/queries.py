"""Queries that run each corpus operator on a full input table with production settings.

``documents.parquet`` contains ``doc_id``, ``text``, ``lang`` and ``source``; ``pages.parquet``
contains ``page_id``, ``url`` and ``html``. Reports replace large outputs, such as token ids, with a
checksum.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from shelfcast.llm.exact_dedup import find_exact_duplicates
from shelfcast.llm.language import fit_language_model
from shelfcast.llm.main_text import extract_main_text, fit_weights
from shelfcast.llm.mixing import expand_in_training_order, plan_mix
from shelfcast.llm.near_dedup import find_near_duplicates
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.quality import evaluate_quality
from shelfcast.llm.records import read_records, write_records
from shelfcast.llm.storage import read_documents, read_pages
from shelfcast.llm.token_counts import count_tokens
from shelfcast.operators.ranking import running_totals
from shelfcast.runtime import checkpoint
from shelfcast.sources.folders import resolve_output_folder

CONTEXT_TOKENS = 1024

# Weights at the start and end of training. They average 1, 2 and 3, and always sum to 6.
CURRICULUM = ([1.5, 0.5], [2.5, 1.5], [2.0, 4.0])


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return count_tokens(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_splices", "n_widenings"
    )


def token_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as a record set, read it back and return a summary row per document."""
    records_path = (resolve_output_folder(spark, out_dir) / "token_records").path
    write_records(read_documents(spark, data_dir), records_path)
    return read_records(spark, records_path).select(
        "doc_id",
        "start",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    return find_exact_duplicates(read_documents(spark, data_dir), index_dir).drop(
        "row_key"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages that mark their main content."""
    pages = read_pages(spark, data_dir)
    extracted = extract_main_text(pages, fit_weights(pages))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it is kept after per-source boilerplate removal."""
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus for evaluation."""
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    prediction = fit_language_model(docs.filter(~is_held_out)).predict(col("text"))
    labelled = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return labelled.select("doc_id", "held_out", "guess.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 85%."""
    return find_near_duplicates(read_documents(spark, data_dir), min_percent=85).drop(
        "row_key"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return piece_report(
        pack_documents(read_documents(spark, data_dir), capacity=CONTEXT_TOKENS)
    )


def piece_report(packed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the packed pieces with their token ids replaced by a checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        *extra_columns
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position under the curriculum."""
    docs = read_documents(spark, data_dir)
    plan = plan_mix(docs, rotating_schedules(docs))
    plan = checkpoint(
        plan.select(
            "document.doc_id", "size", "source_size", "target", "positions"
        ).withColumn("row", monotonically_increasing_id())
    )
    sampled_totals = (
        expand_in_training_order(plan)
        .groupBy("row")
        .agg(F.sum("size").alias("taken"), F.min("position").alias("first_position"))
    )
    return (
        plan.join(sampled_totals, "row", "left")
        .fillna({"taken": 0})
        .drop("row", "positions")
    )


def rotating_schedules(docs: DataFrame) -> DataFrame:
    """Assign curriculum schedules to sources round-robin, in code point order with nulls last."""
    sources = checkpoint(
        docs.select(col("source").cast("string").alias("source")).distinct()
    )
    ranked = running_totals(sources, [asc_nulls_last("source")], {"place": lit(1)})
    schedule_index = ((col("running_place") - 1) % len(CURRICULUM)).cast("int")
    return ranked.select(
        "source", array(*map(lit, CURRICULUM))[schedule_index].alias("weights")
    )
