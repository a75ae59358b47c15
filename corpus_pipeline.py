"""Convert raw documents to packed training sequences in five stages, each persisted as Parquet.

Each stage takes a session, the previous stage's output and the data directory. All stages except
the last preserve their input columns, regardless of name. Texts are never truncated, and empty
input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.columns import filter_kept_rows, file_row_order
from shelfcast.llm.exact_dedup import find_exact_duplicates
from shelfcast.llm.language import fit_language_model, filter_by_language
from shelfcast.llm.mixing import expand_in_training_order, plan_mix
from shelfcast.llm.near_dedup import find_near_duplicates
from shelfcast.llm.packing import pack_in_order
from shelfcast.llm.queries import CONTEXT_TOKENS, piece_report, rotating_schedules
from shelfcast.llm.storage import read_documents
from shelfcast.sources.folders import resolve_output_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the languages found in the corpus labels.

    Texts that are null or contain no letters are dropped. If the corpus has no labels, all rows are
    dropped. A document does not need its own label or id, and duplicate rows get the same result.
    """
    return filter_by_language(docs, fit_language_model(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id.

    Null text is treated as empty and null ids sort last. Duplicate rows collapse into one.
    """
    return filter_kept_rows(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the smallest id per cluster.

    Texts without words never match, null ids sort last, and duplicate rows collapse into one.
    """
    return filter_kept_rows(docs, find_near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled up to three times by the curriculum.

    Null is a separate source. Texts without words are dropped, and duplicate rows count separately.
    """
    return expand_in_training_order(plan_mix(docs, rotating_schedules(docs))).select(
        "document.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return the token ids and position of each piece.

    Sequence ids start at 0 and follow the stored row order, which preserves the curriculum.
    Upsampled documents are packed once per copy. A null text yields only the end-of-text token.
    """
    return piece_report(
        pack_in_order(docs, file_row_order(), capacity=CONTEXT_TOKENS), "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage is written atomically. Pass the ``out_dir`` of an interrupted run to resume after
    its last completed stage.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not (output_folder / name).exists():
            with output_folder.staged(name) as staging:
                stage(spark, docs, sf_dir).write.parquet(staging.path)
        docs = spark.read.parquet((output_folder / name).path)
    return docs


def main() -> None:
    """Run the pipeline in the session configured by ``spark-submit``, or in a local session."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("out_dir", help="folder for the result of each stage")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", False
    )
    run(builder.getOrCreate(), args.data_dir, args.out_dir)


if __name__ == "__main__":
    main()
