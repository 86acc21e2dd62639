"""Five-stage pipeline that turns raw documents into a sequence packing plan for training.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except the last
preserve their input columns, including any extra ones. Every stage returns an empty table for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from kinfold.llm.decontamination import drop_contaminated
from kinfold.llm.language import filter_by_language, train_language_model
from kinfold.llm.packing import pack_sequences
from kinfold.llm.reports import read_corpus_table, read_text_table
from kinfold.llm.secrets import redact_secrets
from kinfold.llm.simhash import drop_near_duplicates
from kinfold.llm.tokens import BytePairVocabulary, count_tokens
from kinfold.session import get_session
from kinfold.sources.storage import Folder, allocate_folder, scratch_scope
from kinfold.sources.tables import replace_table

SOURCE_MANIFEST_FILE = "_origin.json"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no corpus language with a probability of at least 0.5.

    The model is trained on rows with a non-null `lang`. Unlabeled documents are classified like any other.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group (nulls last)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words quoted from the `benchmark` table. Keep null and empty texts."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with `[SECRET]` and recompute `n_chars`. All rows are kept, and null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token to a training sequence. A null or empty text produces a row with no sequence."""
    return pack_sequences(count_tokens(docs, BytePairVocabulary.load()))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and write each result under the stage's name.

    Results go to `output_dir`, which defaults to a new subfolder of the shared folder. Each result is committed
    atomically, so an interrupted run resumes from its first incomplete stage when given the same `output_dir`. A
    stage's intermediate data, such as its index or fingerprints, is cleaned up before the next stage starts.
    """
    output = (
        Folder(spark, output_dir) if output_dir else allocate_folder(spark, "corpus")
    )
    _record_or_verify_source(output, sf_dir)
    docs = read_text_table(spark, sf_dir)
    resuming = True
    for name, stage in STAGES:
        resuming = resuming and (output / name).exists()
        if resuming:
            docs = spark.read.parquet((output / name).path)
        else:
            with scratch_scope():
                docs = replace_table(stage(spark, docs, sf_dir), output / name)
    return docs


def _record_or_verify_source(output: Folder, sf_dir: str) -> None:
    """Write a manifest of the input path and stages to `output`, or raise if an existing manifest does not match."""
    manifest = {"input": str(sf_dir), "stages": [name for name, _ in STAGES]}
    saved_manifest = output.read_note(SOURCE_MANIFEST_FILE)
    if saved_manifest is None:
        output.write_note(SOURCE_MANIFEST_FILE, manifest)
    elif saved_manifest != manifest:
        raise ValueError(
            f"{output.path} was started with {saved_manifest} and cannot resume with {manifest}"
        )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a plan of training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder of the tables documents and benchmark"
    )
    parser.add_argument(
        "output", help="the folder for the stages' results; a used one is resumed"
    )
    arguments = parser.parse_args(argv)
    run(get_session("corpus pipeline"), arguments.data_dir, arguments.output)


if __name__ == "__main__":
    main()
