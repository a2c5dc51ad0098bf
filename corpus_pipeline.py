"""Corpus pipeline from raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Its result is
checkpointed to Parquet before the next stage reads it, so an executor failure recomputes at most one stage.

Every stage handles nulls in any column, empty and very long texts, duplicate rows and empty input. Columns
outside the ``documents`` schema are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from earshot.llm import jobs
from earshot.llm.credentials import fit_scanner
from earshot.llm.mixing import allocate_copies, explode_copies, word_count
from earshot.llm.near_duplicates import drop_near_duplicates
from earshot.sources.output import Output

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a quality classifier score below 0.5.

    Null text is scored as an empty string. Identical texts get the same score, and a score of exactly 0.5 is kept.
    """
    classifier = jobs.quality_classifier(docs, jobs.read(spark, sf_dir, "labels"))
    return docs.select(COLUMNS).filter(classifier.score("text") >= 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts at 80% five-word shingle similarity, keeping the smallest id in each cluster.

    Duplicate rows are reduced to one. Texts without words never match other texts, so they are all kept.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update n_chars. Rows without secrets are unchanged.

    Secrets that start at the same offset or overlap share one placeholder.
    """
    redacted = docs.select(*COLUMNS, fit_scanner(docs).redact("text").alias("clean"))
    n_chars = expr("if(clean != text, char_length(clean), n_chars)")
    return redacted.withColumns({"text": col("clean"), "n_chars": n_chars}).select(
        COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, emitting each row up to three times.

    Texts without words are dropped. Rows that tie in rank, such as duplicates, get the same number of copies.
    """
    allocated = allocate_copies(
        docs.select(COLUMNS), jobs.cycling_weights(docs), word_count("text")
    )
    return explode_copies(allocated).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences and return one row per chunk.

    Null or empty text yields only the end token. Chunks of equal length are packed in order of id and start offset.
    """
    return jobs.packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. A rerun with the same ``out_dir`` resumes after the last completed stage."""
    output, docs = Output(spark, out_dir), jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.stage(
            name, lambda stage=stage, docs=docs: stage(spark, docs, sf_dir)
        )
    return docs
