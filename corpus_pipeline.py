"""Pipeline from raw documents to training tokens: filter, clean, deduplicate, mix and encode.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes
the full output of the previous stage. Stages select the five `DOCUMENT_COLUMNS` and drop any
others. Empty input produces empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm import quality
from depotflow.llm.boilerplate import drop_boilerplate
from depotflow.llm.bpe import encode_texts
from depotflow.llm.mixing import mix_sources
from depotflow.llm.queries import (
    build_cyclic_weights,
    read_table,
    load_standard_tokenizer,
)
from depotflow.llm.simhash import drop_near_duplicates
from depotflow.llm.words import WORD_PATTERN
from depotflow.session import new_scratch_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules, with thresholds calibrated per language on `labels`.

    Null and empty texts are dropped. Nulls in other columns and duplicate rows pass through.
    """
    metrics_df = quality.measure(docs.select(*DOCUMENT_COLUMNS))
    levels = quality.calibrate_levels(metrics_df, read_table(spark, sf_dir, "labels"))
    return (
        quality.apply_quality_rules(metrics_df, levels)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur frequently within a source and recompute n_chars.

    Duplicate texts count as one page, so a heavily duplicated text reaches the deduplication stage,
    which keeps one copy. Documents whose words are all boilerplate are dropped. Null and empty
    texts and duplicate rows pass through, and a null source is treated as its own group.
    """
    return (
        drop_boilerplate(
            docs.select(*DOCUMENT_COLUMNS), site="source", count_copies=False
        )
        .filter((F.col("n_dropped_lines") == 0) | F.col("text").rlike(WORD_PATTERN))
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the smallest doc_id (nulls last) in each group.

    Duplicate rows are reduced to one, and all texts without words form a single group.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to cyclic source weights of 1, 2, 3. A document can appear up to three times.

    A null source is treated as its own group, a null text has no words, and duplicate rows are
    sampled separately.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), build_cyclic_weights(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as packed token ids. Null and empty texts produce no tokens."""
    encoded_df = encode_texts(
        docs.select(*DOCUMENT_COLUMNS), load_standard_tokenizer(spark)
    )
    return encoded_df.select("doc_id", "lang", "source", "n_tokens", "tokens")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
