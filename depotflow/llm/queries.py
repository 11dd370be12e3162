"""Predefined corpus queries, each run over a full table in a dataset folder."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm import quality
from depotflow.llm.boilerplate import drop_boilerplate
from depotflow.llm.bpe import Tokenizer, decode_tokens, encode_texts
from depotflow.llm.mixing import plan_mix
from depotflow.llm.neighbours import find_nearest_neighbours
from depotflow.llm.passages import remove_repeated_passages
from depotflow.llm.simhash import find_near_duplicate_groups
from depotflow.llm.toxicity import fit_toxicity, score_toxicity
from depotflow.llm.url_filter import apply_url_rules
from depotflow.llm.warc import index_pages, read_archives, write_archives
from depotflow.llm.words import SPACE_PATTERN
from depotflow.operators.sequences import running_total
from depotflow.session import materialize, new_scratch_path

# Each rule is (verdict, host, path). Wildcard patterns apply only when no site rule matches.
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
JUNK_PATTERNS = (
    ("block", "adult-*", ""),
    ("block", "casino.*", ""),
    ("block", "casino-*", ""),
    ("block", "*-casino.*", ""),
    ("block", "*-pills.*", ""),
    ("block", "*.xxx", ""),
    ("block", "*", "*/wp-admin/"),
    ("block", "*", "*/wp-login.php"),
    ("block", "*", "*/checkout/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the `documents`, `pages`, `embeddings` or `labels` Parquet table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_standard_tokenizer(
    spark: SparkSession, folder: str | None = None
) -> Tokenizer:
    """Load the 50k byte-level BPE vocabulary from a local folder (default: TOKENIZER_DIR)."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return Tokenizer.load(spark, f"file:{path.absolute()}")


def build_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code-point order, nulls last."""
    sources = docs.select("source").distinct()
    numbered = running_total(
        sources, "number", F.lit(1), [], [F.asc_nulls_last("source")]
    )
    return numbered.select("source", ((F.col("number") - 1) % 3 + 1).alias("weight"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    archive_path = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_path)
    return index_pages(read_archives(spark, archive_path)).drop("url")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow/block verdict with the matching site `rule` or junk `pattern`."""
    rule_structs = [F.struct(*map(F.lit, rule)) for rule in SITE_RULES + JUNK_PATTERNS]
    rules = spark.tvf.inline(F.array(*rule_structs)).toDF("verdict", "host", "path")
    is_pattern = F.col("rule").contains("*")
    return apply_url_rules(
        read_table(spark, folder, "pages").select("page_id", "url"), rules
    ).select(
        "page_id",
        "host",
        "path",
        F.when(~is_pattern, F.col("rule")).alias("rule"),
        "verdict",
        F.when(is_pattern, F.col("rule")).alias("pattern"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = load_standard_tokenizer(spark)
    encoded = encode_texts(read_table(spark, folder, "documents"), tokenizer)
    return decode_tokens(encoded, tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 50-word passages and return word counts and a digest of the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace("text", f"{SPACE_PATTERN}{{2,}}|[{SPACE_PATTERN}&&[^ ]]", " ")
    )
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and verdict, with thresholds calibrated per language on labels."""
    metrics = quality.measure(read_table(spark, folder, "documents"))
    metrics = materialize(metrics.select("doc_id", "lang", *quality.METRIC_COLUMNS))
    levels = quality.calibrate_levels(metrics, read_table(spark, folder, "labels"))
    return quality.apply_quality_rules(metrics, levels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove each site's boilerplate lines from its documents, using `source` as the site key."""
    cleaned = drop_boilerplate(read_table(spark, folder, "documents"), site="source")
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped_lines", "text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest doc_id in its group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of a 20% holdout."""
    docs = read_table(spark, folder, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~is_held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "n_clauses",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count taken from each document for a corpus-sized mix with cyclic weights."""
    docs = read_table(spark, folder, "documents")
    return plan_mix(docs, build_cyclic_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
