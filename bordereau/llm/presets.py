"""Production presets for the corpus operators. Each takes a Spark session and a corpus directory.

The directory contains `documents`, `labels`, `benchmark` and `pages`, each as `<name>.parquet`. Where an operator
returns full texts or token ids, its preset returns their digests, which are easy to compare between runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, expr, lower, lpad, regexp_replace, sha2, trim

from bordereau.llm import (
    bpe,
    compression_classifier,
    decontamination,
    html_extraction,
    licenses,
    line_dedup,
    quality_rules,
    simhash,
    substring_dedup,
    token_alignment,
    token_counts,
    token_shards,
)
from bordereau.llm.crf import Crf
from bordereau.llm.documents import labelled_sample
from bordereau.llm.pretokens import TokenizerFile
from bordereau.llm.starter_pages import generate_starter_pages
from bordereau.llm.tokenizer_files import read_definition
from bordereau.sources.files import escape_glob
from bordereau.sources.scratch import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_ID = 1

_HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(escape_glob(f"{corpus_dir.rstrip('/')}/{name}.parquet"))


def line_model(spark: SparkSession, corpus_dir: str) -> Crf:
    """Train the line classification model on the corpus's labelled documents."""
    docs = read_table(spark, corpus_dir, "documents")
    labels = read_table(spark, corpus_dir, "labels")
    return quality_rules.train_line_model(
        quality_rules.build_labelled_texts(
            labelled_sample(docs, labels, per_class=1000)
        )
    )


def packed_token_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the documents as token shards, then read back each document's offset, token count and checksum."""
    path = new_scratch_path(spark, "token-shards")
    token_shards.write_token_shards(
        read_table(spark, corpus_dir, "documents"),
        path,
        read_definition(TOKENIZER),
        END_ID,
    )
    shards = token_shards.read_token_shards(spark, path, as_bytes=True)
    return shards.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def compression_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality. A 20% split of the ids is excluded from training and flagged as `held_out`."""
    docs = read_table(spark, corpus_dir, "documents")
    labels = read_table(spark, corpus_dir, "labels")
    model = compression_classifier.train_classifier(
        labelled_sample(docs, labels.where(f"NOT {_HOLDOUT_PREDICATE}"))
    )
    scored = compression_classifier.classify(docs, model, threshold=0.3)
    return scored.selectExpr(
        "doc_id", f"{_HOLDOUT_PREDICATE} AS held_out", "score", "predicted"
    )


def benchmark_matches(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing an edit distance of up to 10% of the item's length."""
    docs = read_table(spark, corpus_dir, "documents")
    benchmark = read_table(spark, corpus_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark)


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on the starter pages and a sample of the corpus's pages."""
    pages = read_table(spark, corpus_dir, "pages")
    model = html_extraction.train_page_model(
        generate_starter_pages(), html_extraction.sample_pages(pages)
    )
    return html_extraction.extract_main_text(pages, model)


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics, its content share, and whether it passes the quality filter."""
    return quality_rules.check_quality(
        read_table(spark, corpus_dir, "documents"), line_model(spark, corpus_dir)
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex SimHash over 3-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups = simhash.near_duplicates(
        read_table(spark, corpus_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove duplicate runs of two or more lines from each document, then duplicate single lines."""
    docs = read_table(spark, corpus_dir, "documents")
    return line_dedup.dedup_lines(docs, min_lines=2, min_words=None, single_lines=True)


def round_trip_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and its decoded text."""
    encoded = bpe.encode(
        read_table(spark, corpus_dir, "documents"),
        read_definition(TOKENIZER),
        round_trip=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def deduplicated_word_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, and return word counts and a digest of the remaining words."""
    deduplicated = substring_dedup.dedup_substrings(
        read_table(spark, corpus_dir, "documents"), window_words=13
    )
    words = trim(regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(words, 256).alias("kept_sha256")
    )


def license_matches(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect the licences that each document declares or quotes."""
    return licenses.scan_licenses(read_table(spark, corpus_dir, "documents"))


def document_lengths(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's bytes and byte-level tokens, and flag those that exceed a 1,024-token context window."""
    docs = read_table(spark, corpus_dir, "documents")
    return token_counts.count_tokens(
        docs, TokenizerFile.read(BYTE_TOKENIZER), limit=1024
    )


def token_alignment_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and return counts and a digest of the groups."""
    a, b = map(TokenizerFile.read, (BYTE_TOKENIZER, PIECE_TOKENIZER))
    aligned = token_alignment.align_tokens(
        read_table(spark, corpus_dir, "documents"), a, b, as_text=True
    ).documents
    return aligned.withColumn(
        "groups_sha256", expr("if(n_groups = 0, '', sha2(groups, 256))")
    ).drop("groups")
