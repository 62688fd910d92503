"""From raw documents to token ids: quality rules, line dedup, near dedup, decontamination and encoding.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory containing the labels and
the benchmark. All stages but the last preserve their input columns, including extra columns of any name.
Every stage processes full texts without truncation and returns empty output for empty input.

Removing lines can hide near-duplicates and quoted benchmark items. The two stages after line dedup therefore check
both each row's current text and its original text from the corpus's documents table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from bordereau.llm import (
    bpe,
    decontamination,
    line_dedup,
    presets,
    quality_rules,
    simhash,
)
from bordereau.llm.tokenizer_files import read_definition
from bordereau.session import build_session
from bordereau.sources.scratch import materialize, temporary_tables


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or mostly boilerplate. Rows are evaluated independently."""
    return quality_rules.drop_low_quality(docs, presets.line_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate multi-line spans and then single lines, keeping the first occurrence.

    No rows are dropped, even if their text becomes empty. Rows with a null text or ID are unchanged, and duplicate
    rows get identical results. `n_chars` is recomputed if it is an INT or BIGINT, and left unchanged otherwise.
    """
    deduped_df = line_dedup.drop_repeated_lines(
        docs, min_lines=2, min_words=None, single_lines=True
    )
    if dict(docs.dtypes).get("n_chars") not in ("int", "bigint"):
        return deduped_df
    return deduped_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Null and blank texts form one cluster.

    Also drop rows that line dedup reduced to fewer than ten words, since the rest appears in earlier documents.
    """
    original_docs = presets.read_table(spark, sf_dir, "documents")
    min_words = quality_rules.MIN_WORDS
    return simhash.drop_near_duplicates(
        docs,
        shingle_words=3,
        max_distance=2,
        uncut=original_docs,
        min_words_left=min_words,
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item before or after line dedup. Null texts are kept."""
    benchmark, original_docs = (
        presets.read_table(spark, sf_dir, name) for name in ("benchmark", "documents")
    )
    return decontamination.drop_contaminated(docs, benchmark, uncut=original_docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `ids` for every row, regardless of ID. Null or empty text yields no tokens."""
    return bpe.encode(docs, read_definition(presets.TOKENIZER))


STAGES = [
    ("quality_rules", keep_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each as Parquet in the checkpoint directory."""
    docs = presets.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line and clean up its intermediate tables."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args(argv)
    with temporary_tables():
        run(
            SparkSession.getActiveSession() or build_session("corpus"), args.corpus
        ).write.parquet(args.output)


if __name__ == "__main__":
    main()
