"""Per-stage and end-to-end tests of the corpus pipeline on synthetic data."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from bordereau.llm import presets
from bordereau.llm.tokenizer_files import load_tokenizer
from bordereau.sources.scratch import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    row_multiset,
    documents,
    generate_prose,
    with_edge_case_rows,
    split_words,
)
from tests.support.compare import create_df


def write_corpus(spark, folder, rows, labels=(), benchmark_items=()):
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{folder}/documents.parquet")
    create_df(spark, "doc_id long, quality int", list(labels)).write.parquet(
        f"{folder}/labels.parquet"
    )
    create_df(spark, "item_id long, text string", list(benchmark_items)).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return docs


def test_each_stage_removes_expected_content(spark, definition, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_prose(rng, 60) for _ in range(20)]
    benchmark_item = generate_prose(rng, 12)
    long_line = generate_prose(rng, 90, per_line=90)
    unique_line = generate_prose(rng, 12)
    low_quality_texts = {
        doc_id: generate_prose(rng, 60).replace(" ", " | ") for doc_id in range(20, 30)
    }
    injected_texts = {
        30: f"{unique_line}\n{clean_texts[2]}",
        31: long_line,
        32: long_line.replace(" k", "  K"),
        33: f"{unique_line} {benchmark_item}",
    }
    rows = with_edge_case_rows(
        [*enumerate(clean_texts), *low_quality_texts.items(), *injected_texts.items()],
        long_words=15_000,
    )
    docs = write_corpus(
        spark,
        tmp_path,
        rows,
        [(doc_id, int(doc_id < 20)) for doc_id in range(10, 25)],
        [(1, benchmark_item)],
    )

    results, input_dtypes = [], docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        assert docs.dtypes == input_dtypes and set(
            row_multiset(docs, *CONFLICTING_COLUMNS)
        ) == {tuple(CONFLICTING_COLUMNS)}
        assert docs.where("n_chars != length(text)").isEmpty()
        results.append(dict(docs.select("doc_id", "text").collect()))
    filtered, line_deduped, near_deduped, decontaminated = results
    assert {doc_id for doc_id in range(40) if doc_id in filtered} == {
        *range(20),
        *injected_texts,
    } and 9000 not in filtered
    assert line_deduped.keys() == filtered.keys() and (
        line_deduped[2],
        line_deduped[30],
    ) == (clean_texts[2], unique_line)
    assert line_deduped.keys() - near_deduped.keys() == {
        32,
        2**63 - 1,
    } and near_deduped.keys() - decontaminated.keys() == {33}
    assert min(len(split_words(text)) for text in decontaminated.values()) >= 10

    tokenizer = load_tokenizer(definition)
    expected = [
        (row.doc_id, tokenizer.encode(row.text, add_special_tokens=False).ids)
        for row in docs.collect()
    ]
    encoded = [
        (row.doc_id, row.ids)
        for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ]
    assert sorted(encoded, key=repr) == sorted(expected, key=repr)


def test_stage_and_preset_remove_short_repeated_headers_and_footers(spark, tmp_path):
    # These pages are synthetic test data.
    texts = [
        "Home\n\nNews\none\nBye",
        "Home\n\nNews\ntwo",
        "three\nBye",
        "four\nfive\nfour",
        "Bye",
    ]
    docs = write_corpus(spark, tmp_path, list(enumerate(texts)))
    expected = list(enumerate([texts[0], "two", "three", "four\nfive", ""]))
    stage_df = corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path))
    for result_df in (stage_df, presets.deduplicated_lines(spark, str(tmp_path))):
        assert sorted(row_multiset(result_df, "doc_id", "text").elements()) == expected


def test_line_dedup_does_not_hide_contamination_or_near_duplicates(spark, tmp_path):
    # This question is synthetic test data.
    rng = random.Random(2)
    options = "C. All of the above\nD. None of the above"
    benchmark_item = f"Which gas do plants take in?\nA. Carbon dioxide\nB. Neon\n{options}\nAnswer: A"
    article = generate_prose(rng, 4000)
    near_duplicate = article.replace(".\n", " indeed.\n", 2)
    rows = [
        (1, f"{generate_prose(rng, 60)}\n{options}"),
        (2, f"{generate_prose(rng, 90)}\n{benchmark_item}"),
        (3, article),
        (4, near_duplicate),
    ]
    rows += [
        (5, article),
        (6, f"{rows[0][1]}\nMy own words."),
        (7, f"{generate_prose(rng, 60)}\n{options}"),
    ]
    write_corpus(
        spark,
        tmp_path,
        rows,
        [(doc_id, 1) for doc_id, _ in rows],
        [(1, benchmark_item)],
    )
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ) == [1, 3, 7]


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows_not_in_source_corpus(
    spark, tmp_path, name, stage
):
    rng = random.Random(3)
    benchmark_item = generate_prose(rng, 12)
    duplicate_text = generate_prose(rng, 40)
    write_corpus(
        spark,
        tmp_path,
        [(0, duplicate_text), (1, duplicate_text), (2, benchmark_item)],
        [(0, 1), (2, 1)],
        [(1, benchmark_item)],
    )
    rows = with_edge_case_rows(
        [*enumerate(generate_prose(rng, 60) for _ in range(3)), (3, benchmark_item)],
        long_words=15_000,
    )
    docs = documents(spark, rows).withColumn("n_chars", lit("many"))
    result_df = stage(spark, docs, str(tmp_path))
    result_rows = result_df.collect()
    if name != "bpe_encoding":
        assert result_df.dtypes == docs.dtypes and {
            (row.n_chars, row.key) for row in result_rows
        } == {("many", "key")}
    expected_dropped_ids = {
        "quality_rules": [
            doc_id for doc_id, text in rows if len(split_words(text)) < 12
        ],
        "line_dedup": [],
        "simhash_near_dedup": [1, 9001, 9002, 2**63 - 1, None, None],
        "benchmark_decontamination": [3],
        "bpe_encoding": [],
    }
    assert Counter(
        [row.doc_id for row in result_rows] + expected_dropped_ids[name]
    ) == Counter(doc_id for doc_id, _ in rows)


def test_cli_handles_empty_tables(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "ids")])
    assert (
        spark.read.parquet(str(tmp_path / "ids"))
        .select("doc_id", "n_tokens", "ids")
        .collect()
        == []
    )
