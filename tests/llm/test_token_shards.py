"""Test Simple-8b with round trips and hand-computed cases, and token shards against the tokenizer library."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from bordereau.llm import presets, token_shards
from bordereau.llm.simple8b import BLOCK_VALUES, COUNTS, WIDTHS, PackedBlocks
from bordereau.llm.token_shards import (
    MAGIC,
    parse_frame,
    read_token_shards,
    write_token_shards,
)
from bordereau.llm.tokenizer_files import (
    LibraryEncoder,
    load_tokenizer,
    read_definition,
)
from bordereau.sources.files import IncompleteOutputError
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_edge_case_rows,
)
from tests.support.compare import collect_sorted_rows
from tests.support.extracts import supplied

RUNS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8)


@settings(deadline=None, max_examples=60)
@given(RUNS, st.integers(0, 3000), st.integers(0, 3000))
def test_round_trips_arbitrary_integers_and_slices(runs, start, length):
    rng = random.Random(start)
    values = np.array(
        [rng.getrandbits(bits) for bits, count in runs for _ in range(count)], np.uint64
    ).view(np.int64)
    packed = PackedBlocks.encode(values)
    assert packed.decode().tolist() == values.tolist()
    assert (
        packed.decode(start, start + length).tolist()
        == values[start : start + length].tolist()
    )
    assert len(packed.block_offsets) == -(-len(values) // BLOCK_VALUES) + 1


@pytest.mark.parametrize("selector", range(15))
def test_each_selector_packs_max_values_into_one_word(selector):
    (word,) = PackedBlocks.encode(
        [2 ** int(WIDTHS[selector]) - 1] * COUNTS[selector]
    ).words.tolist()
    assert word >> 60 == selector


def test_escapes_negative_and_oversized_values():
    packed = PackedBlocks.encode([1, -100, 30_000, 2**40])
    assert packed.words.tolist() == [12 << 60 | 30_000 << 30 | 1]
    assert (packed.escape_places.tolist(), packed.escape_values.tolist()) == (
        [1, 3],
        [-100, 2**40],
    )


@pytest.mark.parametrize("name", [presets.TOKENIZER, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    definition = read_definition(name)
    encoder = LibraryEncoder(definition)
    texts = [*EDGE_CASE_TEXTS[1:], generate_prose(random.Random(1), 2000), "x" * 5000]
    expected = [
        encoding.ids
        for encoding in load_tokenizer(definition).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert (
        encoder.encode(pa.array(texts)).to_pylist()
        == expected
        == encoder.encode(pa.array(texts)).to_pylist()
    )


def test_shards_contain_all_rows_in_doc_id_order(spark, definition, tmp_path):
    rng = random.Random(2)
    tokenizer = load_tokenizer(definition)
    output_dir = tmp_path / "my shards [é]"
    rows = with_edge_case_rows(
        [(doc_id, generate_prose(rng, 50)) for doc_id in rng.sample(range(500), 60)]
    )
    manifest = (
        write_token_shards(
            documents(spark, rows), str(output_dir), definition, end_id=1
        )
        .orderBy("start")
        .collect()
    )
    # Simulate a partial shard left behind by a lost executor.
    (output_dir / "shard-00000000-lost.s8b").write_bytes(MAGIC + b"half a frame")

    stored = read_token_shards(spark, str(output_dir)).orderBy("start").collect()
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    assert sorted(((row.doc_id, row.ids) for row in stored), key=repr) == sorted(
        expected, key=repr
    )
    assert [row.doc_id for row in stored] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in stored] == [
        0,
        *accumulate(len(row.ids) for row in stored[:-1]),
    ]
    assert [frame.file for frame in manifest] == sorted(
        frame.file for frame in manifest
    )

    frame_bytes = (output_dir / manifest[0].file).read_bytes()[: manifest[0].length]
    _, offsets, packed = parse_frame(frame_bytes)
    assert packed.decode(offsets[1], offsets[2]).tolist() == stored[1].ids
    with pytest.raises(ValueError, match="whole frame"):
        parse_frame(frame_bytes[:-8])
    with pytest.raises(FileExistsError):
        write_token_shards(
            documents(spark, rows), str(output_dir), definition, end_id=1
        )


def test_rejects_incomplete_output_and_round_trips_empty_input(
    spark, definition, tmp_path
):
    with pytest.raises(IncompleteOutputError):
        read_token_shards(spark, str(tmp_path))
    assert write_token_shards(
        documents(spark, []), str(tmp_path), definition, end_id=1
    ).isEmpty()
    assert read_token_shards(spark, str(tmp_path)).isEmpty()


def test_preset_returns_offsets_and_checksums(spark, definition):
    tokenizer = load_tokenizer(definition)
    expected = []
    offset = 0
    for doc_id, text in collect_sorted_rows(
        presets.read_table(spark, supplied("sf0.001"), "documents"), "doc_id", "text"
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert (
        collect_sorted_rows(presets.packed_token_digests(spark, supplied("sf0.001")))
        == expected
    )


def test_task_retry_after_shard_write_does_not_duplicate_rows(
    spark, definition, tmp_path, monkeypatch
):
    original_write_shard = token_shards._write_shard

    def fail_once(*args):
        yield from original_write_shard(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a loss that is made up for the test")

    monkeypatch.setattr(token_shards, "_write_shard", fail_once)
    write_token_shards(
        documents(spark, [(2, "hello"), (1, "")]), str(tmp_path), definition, end_id=1
    )
    assert len(list(tmp_path.glob("*.s8b"))) == 2
    assert collect_sorted_rows(read_token_shards(spark, str(tmp_path))) == [
        (1, 0, 1, [1]),
        (2, 1, 2, [3306, 1]),
    ]
