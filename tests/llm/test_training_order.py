import dataclasses
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import packing, training_order
from shelfcast.llm.feistel import FeistelPermutation
from shelfcast.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text, table

STRIDE, PER_SHARD = 256, 100
ROWS = [
    *((n, generate_text(random.Random(n), 5 * n)) for n in range(40)),
    *EDGE_CASE_DOCUMENTS,
]
SEQUENCES_SCHEMA = "sequence_id long, doc_ids array<long>, token_ids binary"


def write(sequences_df, output_dir, token_format, key="key"):
    write_args = token_format, key, STRIDE, PER_SHARD
    return sorted(
        training_order.write_shards(
            sequences_df, str(output_dir), *write_args
        ).collect()
    )


def read_shard_bytes(output_dir):
    return [path.read_bytes() for path in sorted(output_dir.glob("*.bin"))]


def tokenize_rows(rows, token_format):
    tokenizer = Tokenizer.from_file(token_format.tokenizer_path)
    return [
        (*tokenizer.encode(text or "", add_special_tokens=False).ids,)
        for _, text in rows
    ]


@given(st.integers(0, 3000), st.text())
def test_permutation_is_bijective_and_inverse_round_trips(size, key):
    permutation = FeistelPermutation(size, key)
    values = np.arange(size)
    slots = permutation.forward(values)
    assert np.array_equal(np.sort(slots), values)
    assert np.array_equal(permutation.inverse(slots), values)


def test_permutation_distributes_consecutive_ids_uniformly_over_large_range():
    size = 3 * 10**12
    slots = FeistelPermutation(size, "key").forward(np.arange(50_000))
    assert np.bincount(slots * 10 // size) == pytest.approx([5000] * 10, rel=0.06)
    assert abs(np.corrcoef(slots[:-1], slots[1:])[0, 1]) < 0.02


def test_shards_round_trip_tokens_and_reads_resume_from_any_slot(
    spark, token_format, tmp_path
):
    uint16_format = dataclasses.replace(token_format, end_id=60_000, width=2)
    output_dir = tmp_path / "with space"
    sequences_df = training_order.concatenate(
        documents(spark, ROWS), uint16_format, STRIDE
    )

    index = write(sequences_df, output_dir, uint16_format)

    records = list(training_order.read_sequences(str(output_dir)))
    assert [row.slot for row in index] == list(range(len(records)))
    assert [row.crc32 for row in index] == [zlib.crc32(record) for record in records]
    shards = read_shard_bytes(output_dir)
    assert len(shards) > 8 and {len(shard) for shard in shards[:-1]} == {
        PER_SHARD * STRIDE * 2
    }
    for row, record in zip(index, records):
        assert shards[row.shard].startswith(record.tobytes(), row.byte_offset)
    for slot in (1, PER_SHARD, PER_SHARD + 7, len(records), len(records) + 500):
        resumed_records = training_order.read_sequences(str(output_dir), slot)
        assert list(map(bytes, resumed_records)) == list(map(bytes, records[slot:]))

    sorted_by_id = sorted(index, key=lambda row: row.sequence_id)
    token_stream = np.concatenate(
        [records[row.slot][: row.n_tokens] for row in sorted_by_id]
    )
    tokenized_docs = np.split(
        token_stream, np.flatnonzero(token_stream == uint16_format.end_id) + 1
    )[:-1]
    assert Counter(tuple(ids[:-1].tolist()) for ids in tokenized_docs) == Counter(
        tokenize_rows(ROWS, uint16_format)
    )
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in ROWS
    }


def test_packed_sequence_order_depends_only_on_permutation_key(
    spark, token_format, tmp_path
):
    pieces_df = packing.tokenize_into_pieces(
        documents(spark, ROWS[:40]), token_format, STRIDE
    )
    sequences_df = materialize(
        packing.assemble_sequences(packing.pack_pieces(pieces_df, STRIDE))
    )

    index = write(sequences_df, tmp_path / "first", token_format)
    write(sequences_df.repartition(5), tmp_path / "again", token_format)
    reordered_index = write(sequences_df, tmp_path / "other", token_format, key="other")

    assert read_shard_bytes(tmp_path / "first") == read_shard_bytes(tmp_path / "again")
    assert [row.crc32 for row in index] != [row.crc32 for row in reordered_index]
    assert sorted(row.crc32 for row in index) == sorted(
        row.crc32 for row in reordered_index
    )
    n_tokens = sum(len(ids) + 1 for ids in tokenize_rows(ROWS[:40], token_format))
    assert sum(row.n_tokens for row in index) == n_tokens


def test_empty_input_writes_empty_output_and_rejects_overwrite(
    spark, token_format, tmp_path
):
    assert write(table(spark, [], SEQUENCES_SCHEMA), tmp_path, token_format) == []
    assert list(training_order.read_sequences(str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write(table(spark, [], SEQUENCES_SCHEMA), tmp_path, token_format)


@pytest.mark.parametrize("ids", [[0, 2], [1, 1], [None, 1], [-1, 1]])
def test_rejects_non_contiguous_sequence_ids(spark, token_format, tmp_path, ids):
    with pytest.raises(ValueError, match="gapless"):
        write(
            table(spark, [(n, [], b"") for n in ids], SEQUENCES_SCHEMA),
            tmp_path,
            token_format,
        )


def test_failed_task_leaves_no_partial_shard_and_retry_succeeds(tmp_path):
    records = [bytes([n]) * 8 for n in range(4)]
    compressed_records = [
        pa.compress(record, "zstd", asbytes=True) for record in records
    ]
    batches = pa.table(
        {"shard": [0, 0, 1, 1], "record": compressed_records}
    ).to_batches(3)

    def fail_after_first_batch():
        yield batches[0]
        raise ConnectionError

    with pytest.raises(ConnectionError):
        list(training_order._write_range(str(tmp_path), 8, fail_after_first_batch()))
    assert read_shard_bytes(tmp_path) == [b"".join(records[:2])]
    list(training_order._write_range(str(tmp_path), 8, iter(batches)))
    assert read_shard_bytes(tmp_path) == [b"".join(records[:2]), b"".join(records[2:])]
