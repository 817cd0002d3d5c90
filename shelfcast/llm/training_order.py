"""Write token sequences to binary shards in training order.

A keyed permutation assigns each sequence a global slot, and shard files store consecutive slots at
a fixed stride. A trainer reads the shards sequentially and needs only the next slot to resume.
An output folder contains the shards, a Parquet `index` of the slots, and `manifest.json`, which is
written last and marks the output as complete.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from shelfcast.concurrency import partition_count
from shelfcast.llm.arrays import run_starts
from shelfcast.llm.feistel import FeistelPermutation
from shelfcast.llm.packing import SEQUENCE_TOKENS
from shelfcast.llm.tokens import EncodedDocuments, TokenFormat, map_token_ids
from shelfcast.sources import filesystem
from shelfcast.sources.scratch import materialize

SHARD_SEQUENCES = 4096

_MANIFEST = "manifest.json"
# Compress records before the shuffle: Spark's default codec has no entropy coder for token ids.
_CODEC = ("zstd", 3)


@dataclass(frozen=True)
class Manifest:
    """Shard layout for locating any slot. Records are padded to `stride` ids of `width` bytes."""

    n_sequences: int
    shard_sequences: int
    stride: int
    width: int
    pad_id: int
    key: str

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def record_bytes(self) -> int:
        return self.stride * self.width


def concatenate(
    docs: DataFrame, token_format: TokenFormat, stride: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize every row, concatenate the ids and split them into sequences of length `stride`.

    Each sequence has a contiguous `sequence_id`, the `doc_ids` it spans, and `token_ids`.
    There is no shuffle: each input partition is concatenated in row order, and only its last
    sequence can be short. Null text yields only the end id, and duplicate rows are preserved.
    """
    sequence_bytes = stride * token_format.width

    def split_into_sequences(encoded: EncodedDocuments) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        ordinal = 0
        doc_ids, buffer = [], bytearray()
        for doc_id, token_ids in encoded:
            doc_ids.append(doc_id)
            buffer += token_ids
            while len(buffer) >= sequence_bytes:
                yield partition_id, ordinal, doc_ids, bytes(buffer[:sequence_bytes])
                del buffer[:sequence_bytes]
                ordinal = ordinal + 1
                doc_ids = [doc_id] if buffer else []
        if buffer:
            yield partition_id, ordinal, doc_ids, bytes(buffer)

    schema = "part int, ordinal long, doc_ids array<long>, token_ids binary"
    sequences = materialize(
        map_token_ids(docs, token_format, split_into_sequences, schema),
        compression="zstd",
    )
    # One row per input partition, so this window and broadcast stay small.
    offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets = sequences.groupBy("part").count().select("part", offset.alias("first"))
    sequence_id = (F.col("first") + F.col("ordinal")).alias("sequence_id")
    return sequences.join(F.broadcast(offsets), "part").select(
        sequence_id, "doc_ids", "token_ids"
    )


def write_shards(
    sequences: DataFrame,
    folder: str,
    token_format: TokenFormat,
    key: str,
    stride: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
) -> DataFrame:
    """Write sequences from `concatenate` or `packing.assemble_sequences` to a new shared folder.

    The output is byte-identical for the same sequences and `key`. Short sequences are padded with
    the end id, and empty input produces a manifest with no shards. Returns the written index: each
    sequence's `slot`, `shard`, `byte_offset`, `sequence_id`, `doc_ids`, `n_tokens`, and the `crc32`
    of its padded record. The input is counted before it is written, so pass a materialized table.
    """
    spark = sequences.sparkSession
    if filesystem.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    width = token_format.width
    pad_id = token_format.end_id
    manifest = Manifest(
        _validate_and_count_sequences(sequences),
        shard_sequences,
        stride,
        width,
        pad_id,
        key,
    )

    # Slots are uniformly distributed by construction, so range partitioning needs no sampling.
    n_partitions = max(1, min(manifest.n_shards, partition_count(spark)))
    partition_id = F.expr(
        f"shard * {n_partitions} div {max(1, manifest.n_shards)}"
    ).cast("int")
    records = _build_records(sequences, manifest)
    sorted_df = records.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions("slot")

    hadoop_fs, hadoop_path = filesystem.get_filesystem_and_path(spark, folder)
    folder_uri = hadoop_fs.makeQualified(hadoop_path).toString()
    schema = records.drop("record").schema
    index = sorted_df.mapInArrow(
        partial(_write_range, folder_uri, manifest.record_bytes), schema
    )
    index.write.parquet(f"{folder}/index")
    fs, root = _resolve_filesystem(folder_uri)
    with fs.open_output_stream(f"{root}/{_MANIFEST}") as file:
        file.write(json.dumps(asdict(manifest), indent=2).encode())
    return spark.read.schema(schema).parquet(f"{folder}/index")


def read_manifest(folder: str) -> Manifest:
    fs, root = _resolve_filesystem(folder)
    with fs.open_input_stream(f"{root}/{_MANIFEST}") as file:
        return Manifest(**json.loads(file.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield padded sequences in training order from `first_slot`. Does not require Spark."""
    manifest = read_manifest(folder)
    fs, root = _resolve_filesystem(folder)
    first_shard, n_skipped = divmod(
        min(first_slot, manifest.n_sequences), manifest.shard_sequences
    )
    for shard in range(first_shard, manifest.n_shards):
        with fs.open_input_file(f"{root}/{shard_name(shard)}") as file:
            file.seek(n_skipped * manifest.record_bytes if shard == first_shard else 0)
            while record := file.read(manifest.record_bytes):
                yield np.frombuffer(record, f"<u{manifest.width}")


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _validate_and_count_sequences(sequences: DataFrame) -> int:
    sequence_id = F.when(F.col("sequence_id") >= 0, F.col("sequence_id"))
    n_rows, n_distinct_ids, max_id = sequences.agg(
        F.count("*"), F.count_distinct(sequence_id), F.max(sequence_id)
    ).first()
    if n_rows and (n_distinct_ids, max_id) != (n_rows, n_rows - 1):
        raise ValueError("Sequence ids must be distinct and gapless from 0.")
    return n_rows


def _build_records(sequences: DataFrame, manifest: Manifest) -> DataFrame:
    permutation = FeistelPermutation(manifest.n_sequences, manifest.key)

    @F.arrow_udf(LongType())
    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(sequence_ids.to_numpy()))

    @F.arrow_udf(BinaryType())
    def compress_records(records: pa.Array) -> pa.Array:
        codec = pa.Codec(*_CODEC)
        return pa.array(
            [codec.compress(r.as_buffer(), asbytes=True) for r in records], pa.binary()
        )

    padding = F.lit(manifest.pad_id.to_bytes(manifest.width, "little"))
    record = F.when(
        F.length("token_ids") <= manifest.record_bytes,
        F.rpad("token_ids", manifest.record_bytes, padding),
    ).otherwise(
        F.raise_error(f"A sequence is null or has more than {manifest.stride} ids.")
    )
    with_slots = sequences.select(
        assign_slots("sequence_id").alias("slot"),
        "sequence_id",
        "doc_ids",
        F.expr(f"length(token_ids) div {manifest.width}").alias("n_tokens"),
        F.crc32(record).alias("crc32"),
        compress_records(record).alias("record"),
    )
    return with_slots.select(
        "slot",
        F.expr(f"slot div {manifest.shard_sequences}").alias("shard"),
        (F.col("slot") % manifest.shard_sequences * manifest.record_bytes).alias(
            "byte_offset"
        ),
        *with_slots.columns[1:],
    )


def _write_range(
    folder: str, record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each shard to a temporary file unique to this task attempt and rename it when complete.

    Retried and speculative tasks write identical bytes, so the order of renames doesn't matter.
    """
    (fs, root), codec = _resolve_filesystem(folder), pa.Codec(*_CODEC)
    for shard, shard_batches in groupby(
        _split_batches_by_shard(batches), lambda batch: batch["shard"][0].as_py()
    ):
        temp_path = f"{root}/_{shard_name(shard)}.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
            for batch in shard_batches:
                for record in batch["record"]:
                    file.write(codec.decompress(record.as_buffer(), record_bytes))
                yield batch.drop_columns("record")
        fs.move(temp_path, f"{root}/{shard_name(shard)}")


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = run_starts(batch["shard"].to_numpy()).tolist()
        yield from (
            batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)])
        )


def _resolve_filesystem(folder: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path for a local path or a Hadoop-style URI."""
    scheme, separator, rest = folder.partition(":/")
    if not separator:
        return arrow_fs.LocalFileSystem(), folder
    scheme = {"s3a": "s3"}.get(scheme, scheme)
    return arrow_fs.FileSystem.from_uri(f"{scheme}:/{quote(rest, safe='/:@')}")
