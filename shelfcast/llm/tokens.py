"""Tokenize documents into token ids packed as little-endian unsigned integers."""

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from shelfcast.llm.arrays import bounded_slices, release_memory
from shelfcast.llm.encoders import Encoder, make_encoder

EncodedDocuments = Iterator[tuple[int | None, bytes]]

_ROWS_PER_BATCH = 512
_TEXT_BYTES_PER_STEP = 6 << 20


@dataclass(frozen=True)
class TokenFormat:
    """A `tokenizers` JSON file, the end-of-document token id, and the bytes per id (2 or 4).

    The file only needs to exist on the driver.
    """

    tokenizer_path: str
    end_id: int
    width: int = 4

    @property
    def dtype(self) -> str:
        return f"<u{self.width}"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def map_token_ids(
    docs: DataFrame,
    token_format: TokenFormat,
    make_rows: Callable[[EncodedDocuments], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Build output rows by applying `make_rows` to each partition's (`doc_id`, token ids) pairs.

    The end-of-document token is the only special token added. Null or empty text yields only it.
    """
    tokenizer = Tokenizer.from_file(token_format.tokenizer_path)
    if max(tokenizer.get_vocab_size() - 1, token_format.end_id) >> (
        8 * token_format.width
    ):
        raise ValueError(
            f"The tokenizer's ids don't fit into {token_format.width} bytes."
        )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"json": tokenizer.to_str()}
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers keep broadcast values across tasks, so the encoder and its word cache are reused.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = make_encoder(
                Tokenizer.from_str(state["json"]), token_format.dtype
            )
        encoded = _encode_documents(batches, state["encoder"], token_format)
        for rows in batched(make_rows(encoded), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)
        release_memory()

    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(
        encode_partition, schema
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, token_format: TokenFormat
) -> EncodedDocuments:
    end_token = token_format.end_id.to_bytes(token_format.width, "little")
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for row_slice in bounded_slices(sizes, _TEXT_BYTES_PER_STEP):
            doc_ids, texts = batch[row_slice].columns
            for doc_id, token_ids in zip(doc_ids.to_pylist(), encoder(texts)):
                yield doc_id, token_ids.as_py() + end_token
