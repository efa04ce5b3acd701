"""BPE encoding and decoding of a DataFrame's text.

Each row's token IDs are stored as one binary value of little-endian unsigned 32-bit integers, the format
that training jobs read. The tokenizer can be loaded from any path that Spark can read.
"""

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bindery.llm.batches import Columns, with_computed_columns
from bindery.llm.tokenizer import ID_TYPE, Decoder, Tokenizer, tokenizer_for
from bindery.sources.filesystem import read_small_file

# Larger batches contain more duplicate words, so fewer words need BPE merging overall.
ENCODING_BATCH_BYTES = 8 * 2**20
_DECODE_CHUNK_SIZE = 2**16


def encode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode each row independently, adding ``ids`` and ``n_tokens``. Null or empty text has no tokens."""
    get_tokenizer = distribute_tokenizer(df.sparkSession, tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = get_tokenizer().encode(batch["text"])
        return ids, _count_tokens(ids)

    return with_computed_columns(
        df, encode_batch, "ids binary, n_tokens long", ENCODING_BATCH_BYTES
    )


def decode(df: DataFrame, tokenizer_path: str, readable: bool = False) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column. Null ``ids`` yield an empty string.

    The default output matches the ``tokenizers`` library: the text, or space-separated tokens if the
    vocabulary has end-of-word suffixes. ``readable`` turns those into normalized text, with a space after
    each word.
    """
    get_tokenizer = distribute_tokenizer(df.sparkSession, tokenizer_path)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return [_decode_all(_get_decoder(get_tokenizer(), readable), batch["text"])]

    return with_computed_columns(df, decode_batch, "decoded string", text=col("ids"))


def round_trip(df: DataFrame, tokenizer_path: str, readable: bool = False) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single Python UDF."""
    get_tokenizer = distribute_tokenizer(df.sparkSession, tokenizer_path)

    def round_trip_batch(batch: pa.RecordBatch) -> Columns:
        ids = get_tokenizer().encode(batch["text"])
        return (
            ids,
            _count_tokens(ids),
            _decode_all(_get_decoder(get_tokenizer(), readable), ids),
        )

    return with_computed_columns(
        df, round_trip_batch, "ids binary, n_tokens long, decoded string"
    )


def distribute_tokenizer(spark: SparkSession, path: str) -> Callable[[], Tokenizer]:
    """Broadcast a tokenizer file to the executors and return a function that loads it within a task."""
    definition = spark.sparkContext.broadcast(read_small_file(spark, path))
    # Fail fast on the driver if the file is unsupported, rather than in every task.
    tokenizer_for(definition.value)
    return lambda: tokenizer_for(definition.value)


@lru_cache(maxsize=2)
def _get_decoder(tokenizer: Tokenizer, readable: bool) -> Decoder:
    return tokenizer.decoder(readable)


def _count_tokens(ids: pa.Array) -> pa.Array:
    return pc.divide(pc.binary_length(ids), ID_TYPE.itemsize)


def _decode_all(decoder: Decoder, packed_ids: pa.Array) -> list[str]:
    texts = []
    for packed in packed_ids.fill_null(b"").to_pylist():
        ids = np.frombuffer(packed, ID_TYPE)
        parts = [
            decoder.feed(ids[i : i + _DECODE_CHUNK_SIZE])
            for i in range(0, len(ids), _DECODE_CHUNK_SIZE)
        ]
        texts.append("".join([*parts, decoder.finish()]))
    return texts
