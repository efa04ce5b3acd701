"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Only the lengths are shuffled. They are randomly partitioned into pools of bounded size, and each pool is
bin-packed by local search. A pool's last, partially filled sequence wastes less than one sequence of space.
"""

import zlib
from collections import defaultdict
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, collect_list, struct

from bindery.llm import arrays
from bindery.llm.batches import Columns, count_pools, map_batches, map_pools
from bindery.llm.bins import pack_sizes
from bindery.llm.bpe import ENCODING_BATCH_BYTES, distribute_tokenizer
from bindery.llm.tables import settle
from bindery.llm.tokenizer import ID_TYPE, Tokenizer

CAPACITY = 2048
POOL_PIECES = 2**14

_PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = 0,
    with_ids: bool = False,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Return one row per packed piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is encoded as its token ids followed by ``end_id``, so a null or empty text is one token.
    Documents longer than ``capacity`` are split into pieces of that length plus a remainder. ``start`` is a
    piece's position in its document and ``offset`` its position in its sequence. ``with_ids`` adds the
    piece's ``ids``, which are then shuffled too.

    Every row is packed, including duplicates and rows with a null id. The packing is deterministic.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, but got {capacity}")
    split = partial(
        _split_into_pieces,
        distribute_tokenizer(docs.sparkSession, tokenizer_path),
        capacity,
        end_id,
        with_ids,
    )
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    pieces = settle(map_batches(texts, split, _PIECES_SCHEMA, ENCODING_BATCH_BYTES))

    pack = partial(_pack_pool, capacity)
    schema = f"{_PIECES_SCHEMA}, sequence_id long, offset long"
    num_pools = count_pools(pieces, pool_pieces)
    packed = map_pools(
        pieces, num_pools, ["doc_id", "piece", "ids_crc32"], pack, schema
    )
    return packed if with_ids else packed.drop("ids")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Build ``sequence_id, doc_ids, lengths, ids`` from pieces packed using ``with_ids=True``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    sequences = pieces.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
        "aggregate(parts.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
    )


def _split_into_pieces(
    tokenizer: Callable[[], Tokenizer],
    capacity: int,
    end_id: int,
    with_ids: bool,
    batch: pa.RecordBatch,
) -> Columns:
    end_bytes = np.array(end_id, ID_TYPE).tobytes()
    data, byte_offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise(tokenizer().encode(batch["text"]), end_bytes, b"")
    )
    token_counts = np.diff(byte_offsets) // ID_TYPE.itemsize
    piece_counts = -(-token_counts // capacity)
    rows = np.repeat(np.arange(len(batch)), piece_counts)
    piece_indices = arrays.concat_ranges(0, piece_counts)
    starts = piece_indices * capacity
    lengths = np.minimum(token_counts[rows] - starts, capacity)
    ids = arrays.as_binary(data, arrays.lengths_to_offsets(lengths * ID_TYPE.itemsize))
    checksums = [zlib.crc32(piece.as_buffer()) for piece in ids]
    output_ids = ids if with_ids else pa.nulls(len(ids), pa.binary())
    return (
        batch["doc_id"].take(rows),
        piece_indices,
        starts,
        lengths,
        checksums,
        output_ids,
    )


def _pack_pool(capacity: int, pool: pa.Table) -> Columns:
    pool = pool.sort_by(
        [(name, "descending") for name in ("doc_id", "piece", "ids_crc32")]
    )
    lengths = pool["length"].to_pylist()
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)

    sequence_ids, offsets = np.zeros((2, len(pool)), np.int64)
    for sequence_id, sizes in enumerate(
        pack_sizes(lengths, capacity), pool["pool"][0].as_py() << 32
    ):
        offset = 0
        for size in sizes:
            row = rows_by_length[size].pop()
            sequence_ids[row], offsets[row] = sequence_id, offset
            offset += size
    return [*pool.drop_columns("pool").columns, sequence_ids, offsets]
