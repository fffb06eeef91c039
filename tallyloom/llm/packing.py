"""Pack documents into training sequences with minimal padding and few splits.

Documents are tokenized within their input partitions, and split at that stage only if they exceed
the sequence length. The pieces are hash-partitioned into *pools* of a few thousand, so that no
source or long document causes skew and each sequence draws from the whole corpus. That is the only
shuffle. Within a pool, multiway differencing packs the pieces into sequences of nearly equal
length; see ``differencing``.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    concat,
    expr,
    lit,
    octet_length,
    pmod,
    rpad,
    when,
    xxhash64,
)

from tallyloom.llm.arrays import (
    to_string_array,
    lengths_to_offsets,
    get_parent_indices,
    ranges,
    get_string_buffers,
)
from tallyloom.llm.batches import broadcast_model, sanitized_text, split_batches
from tallyloom.llm.differencing import pack_bins
from tallyloom.llm.documents import select_document_texts
from tallyloom.llm.encoding import TOKEN_ID_DTYPE, Encoder

PIECE_SCHEMA = (
    "sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, "
    "ids binary"
)

_ENCODING_BATCH_BYTES = 4 << 20
# Overhead added to each document's byte size, to bound a pool's row count even for empty texts.
_DOCUMENT_WEIGHT = 100


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: ``end_id`` terminates each document, and ``max_tokens`` caps a sequence.

    Padding within a pool is at most the fraction ``max_padding`` of its capacity, plus less than
    one sequence. A lower fraction forces more documents to be split.
    """

    end_id: int
    max_tokens: int = 2048
    max_padding: float = 0.005
    pool_bytes: int = 8 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_tokens < 1 or not 0 <= self.max_padding < 1:
            raise ValueError(
                "max_tokens must be positive, and max_padding at least 0 and below 1"
            )


def pack_documents(
    docs: DataFrame, encoder: Encoder, packing: PackingConfig
) -> DataFrame:
    """Pack documents into sequences and return one ``PIECE_SCHEMA`` row per document piece.

    A piece holds ``length`` of its document's ``doc_tokens`` token ids, beginning at ``start``, as
    little-endian 32-bit integers. It is placed at ``offset`` in its sequence, which has no gaps.
    Every token is in exactly one piece. Sequence ids are unique, but not consecutive. The result is
    deterministic for a given seed, with ties broken by id, and is independent of partitioning.

    A null or empty text encodes to just the end id, and texts are never truncated. Rows with a null
    id are dropped, rows that share an id are treated as one document, and other columns are not
    read. Empty input returns no rows.
    """
    texts = select_document_texts(docs).select("doc_id", sanitized_text())
    total_weight = texts.agg(
        F.sum(octet_length("text").cast("long") + _DOCUMENT_WEIGHT)
    ).first()[0]
    num_pools = (total_weight or 0) // packing.pool_bytes + 1
    encode = partial(
        _encode_documents, broadcast_model(docs.sparkSession, encoder), packing
    )

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(packing, pool)

    return (
        texts.mapInArrow(encode, "doc_id long, start long, doc_tokens long, ids binary")
        .withColumn(
            "pool", pmod(xxhash64(lit(packing.seed), "doc_id", "start"), num_pools)
        )
        .groupBy("pool")
        .applyInArrow(pack, PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, packing: PackingConfig, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, piece ``offsets`` and ``ids``.

    The ids are padded to ``max_tokens``, unless the token count is already a power of two.
    """
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        packing.max_tokens
    )
    sequence_tokens = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(
            expr("sum(length) AS n_tokens"),
            expr("sort_array(collect_list(struct(offset, ids))) AS pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.offset").alias("offsets"),
            rpad(
                sequence_tokens,
                (TOKEN_ID_DTYPE.itemsize * padded_length).cast("int"),
                padding,
            ).alias("ids"),
        )
    )


def _encode_documents(
    encoder: Broadcast, packing: PackingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document and split it into full-length pieces and a remainder.

    Workers cache the broadcast encoder between tasks.
    """
    for batch in split_batches(batches, _ENCODING_BATCH_BYTES):
        ids, doc_offsets = encoder.value.encode(batch["text"])
        ids = np.insert(ids, doc_offsets[1:], packing.end_id)
        doc_lengths = np.diff(doc_offsets) + 1
        piece_counts = -(-doc_lengths // packing.max_tokens)
        row_idx = get_parent_indices(lengths_to_offsets(piece_counts))
        starts = ranges(0, piece_counts) * packing.max_tokens
        lengths = np.minimum(doc_lengths[row_idx] - starts, packing.max_tokens)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "start": starts,
                "doc_tokens": doc_lengths[row_idx],
                "ids": to_string_array(
                    ids,
                    TOKEN_ID_DTYPE.itemsize * lengths_to_offsets(lengths),
                    pa.binary(),
                ),
            }
        )


def _pack_pool(packing: PackingConfig, pool: pa.Table) -> pa.Table:
    data, byte_offsets = get_string_buffers(pool["ids"].combine_chunks())
    doc_ids = pool["doc_id"].to_numpy()
    starts = pool["start"].to_numpy()
    sort_order = np.lexsort((starts, doc_ids))
    token_counts = np.diff(byte_offsets)[sort_order] // TOKEN_ID_DTYPE.itemsize
    bins = pack_bins(token_counts.tolist(), packing.max_tokens, packing.max_padding)

    lengths, item_idx, item_starts = np.array(list(chain.from_iterable(bins))).T.copy()
    row_idx = sort_order[item_idx]
    bin_offsets = lengths_to_offsets(list(map(len, bins)))
    sequence_idx = get_parent_indices(bin_offsets)
    token_offsets = lengths_to_offsets(lengths)
    spans = zip(
        (byte_offsets[row_idx] + TOKEN_ID_DTYPE.itemsize * item_starts).tolist(),
        (TOKEN_ID_DTYPE.itemsize * lengths).tolist(),
    )
    ids = np.concatenate([data[start : start + size] for start, size in spans])
    return pa.table(
        {
            "sequence_id": pool["pool"][0].as_py() << 32 | sequence_idx,
            "offset": token_offsets[:-1] - token_offsets[bin_offsets[sequence_idx]],
            "doc_id": doc_ids[row_idx],
            "start": starts[row_idx] + item_starts,
            "length": lengths,
            "doc_tokens": pool["doc_tokens"].take(row_idx),
            "ids": to_string_array(
                ids, TOKEN_ID_DTYPE.itemsize * token_offsets, pa.binary()
            ),
        }
    )
