"""Pack tokenised documents into training sequences using bounded-space best fit (Csirik and Johnson, 2001).

Each partition keeps a bounded number of sequences open. A document is added to the fullest sequence it fits in.
If it fits in none and the limit is reached, the fullest sequence is emitted. Sequences still open at the end of each
partition are merged in a small second stage; they are the only data that is shuffled.
"""

import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from crewledger.llm.arrays import split_batches
from crewledger.llm.columns import cast_to_long, sanitized_text
from crewledger.llm.tokenizing import TOKEN_ID, TextEncoder, read_tokenizer
from crewledger.sources.scratch import materialize

ID_BYTES = TOKEN_ID.itemsize
TEXT_BATCH_BYTES = 2**22
PIECES_PER_BATCH = 1024
# Number of partitions whose unfinished sequences are merged by one task.
MERGE_FAN_IN = 64
# A sequence id stores a counter in this many low bits and the task number in the high bits.
COUNTER_BITS = 32

PIECE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "doc_tokens")]
    + [("ids", pa.binary())]
    + [(name, pa.int64()) for name in ("length", "sequence_id", "offset")]
)


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        return Piece(
            self.doc_id,
            self.start + start,
            self.doc_tokens,
            self.ids[start * ID_BYTES : end * ID_BYTES],
        )


@dataclass
class _OpenSequence:
    room: int
    pieces: list[Piece] = field(default_factory=list)


class BestFitPacker:
    """Online best-fit bin packer with at most ``windows`` open sequences, sorted by remaining capacity."""

    def __init__(self, capacity: int, windows: int, max_padding: int):
        self._capacity = capacity
        self._windows = windows
        self._max_padding = max_padding
        self._open: list[_OpenSequence] = []

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack the documents and yield each completed sequence."""
        for document in documents:
            remainder_start = document.length - document.length % self._capacity
            yield from (
                [document.part(start, start + self._capacity)]
                for start in range(0, remainder_start, self._capacity)
            )
            if remainder_start < document.length:
                yield from self._place(document.part(remainder_start, document.length))

    def leftovers(self) -> list[list[Piece]]:
        return [sequence.pieces for sequence in self._open]

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        if len(self._open) == self._windows and self._open[-1].room < piece.length:
            fullest = self._open.pop(0)
            if fullest.room > self._max_padding:
                fullest.pieces.append(piece.part(0, fullest.room))
                piece = piece.part(fullest.room, piece.length)
            yield fullest.pieces

        best_fit_idx = bisect_left(self._open, piece.length, key=attrgetter("room"))
        sequence = (
            self._open.pop(best_fit_idx)
            if best_fit_idx < len(self._open)
            else _OpenSequence(self._capacity)
        )
        sequence.pieces.append(piece)
        sequence.room -= piece.length
        if sequence.room:
            insort(self._open, sequence, key=attrgetter("room"))
        else:
            yield sequence.pieces


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    eos_id: int = 1,
    windows: int = 32,
    max_padding: int = 8,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece with its ``ids`` encoded as little-endian uint32.

    Each document is its full tokenised text followed by ``eos_id``, ``doc_tokens`` in total, and every token belongs
    to exactly one piece. A piece holds ``length`` tokens beginning at ``start`` and is placed at ``offset`` in sequence
    ``sequence_id``, which is filled contiguously from 0. Null or empty text produces only the EOS token. Rows with
    null or duplicate ids are packed as separate documents. Empty input produces empty output.

    Args:
        tokenizer_path: see ``read_tokenizer``. The file is only needed on the driver.
        windows: maximum number of open sequences per partition. Higher values split fewer documents.
        max_padding: a sequence with more free space than this is filled with a prefix of the document that did not
            fit before it is emitted. Only the last sequence of each merge group can exceed this limit.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": read_tokenizer(tokenizer_path)}
    )
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = _get_cached_encoder(tokenizer_broadcast.value)
        for batch in split_batches(batches, TEXT_BATCH_BYTES):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
            ):
                yield Piece(doc_id, 0, len(ids) + 1, ids.tobytes() + eos_bytes)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, windows, max_padding)
        partition_id = TaskContext.get().partitionId()
        yield from _to_record_batches(
            zip(
                count(2 * partition_id << COUNTER_BITS),
                packer.pack(tokenize_batches(batches)),
            )
        )
        yield from _to_record_batches((None, pieces) for pieces in packer.leftovers())

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        sorted_pieces = leftovers.sort_by("serial").select(Piece._fields).to_pylist()
        packer = BestFitPacker(capacity, 1, max_padding)
        first_id = 2 * leftovers["merge"][0].as_py() + 1 << COUNTER_BITS
        sequences = [
            *packer.pack(Piece(**piece) for piece in sorted_pieces),
            *packer.leftovers(),
        ]
        return pa.Table.from_batches(
            _to_record_batches(enumerate(sequences, first_id)), PIECE_SCHEMA
        )

    schema = from_arrow_schema(PIECE_SCHEMA)
    merge_columns = {
        "merge": floor(spark_partition_id() / MERGE_FAN_IN),
        "serial": monotonically_increasing_id(),
    }
    packed = (
        documents.select(cast_to_long(), sanitized_text())
        .mapInArrow(pack_partition, schema)
        .withColumns(merge_columns)
    )
    packed = materialize(packed, "packed", compression="zstd")
    merged = (
        packed.where("sequence_id IS NULL")
        .groupBy("merge")
        .applyInArrow(merge_leftovers, schema)
    )
    return (
        packed.where("sequence_id IS NOT NULL").drop(*merge_columns).unionByName(merged)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return ``length`` and ``ids`` per ``sequence_id``, padded to ``capacity`` unless the length is a power of two."""
    parts = sort_array(collect_list(struct("offset", "ids"))).ids
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    padded_length = (
        when(bit_count("length") == 1, col("length")).otherwise(capacity).cast("int")
    )
    concatenated = aggregate("parts", lit(b""), lambda acc, part: concat(acc, part))
    padded = rpad(
        concatenated, padded_length * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select("sequence_id", "length", padded.alias("ids"))


def _get_cached_encoder(cache: dict) -> TextEncoder:
    """Get or create the encoder. Workers reuse broadcast values, so its word cache persists across tasks."""
    if "encoder" not in cache:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        cache["encoder"] = TextEncoder(Tokenizer.from_str(cache["definition"]))
    return cache["encoder"]


def _to_record_batches(
    sequences: Iterable[tuple[int | None, list[Piece]]],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for sequence_id, pieces in sequences
        for row in _to_rows(sequence_id, pieces)
    )
    while batch := list(islice(rows, PIECES_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch, strict=True)), schema=PIECE_SCHEMA)


def _to_rows(sequence_id: int | None, pieces: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for piece in pieces:
        yield *piece, piece.length, sequence_id, offset
        offset += piece.length
