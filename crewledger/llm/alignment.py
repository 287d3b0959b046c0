"""Token alignment between a byte-level tokenizer (A) and a SentencePiece model (B).

Both token sequences decode to the same bytes, so each token has a known end offset. A hash table mapping B's end
offsets to their indexes is probed with A's. The shared offsets, which come out sorted, split the two id sequences into
groups that cover the same byte span. Within a group, every A token is linked to every B token.

Links are pre-aggregated by id pair within each task. A single scan materializes each document's distinct pairs, from
which corpus-level counts are aggregated and then looked up, so neither texts nor tokens are ever shuffled.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    inline,
    monotonically_increasing_id,
    shiftright,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from crewledger.functions.numbers import or_zero
from crewledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    ranges,
    split_batches,
)
from crewledger.llm.columns import cast_to_long, sanitized_text
from crewledger.llm.tokenizing import (
    PieceEncoder,
    TextEncoder,
    split_at_token_boundaries,
    read_piece_model,
    read_tokenizer,
)
from crewledger.operators.joins import skew_join
from crewledger.sources.scratch import materialize

# Approximate batch size for encoding. Longer texts are split into chunks that each fit in one batch.
BATCH_BYTES = 2**21
MAX_CHARACTER_BYTES = 4
# Groups with more links than this are counted per distinct id pair instead of enumerating every link.
MAX_LISTED_LINKS = 1024
# A task flushes its partial counts once it has buffered more than this many pairs.
MAX_PENDING_PAIRS = 2**21

# Each pair is packed into one 64-bit integer, with the A id in the high bits.
ID_BITS = 32
COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
ALIGNMENT_SUMMARY_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", *COUNT_COLUMNS), pa.int64()),
        "groups_sha256": pa.string(),
        **dict.fromkeys(("ids_a", "ids_b", "links"), pa.binary()),
    }
)


class Groups(NamedTuple):
    """Token ids from both tokenizers for a text chunk, and the number of A and B tokens in each alignment group."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    sizes_a: np.ndarray
    sizes_b: np.ndarray

    @classmethod
    def at_common_ends(
        cls,
        ids_a: np.ndarray,
        ends_a: np.ndarray,
        ids_b: np.ndarray,
        ends_b: np.ndarray,
    ) -> "Groups":
        index_in_b = pc.index_in(ends_a, value_set=pa.array(ends_b))
        last_indices = (
            np.flatnonzero(index_in_b.is_valid()).astype(np.int32),
            index_in_b.drop_null().to_numpy(),
        )
        return cls(
            ids_a,
            ids_b,
            *(np.diff(indices, prepend=np.int32(-1)) for indices in last_indices),
        )

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield arrays of distinct id pairs with their link counts."""
        offsets_a = lengths_to_offsets(self.sizes_a)
        offsets_b = lengths_to_offsets(self.sizes_b)
        shifted_a = _shift_to_high_bits(self.ids_a)
        is_large = self.sizes_a.astype(np.int64) * self.sizes_b > MAX_LISTED_LINKS
        fanout = np.repeat(np.where(is_large, 0, self.sizes_b), self.sizes_a)
        pairs = (
            np.repeat(shifted_a, fanout)
            | self.ids_b[ranges(np.repeat(offsets_b[:-1], self.sizes_a), fanout)]
        )
        yield np.unique(pairs, return_counts=True)
        for group in np.flatnonzero(is_large):
            left, left_counts = np.unique(
                shifted_a[offsets_a[group] : offsets_a[group + 1]], return_counts=True
            )
            right, right_counts = np.unique(
                self.ids_b[offsets_b[group] : offsets_b[group + 1]], return_counts=True
            )
            yield (left[:, None] | right).ravel(), np.outer(
                left_counts, right_counts
            ).ravel()


class TokenAligner:
    """Aligns the output of two tokenizers, which are loaded from their serialized definitions inside a task."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        byte_tokenizer = Tokenizer.from_str(tokenizer_json)
        byte_tokenizer.encode_special_tokens = True
        self._encoders = TextEncoder(byte_tokenizer), PieceEncoder(piece_model)
        self._spellings = [
            pa.array(encoder.spellings(), pa.binary()) for encoder in self._encoders
        ]
        self._id_count = max(map(len, self._spellings))
        self._numerals = pa.array(
            [f"{token_id}{sep}" for sep in ",|;" for token_id in range(self._id_count)]
        )

    def align(self, texts: pa.Array) -> Iterator[list[Groups]]:
        """Prefix each text with a space and yield its groups by chunk, or ``[]`` if empty or it fails to round-trip."""
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        can_split = all(encoder.cuts_at_words for encoder in self._encoders)
        is_long = can_split & (pc.binary_length(prefixed).to_numpy() > BATCH_BYTES)
        short_text_groups = self._groups(prefixed.filter(~is_long))
        for row, needs_split in enumerate(is_long):
            chunks = (
                self._groups_by_stretch(prefixed[row].as_py())
                if needs_split
                else [next(short_text_groups)]
            )
            yield chunks if all(chunks) and texts[row].as_buffer().size else []

    def written(self, groups: Groups) -> memoryview:
        """Serialize groups as decimal token ids in the format ``a1,a2|b1;a3|b2,b3``."""
        sizes = np.column_stack([groups.sizes_a, groups.sizes_b]).ravel()
        is_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        last_indices = np.cumsum(sizes) - 1
        lookup_indices = np.empty(len(is_b), np.int32)
        lookup_indices[~is_b], lookup_indices[is_b] = groups.ids_a, groups.ids_b
        lookup_indices[last_indices[0::2]] += self._id_count
        lookup_indices[last_indices[1::2]] += 2 * self._id_count
        return _decode_with_offsets(self._numerals, lookup_indices)[0][:-1]

    def _groups_by_stretch(self, text: str) -> list[Groups | None]:
        chunks = split_at_token_boundaries(
            text, BATCH_BYTES // MAX_CHARACTER_BYTES, self._encoders
        )
        return [next(self._groups(pa.array([chunk]))) for chunk in chunks]

    def _groups(self, texts: pa.Array) -> Iterator[Groups | None]:
        for text, ids_a, ids_b in zip(
            texts, *(encoder.encode(texts) for encoder in self._encoders), strict=True
        ):
            (bytes_a, ends_a), (bytes_b, ends_b) = map(
                _decode_with_offsets, self._spellings, (ids_a, ids_b)
            )
            is_lossless = (
                bytes(bytes_a) == bytes(bytes_b) == text.as_buffer().to_pybytes()
            )
            yield (
                Groups.at_common_ends(ids_a, ends_a, ids_b, ends_b)
                if is_lossless
                else None
            )


def _decode_with_offsets(
    spellings: pa.Array, ids: np.ndarray
) -> tuple[memoryview, np.ndarray]:
    """Decode token ids, returning the concatenated bytes and each token's end offset."""
    _, offsets_buffer, data = spellings.take(ids).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(ids) + 1)
    return memoryview(data)[: offsets[-1]], offsets[1:]


def align_tokens(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``groups``: the token ids ``a`` and ``b`` for each byte span, in text order.

    Each text is prefixed with a space, matching SentencePiece, and special tokens are treated as plain text. A text
    has no groups if it is null or empty, or does not round-trip exactly through both tokenizers. Long texts are
    chunked at boundaries that no token of either tokenizer can span, which need not be spaces; only an unbroken run
    of letters, digits, symbols or whitespace is never split. Rows with null or duplicate ids are preserved, and empty
    input produces empty output.
    """
    definitions = read_tokenizer(tokenizer_path), read_piece_model(model_path)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TokenAligner(*definitions)
        empty_groups = Groups(*np.empty((4, 0), np.int32))
        for batch in split_batches(batches, BATCH_BYTES):
            alignments = list(aligner.align(batch["text"]))
            chunks = [
                empty_groups,
                *(groups for alignment in alignments for groups in alignment),
            ]
            ids_a, ids_b, sizes_a, sizes_b = (
                np.hstack(arrays).astype(np.int32)
                for arrays in zip(*chunks, strict=True)
            )
            groups = pa.StructArray.from_arrays(
                [to_list_array(ids_a, sizes_a), to_list_array(ids_b, sizes_b)],
                ["a", "b"],
            )
            counts = [
                sum(len(groups.sizes_a) for groups in alignment)
                for alignment in alignments
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "groups": to_list_array(groups, counts)}
            )

    schema = "doc_id long, groups array<struct<a array<int>, b array<int>>>"
    return documents.select(cast_to_long(), sanitized_text()).mapInArrow(
        align_batches, schema
    )


def link_tokens(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    model_path: str | None = None,
) -> "TokenLinks":
    """Align all texts as in ``align_tokens`` and compute the document frequency of each linked id pair."""
    definitions = read_tokenizer(tokenizer_path), read_piece_model(model_path)

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        aligner = TokenAligner(*definitions)
        for batch in split_batches(batches, BATCH_BYTES):
            summaries = [
                _summarize_alignment(aligner, chunks)
                for chunks in aligner.align(batch["text"])
            ]
            yield pa.record_batch(
                [batch["doc_id"], *map(list, zip(*summaries, strict=True))],
                schema=ALIGNMENT_SUMMARY_SCHEMA,
            )

    links_df = documents.select(cast_to_long(), sanitized_text()).mapInArrow(
        summarize_batches, from_arrow_schema(ALIGNMENT_SUMMARY_SCHEMA)
    )
    links_df = materialize(
        links_df.withColumn("row", monotonically_increasing_id()), "token_links", "zstd"
    )
    counts_df = links_df.select("ids_a", "ids_b").mapInArrow(
        _count_documents, "pair long, documents long"
    )
    # Each window partition covers one A id, so its size is bounded by B's vocabulary size.
    max_count = F.max("documents").over(Window.partitionBy(shiftright("pair", ID_BITS)))
    counts_df = counts_df.groupBy("pair").agg(F.sum("documents").alias("documents"))
    return TokenLinks(
        links_df,
        materialize(
            counts_df.withColumn("is_best", col("documents") == max_count),
            "pair_counts",
        ),
    )


@dataclass(frozen=True)
class TokenLinks:
    """Token links for a corpus, aggregated by document and by id pair."""

    _linked: DataFrame
    _counts: DataFrame

    def pairs(self) -> DataFrame:
        """Return the vocabulary mapping: ``id_a``, ``id_b``, ``documents`` (document frequency) and ``is_best``.

        ``is_best`` marks the pairs with the highest document frequency for each A id, including ties.
        """
        id_a = shiftright("pair", ID_BITS).cast("int")
        id_b = (col("pair") % 2**ID_BITS).cast("int")
        return self._counts.select(
            id_a.alias("id_a"), id_b.alias("id_b"), "documents", "is_best"
        )

    def scores(self, broadcast_pairs: int = 2_000_000) -> DataFrame:
        """Return each row's ``doc_id``, ``COUNT_COLUMNS``, link frequency scores and SHA-256 of its serialized groups.

        ``n_best`` counts links whose pair is marked ``is_best``, and ``count_sum`` sums ``documents`` over all links.
        Rows without groups get zeros and an empty digest. The ``broadcast_pairs`` most frequent pairs are broadcast
        for a map-side lookup and the rest are joined; this limit does not affect the result.
        """
        top_pairs = (
            self._counts.orderBy(desc("documents"), "pair")
            .limit(broadcast_pairs)
            .toArrow()
            .sort_by("pair")
        )
        # Append a sentinel greater than every pair so the binary search always returns a valid index.
        lookup_table = [
            np.append(top_pairs[name].to_numpy(), sentinel)
            for name, sentinel in _SENTINEL_ROW.items()
        ]
        lookup_bc = self._linked.sparkSession.sparkContext.broadcast(lookup_table)
        passthrough_cols = ["row", "doc_id", *COUNT_COLUMNS, "groups_sha256"]

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                links = map(_unpack_uints, batch["links"].to_pylist())
                results = [
                    _look_up(*doc, *lookup_bc.value)
                    for doc in zip(_encode_pairs(batch), links, strict=True)
                ]
                columns = map(
                    pa.array, zip(*results, strict=True), _LINK_LOOKUP_SCHEMA.types
                )
                yield pa.record_batch(
                    [*batch.select(passthrough_cols).columns, *columns],
                    [*passthrough_cols, *_LINK_LOOKUP_SCHEMA.names],
                )

        schema = from_arrow_schema(
            pa.schema(
                [
                    ("row", pa.int64()),
                    *map(ALIGNMENT_SUMMARY_SCHEMA.field, passthrough_cols[1:]),
                    *_LINK_LOOKUP_SCHEMA,
                ]
            )
        )
        scored_df = self._linked.mapInArrow(score_batches, schema)
        if top_pairs.num_rows == broadcast_pairs:
            scored_df = self._with_rare_pairs(materialize(scored_df, "partial_scores"))
        return scored_df.select(
            "doc_id", *COUNT_COLUMNS, "n_best", "count_sum", "groups_sha256"
        )

    def _with_rare_pairs(self, scored_df: DataFrame) -> DataFrame:
        rare_pairs_df = scored_df.select("row", inline(arrays_zip("pair", "links")))
        links = col("links")
        score_exprs = {
            "n_best": when(col("is_best"), links),
            "count_sum": links * col("documents"),
        }
        rare_scores = skew_join(rare_pairs_df, self._counts, "pair", "inner").groupBy(
            "row"
        )
        rare_scores = rare_scores.agg(
            *(F.sum(expr).alias(f"rare_{name}") for name, expr in score_exprs.items())
        )
        totals = {name: col(name) + or_zero(f"rare_{name}") for name in score_exprs}
        return scored_df.join(rare_scores, "row", "left").withColumns(totals)


_SENTINEL_ROW = {"pair": np.iinfo(np.int64).max, "documents": 0, "is_best": False}
_LINK_LOOKUP_SCHEMA = pa.schema(
    {
        "n_best": pa.int64(),
        "count_sum": pa.int64(),
        "pair": pa.list_(pa.int64()),
        "links": pa.list_(pa.int64()),
    }
)


def _look_up(
    pairs: np.ndarray,
    links: np.ndarray,
    known_pairs: np.ndarray,
    documents: np.ndarray,
    is_best: np.ndarray,
) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Return one document's scores over ``known_pairs``, plus its unmatched pairs and their link counts."""
    indices = known_pairs.searchsorted(pairs)
    links = links.astype(np.int64)
    is_rare = known_pairs[indices] != pairs
    matched_links = np.where(is_rare, 0, links)
    return (
        matched_links @ is_best[indices],
        matched_links @ documents[indices],
        pairs[is_rare],
        links[is_rare],
    )


def _summarize_alignment(aligner: TokenAligner, chunks: list[Groups]) -> tuple:
    """Return one document's values for ``ALIGNMENT_SUMMARY_SCHEMA``, excluding ``doc_id``."""
    digest = hashlib.sha256()
    totals = (np.empty(0, np.int64), np.empty(0, np.int64))
    for index, groups in enumerate(chunks):
        digest.update(b";" if index else b"")
        digest.update(aligner.written(groups))
        totals = _merge_pair_counts([totals, *groups.links()])
    pairs, links = totals
    sizes = (
        sum(len(getattr(groups, field)) for groups in chunks)
        for field in ("ids_a", "ids_b", "sizes_a")
    )
    packed = map(_pack_uints, (pairs >> ID_BITS, pairs % 2**ID_BITS, links))
    return *sizes, int(links.sum()), digest.hexdigest() if chunks else "", *packed


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        totals = _merge_pair_counts(
            [
                totals,
                np.unique(
                    np.concatenate(list(_encode_pairs(batch))), return_counts=True
                ),
            ]
        )
        if len(totals[0]) > MAX_PENDING_PAIRS:
            yield pa.record_batch(list(totals), ["pair", "documents"])
            totals = totals[0][:0], totals[1][:0]
    yield pa.record_batch(list(totals), ["pair", "documents"])


def _merge_pair_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge arrays of sorted, distinct pairs, summing the counts for each pair."""
    non_empty = [
        partial for partial in partial_counts if len(partial[0])
    ] or partial_counts[:1]
    if len(non_empty) == 1:
        return non_empty[0]
    pairs, counts = map(np.concatenate, zip(*non_empty, strict=True))
    order = np.argsort(pairs, kind="stable")
    starts = np.flatnonzero(np.diff(pairs[order], prepend=-1))
    return pairs[order[starts]], np.add.reduceat(counts[order], starts)


def _encode_pairs(batch: pa.RecordBatch) -> Iterable[np.ndarray]:
    ids_a, ids_b = (
        map(_unpack_uints, batch[column].to_pylist()) for column in ("ids_a", "ids_b")
    )
    return map(np.bitwise_or, map(_shift_to_high_bits, ids_a), ids_b)


def _shift_to_high_bits(ids: np.ndarray) -> np.ndarray:
    return ids.astype(np.int64) << ID_BITS


def _pack_uints(numbers: np.ndarray) -> bytes:
    """Pack unsigned integers at the smallest byte width that fits them all, storing the width in a trailing byte."""
    width = np.min_scalar_type(numbers.max(initial=0)).itemsize
    return numbers.astype(f"<u{width}").tobytes() + bytes([width])


def _unpack_uints(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[-1]}", (len(data) - 1) // data[-1])
