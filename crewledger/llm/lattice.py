"""Document likelihood under a unigram subword model, summed over all segmentations (Kudo, 2018).

Pieces and their initial weights come from an existing SentencePiece vocabulary. A few expectation maximisation (EM)
steps adapt the weights to the corpus; the vocabulary itself never changes. Pieces never span whitespace, so a text's
lattice factorises into per-word lattices, and each distinct word is scored only once.

The word table grows with the corpus and stays distributed. A bounded number of the most frequent words are broadcast
because they would be hot join keys. The remaining words are looked up with a join.
"""

import math
import os
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from crewledger.llm.arrays import (
    SLICE_BYTES,
    to_list_array,
    lengths_to_offsets,
    slice_by_bytes,
    split_batches,
    split_words,
)
from crewledger.llm.columns import cast_to_long, sanitized_text
from crewledger.operators.joins import skew_join
from crewledger.sources.scratch import materialize

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
# Words are scored with one leading space, so pieces containing any other whitespace can never match.
WORD_PIECE_PATTERN = re.compile(rb" ?\S*")
# Pieces ranked by merge order get Zipf-Mandelbrot weights, 1 / (rank + offset).
RANK_OFFSET = 10
# Strength of the vocabulary prior, as an equivalent number of observed pieces.
PRIOR_PSEUDOCOUNT = 1000
WORD_BATCH_BYTES = 2**23
MAX_BROADCAST_WORD_BYTES = 64
# Longer words are split into runs of about this length, at positions that leave the probability unchanged.
RUN_BYTES = 256
# Runs longer than LONG_RUN_BLOCKS blocks with no split point are processed in blocks, BLOCKS_AT_ONCE per batch.
LONG_RUN_BLOCKS = 16
BLOCK_BYTES = 512
BLOCKS_AT_ONCE = 128
NO_PIECE, FILLER = -1, -2
LOG10_E = math.log10(math.e)


def read_piece_weights(path: str | None = None) -> dict[bytes, float]:
    """Read the UTF-8 pieces and weights of a SentencePiece model, by default the one in ``$TOKENIZER_DIR``.

    Unigram model scores are log probabilities. BPE model scores are integers that only rank the pieces.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    ids.sort(key=model.get_score, reverse=True)
    scores_are_ranks = all(model.get_score(i).is_integer() for i in ids)
    weights: dict[bytes, float] = defaultdict(float)
    for rank, i in enumerate(ids):
        piece = model.id_to_piece(i).replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
        weights[piece] += (
            1 / (rank + RANK_OFFSET)
            if scores_are_ranks
            else math.exp(model.get_score(i))
        )
    return dict(weights)


def score_documents(
    documents: DataFrame,
    piece_weights: Mapping[bytes, float],
    learn_from: Column | None = None,
    em_steps: int = 2,
    broadcast_words: int = 400_000,
) -> DataFrame:
    """Return one row per input row with the log10 probability of its full text under a subword and a word model.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended. ``score`` is the marginal
    probability under the fitted subword model, and ``vocabulary_score`` is the same under the initial weights.
    ``base_score`` comes from a baseline word model with add-one smoothing. ``n_tokens`` counts the row's tokens,
    ``n_known`` counts those seen in training, and ``train_tokens`` is the total number of training tokens.

    A null or empty text consists of the end token only. Long words are scored in chunks and never truncated. Rows
    with null or duplicate ids are scored normally and all count in training. With no training rows, the initial
    weights are used. Other columns are ignored, and empty input gives empty output.

    Args:
        piece_weights: see ``read_piece_weights``. Missing single-byte pieces get the minimum weight.
        learn_from: predicate that selects the training rows. Defaults to all rows.
        em_steps: number of EM iterations over the training words.
        broadcast_words: maximum number of words to broadcast. Does not affect the result.
    """
    is_training = lit(True) if learn_from is None else coalesce(learn_from, lit(False))
    rows = documents.select(
        cast_to_long(), sanitized_text(), is_training.alias("is_training")
    )
    partial_counts = rows.drop("doc_id").mapInArrow(
        _count_words, "text string, count long"
    )
    word_counts = materialize(
        partial_counts.groupBy("text").agg(F.sum("count").alias("count")), "word_counts"
    )
    n_end_tokens = rows.filter("is_training").count()
    n_words, n_distinct = word_counts.agg(
        coalesce(F.sum("count"), lit(0)), count_if(col("count") > 0)
    ).first()
    train_tokens = n_words + n_end_tokens
    train_types = n_distinct + (n_end_tokens > 0)

    trie, prior = _build_prior(piece_weights)
    models = {
        "score": _fit_piece_weights(word_counts, n_end_tokens, trie, prior, em_steps),
        "vocabulary_score": np.log(prior),
    }
    word_scores = word_counts.select(
        "text",
        "count",
        (col("count") > 0).cast("double").alias("known"),
        log10(col("count") + 1).alias("log_count"),
        *(
            _lattice_score(trie, log_weights).alias(name)
            for name, log_weights in models.items()
        ),
    )
    row_totals = _sum_terms_per_row(
        rows.drop("is_training"),
        materialize(word_scores, "word_scores"),
        broadcast_words,
    )
    n_tokens = col("words") + 1
    base_score = (
        col("log_count")
        + math.log10(n_end_tokens + 1)
        - n_tokens * math.log10(train_tokens + train_types + 1)
    )
    return row_totals.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("known").cast("long") + int(n_end_tokens > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        *(
            (col(name) + float(log_weights[-1] * LOG10_E)).alias(name)
            for name, log_weights in models.items()
        ),
    )


@dataclass(frozen=True, eq=False)
class PieceTrie:
    """A byte trie of vocabulary pieces. Edge ``n`` has the key ``256 * parent + byte`` and leads to node ``n + 1``."""

    keys: np.ndarray
    piece_of_edge: np.ndarray
    longest: int

    @classmethod
    def of(cls, pieces: list[bytes]) -> "PieceTrie":
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: i
            for i, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        piece_ids = {piece: i for i, piece in enumerate(pieces)}
        edges = [
            (256 * nodes[prefix[:-1]] + prefix[-1], piece_ids.get(prefix, -1))
            for prefix in nodes
            if prefix
        ]
        return cls(*np.array(edges).T.copy(), max(map(len, pieces)))

    def matches(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each piece length, starting at 1, yield the last-byte positions and ids of all matches in ``data``."""
        ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(ends):
            lookup_keys = 256 * nodes + data[ends]
            edges = self.keys.searchsorted(lookup_keys).clip(max=len(self.keys) - 1)
            exists = self.keys[edges] == lookup_keys
            ends, edges = ends[exists], edges[exists]
            pieces = self.piece_of_edge[edges]
            yield ends[pieces >= 0], pieces[pieces >= 0]
            ends, nodes = ends + 1, edges + 1

    def independent_runs(self, word: bytes) -> list[bytes]:
        """Split a word into runs at positions that no piece spans.

        All segmentations share these boundaries, so the word's probability is the product of the run probabilities.
        """
        padding = b"\n" * self.longest
        find_splits = lru_cache(maxsize=32)(self._cuts)
        padded = padding + word + padding
        width = SLICE_BYTES + 2 * self.longest
        splits = [
            pos + offset
            for pos in range(0, len(word), SLICE_BYTES)
            for offset in find_splits(padded[pos : pos + width])
        ]
        return [word[start:end] for start, end in pairwise([*splits, len(word)])]

    def _cuts(self, window: bytes) -> list[int]:
        """Return a chunk's split offsets. ``window`` is the chunk with ``longest`` bytes of context on each side."""
        can_split = np.ones(len(window), bool)
        for length, (ends, _) in enumerate(
            self.matches(np.frombuffer(window + b"\n", np.uint8)), 1
        ):
            for offset in range(length - 1):
                can_split[ends - offset] = False
        candidates = np.flatnonzero(can_split[self.longest : -self.longest])
        return candidates[np.diff(candidates // RUN_BYTES, prepend=-1) > 0].tolist()


class Lattices:
    """Vectorised lattices for a batch of byte runs. Each recursion step advances every lattice by one byte.

    Each run is prefixed with a newline, which no piece contains, to represent its start state.
    """

    def __init__(self, runs: pa.Array, trie: PieceTrie, log_weights: np.ndarray):
        data = np.frombuffer(b"\n".join([b"", *runs.to_pylist(), b""]), np.uint8)
        self._widths = pc.binary_length(runs).to_numpy() + 1
        self._bounds = lengths_to_offsets(self._widths)
        self._log_weights = log_weights
        self._arcs = list(trie.matches(data))
        self._lengths = np.arange(1, len(self._arcs) + 1)[:, None]
        self._ending_at = np.full(
            (len(self._arcs), len(data) + len(self._arcs)), -np.inf
        )
        for row, (ends, pieces) in zip(self._ending_at, self._arcs, strict=True):
            row[ends] = log_weights[pieces]

        self._forward = np.zeros(self._ending_at.shape[1])
        for pos in self._steps(self._bounds[:-1], 1):
            self._forward[pos] = np.logaddexp.reduce(
                self._forward[pos - self._lengths] + self._ending_at[:, pos]
            )
        self.log_probabilities = self._forward[self._bounds[1:] - 1]

    def expected_pieces(self, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting the runs by ``counts``."""
        backward = np.zeros_like(self._forward)
        for pos in self._steps(self._bounds[1:] - 1, -1):
            ends = pos + self._lengths
            backward[pos] = np.logaddexp.reduce(
                backward[ends] + self._ending_at[self._lengths - 1, ends]
            )
        backward[: self._bounds[-1]] += np.repeat(
            np.log(counts) - self.log_probabilities, self._widths
        )
        expected = np.zeros(len(self._log_weights))
        for length, (ends, pieces) in enumerate(self._arcs, 1):
            arc_counts = np.exp(
                self._forward[ends - length]
                + self._log_weights[pieces]
                + backward[ends]
            )
            expected += np.bincount(pieces, arc_counts, len(expected))
        return expected

    def _steps(self, starts: np.ndarray, direction: int) -> Iterator[np.ndarray]:
        order = self._widths.argsort()
        starts = starts[order]
        widths = self._widths[order]
        for step, n_finished in enumerate(
            widths.searchsorted(np.arange(1, widths[-1]), "right"), 1
        ):
            yield starts[n_finished:] + direction * step


class BlockedLattice:
    """The lattice of one long run with no split points, such as a horizontal rule or a gene sequence.

    The forward values at the end of a block are a linear function of the last few values before it. These transfer
    matrices are computed in batches, once per distinct block, so the recursion takes only one step per block.
    The last block is padded with newlines, which are treated here as pieces with probability 1.
    """

    def __init__(self, run: bytes, trie: PieceTrie, log_weights: np.ndarray):
        padded = b"\n" * trie.longest + run + b"\n" * BLOCK_BYTES
        width = trie.longest + BLOCK_BYTES
        block_ids: dict[bytes, int] = {}
        self._blocks = [
            block_ids.setdefault(padded[pos : pos + width], len(block_ids))
            for pos in range(0, len(run), BLOCK_BYTES)
        ]
        windows, self._trie = list(block_ids), trie
        self._groups = [
            windows[start : start + BLOCKS_AT_ONCE]
            for start in range(0, len(windows), BLOCKS_AT_ONCE)
        ]
        self._piece_count = len(log_weights)
        self._log_weights = np.append(log_weights, [0, -np.inf])
        self._reach = max(self._pieces(group).shape[1] for group in self._groups)
        end_states = [
            self._forward(self._pieces(group))[-self._reach :].copy()
            for group in self._groups
        ]
        self._transfers = np.concatenate(
            [state.transpose(2, 0, 1) for state in end_states]
        )

        self._states = np.full((len(self._blocks) + 1, self._reach), -np.inf)
        self._states[0, -1] = 0
        for i, block_id in enumerate(self._blocks):
            self._states[i + 1] = np.logaddexp.reduce(
                self._transfers[block_id] + self._states[i], axis=1
            )
        self.log_probabilities = self._states[-1, -1:]

    def expected_pieces(self, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting the run by ``counts``."""
        outside = self._outside() + np.log(counts) - self.log_probabilities
        expected = np.zeros(self._piece_count)
        for i, pieces in enumerate(map(self._pieces, self._groups)):
            forward = self._forward(pieces)
            arc_counts = np.zeros(pieces.shape)
            backward = np.full_like(forward, -np.inf)
            backward[-self._reach :] = outside[i * BLOCKS_AT_ONCE :][
                :BLOCKS_AT_ONCE
            ].transpose(1, 2, 0)
            for pos, arcs in reversed(list(enumerate(pieces, self._reach))):
                starts = slice(pos - len(arcs), pos)
                suffix_scores = self._log_weights[arcs][:, None] + backward[pos]
                arc_counts[pos - self._reach] = np.exp(
                    forward[starts] + suffix_scores
                ).sum(axis=1)
                backward[starts] = np.logaddexp(backward[starts], suffix_scores)
            expected += np.bincount(
                pieces[pieces >= 0], arc_counts[pieces >= 0], len(expected)
            )
        return expected

    def _outside(self) -> np.ndarray:
        """Return the log weight of the rest of the run, indexed by distinct block, exit state and entry state."""
        outside = np.full_like(self._transfers, -np.inf)
        backward = self._states[0]
        for block_id, forward in zip(
            reversed(self._blocks), self._states[-2::-1], strict=True
        ):
            outside[block_id] = np.logaddexp(
                outside[block_id], backward[:, None] + forward
            )
            backward = np.logaddexp.reduce(
                self._transfers[block_id] + backward[:, None]
            )
        return outside

    def _pieces(self, windows: list[bytes]) -> np.ndarray:
        """Return the piece ids in a batch of blocks, indexed by end position, length (descending) and block."""
        data = np.frombuffer(b"\n".join([*windows, b""]), np.uint8)
        arcs = {
            length: matches
            for length, matches in enumerate(self._trie.matches(data), 1)
            if len(matches[0])
        }
        table = np.full((max(arcs), len(data)), NO_PIECE, np.int32)
        for length, (ends, pieces) in arcs.items():
            table[-length, ends] = pieces
        table[-1, data == ord("\n")] = FILLER
        return (
            table.reshape(len(table), len(windows), -1)[:, :, self._trie.longest : -1]
            .transpose(2, 0, 1)
            .copy()
        )

    def _forward(self, pieces: np.ndarray) -> np.ndarray:
        """Return the forward values, indexed by position, entry state (a position before the block) and block."""
        forward = np.full(
            (self._reach + len(pieces), self._reach, pieces.shape[2]), -np.inf
        )
        forward[np.diag_indices(self._reach)] = 0
        for pos, arcs in enumerate(pieces, self._reach):
            forward[pos] = np.logaddexp.reduce(
                forward[pos - len(arcs) : pos] + self._log_weights[arcs][:, None]
            )
        return forward


def word_log_probabilities(
    words: pa.Array, trie: PieceTrie, log_weights: np.ndarray
) -> np.ndarray:
    """Return the natural log of each word's probability, summed over its segmentations."""
    totals = np.zeros(len(words))
    for word_indices, lattices in _build_word_lattices(words, trie, log_weights):
        np.add.at(totals, word_indices, lattices.log_probabilities)
    return totals


def expected_piece_counts(
    words: pa.Array, counts: np.ndarray, trie: PieceTrie, log_weights: np.ndarray
) -> np.ndarray:
    """Return the expected count of each piece, weighting the words by ``counts``."""
    lattice_batches = _build_word_lattices(words, trie, log_weights)
    return sum(
        lattices.expected_pieces(counts[word_indices])
        for word_indices, lattices in lattice_batches
    )


def _build_word_lattices(
    words: pa.Array, trie: PieceTrie, log_weights: np.ndarray
) -> Iterator[tuple[np.ndarray, Lattices | BlockedLattice]]:
    """Yield the word indices and lattices for each batch of runs.

    Splitting long words into runs keeps the number of recursion steps low for text without spaces.
    """
    prefixed_words = [b" " + word for word in words.cast(pa.binary()).to_pylist()]
    is_long = pc.binary_length(words).to_numpy() > RUN_BYTES
    runs = list(compress(prefixed_words, (~is_long).tolist()))
    word_indices = np.flatnonzero(~is_long).tolist()
    for i in np.flatnonzero(is_long).tolist():
        runs += trie.independent_runs(prefixed_words[i])
        word_indices += [i] * (len(runs) - len(word_indices))
    is_short = np.fromiter(map(len, runs), np.int64) <= LONG_RUN_BLOCKS * BLOCK_BYTES
    word_indices = np.array(word_indices)
    short_runs = pa.array(compress(runs, is_short.tolist()), pa.binary())
    short_word_indices = word_indices[is_short]
    for rows in slice_by_bytes(short_runs):
        yield short_word_indices[rows], Lattices(short_runs[rows], trie, log_weights)
    for i in np.flatnonzero(~is_short):
        yield word_indices[[i]], BlockedLattice(runs[i], trie, log_weights)


def _build_prior(piece_weights: Mapping[bytes, float]) -> tuple[PieceTrie, np.ndarray]:
    """Return the trie and prior of the pieces that can occur in words. The prior's last entry is the end token."""
    fallback = {bytes([byte]): min(piece_weights.values()) for byte in range(256)}
    weights = {
        piece: w
        for piece, w in {**fallback, **piece_weights}.items()
        if WORD_PIECE_PATTERN.fullmatch(piece)
    }
    prior = np.array([*weights.values(), np.mean(list(weights.values()))])
    return PieceTrie.of(list(weights)), prior / prior.sum()


def _fit_piece_weights(
    word_counts: DataFrame,
    n_end_tokens: int,
    trie: PieceTrie,
    prior: np.ndarray,
    em_steps: int,
) -> np.ndarray:
    log_weights = np.log(prior)
    for _ in range(em_steps):
        counts = (
            _aggregate_expected_counts(
                word_counts.filter("count > 0"), trie, log_weights
            )
            + PRIOR_PSEUDOCOUNT * prior
        )
        counts[-1] += n_end_tokens
        log_weights = np.log(counts / counts.sum())
    return log_weights


def _lattice_score(trie: PieceTrie, log_weights: np.ndarray) -> Column:
    """Return a column with the log10 probability of the word in ``text``."""

    @arrow_udf("double")
    def lattice_score(texts: pa.Array) -> pa.Array:
        return pa.array(word_log_probabilities(texts, trie, log_weights) * LOG10_E)

    return lattice_score("text")


def _aggregate_expected_counts(
    word_counts: DataFrame, trie: PieceTrie, log_weights: np.ndarray
) -> np.ndarray:
    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(len(log_weights))
        for batch in split_batches(batches):
            expected += expected_piece_counts(
                batch["text"], batch["count"].to_numpy(), trie, log_weights
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(expected), "uses": expected[expected > 0]}
        )

    totals = (
        word_counts.mapInArrow(compute_partition_counts, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(log_weights))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct words with their counts in the training rows, which may be 0."""
    for batch in split_batches(batches, WORD_BATCH_BYTES):
        words, row_indices = split_words(batch["text"])
        encoded = words.dictionary_encode()
        is_training = batch["is_training"].to_numpy(zero_copy_only=False)
        counts = np.bincount(
            encoded.indices.to_numpy()[is_training[row_indices]],
            minlength=len(encoded.dictionary),
        )
        yield pa.record_batch({"text": encoded.dictionary, "count": counts})


def _sum_terms_per_row(
    rows: DataFrame, word_scores: DataFrame, broadcast_words: int
) -> DataFrame:
    """Return each row's ``doc_id``, its word count in ``words``, and each score column summed over its words."""
    score_cols = word_scores.drop("text", "count").columns
    broadcast_scores = rows.sparkSession.sparkContext.broadcast(
        _select_most_frequent_words(word_scores, broadcast_words)
        .toArrow()
        .combine_chunks()
    )

    def sum_frequent_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookup = broadcast_scores.value
        for batch in split_batches(batches, WORD_BATCH_BYTES):
            words, row_indices = split_words(batch["text"])
            indices = pc.index_in(words, lookup["text"])
            is_rare, matches = (
                indices.is_null().to_numpy(zero_copy_only=False),
                indices.drop_null().to_numpy(),
            )
            sums = [
                np.bincount(
                    row_indices[~is_rare], lookup[name].to_numpy()[matches], len(batch)
                )
                for name in score_cols
            ]
            rare_words = to_list_array(
                words.filter(is_rare),
                np.bincount(row_indices[is_rare], minlength=len(batch)),
            )
            columns = [
                batch["doc_id"],
                np.bincount(row_indices, minlength=len(batch)),
                rare_words,
                *np.array(sums, np.float64),
            ]
            yield pa.record_batch(columns, ["doc_id", "words", "rare", *score_cols])

    schema = "doc_id long, words long, rare array<string>, " + ", ".join(
        f"{name} double" for name in score_cols
    )
    partial_scores = rows.mapInArrow(sum_frequent_scores, schema).withColumn(
        "row", monotonically_increasing_id()
    )
    partial_scores = materialize(partial_scores, "partial_scores")
    rare_scores = (
        skew_join(
            partial_scores.select("row", explode("rare").alias("text")),
            word_scores,
            "text",
            "inner",
        )
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in score_cols))
    )
    totals = (
        (col(name) + coalesce(f"rare_{name}", lit(0.0))).alias(name)
        for name in score_cols
    )
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id", "words", *totals
    )


def _select_most_frequent_words(words: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent short words. A histogram of a few hundred bins avoids a full sort."""
    binned = words.filter(octet_length("text") <= MAX_BROADCAST_WORD_BYTES)
    binned = binned.withColumn("bin", floor(8 * log2(col("count") + 1))).drop("count")
    cumulative = (
        binned.groupBy("bin")
        .count()
        .withColumn("count", F.sum("count").over(Window.orderBy(desc("bin"))))
    )
    return binned.filter(
        col("bin")
        >= cumulative.filter(col("count") <= limit).agg(F.min("bin")).scalar()
    ).drop("bin")
