"""Text tokenization, cached per word for tokenizers whose tokens never cross word boundaries."""

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from crewledger.llm.arrays import lengths_to_offsets, ranges, slice_by_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"
# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "\u2581"
# A Unicode noncharacter, so it appears in no piece and never merges with its neighbours.
NONCHARACTER = "\U0010ffff"
TOKEN_ID = np.dtype("<u4")
# Distinct words are concatenated in runs of this size to amortize the tokenizer's per-text overhead.
WORDS_PER_RUN = 64
BYTES_PER_CALL = 2**15
# Size limit for cached words. Frequent words appear early, so entries are never evicted.
MAX_CACHE_BYTES = 10 * 2**20


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON definition, defaulting to the byte-level tokenizer in ``$TOKENIZER_DIR``."""
    tokenizer = Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def read_piece_model(path: str | None = None) -> bytes:
    """Read a serialized SentencePiece model, defaulting to the one in ``$TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_MODEL), "rb"
    ) as file:
        return file.read()


class WordwiseEncoder(ABC):
    """Base encoder that encodes each distinct word once when given ``token_bytes``, the byte length of each token."""

    def __init__(self, token_bytes: np.ndarray | None):
        self._token_bytes = token_bytes
        self._known = (
            pa.array([], pa.large_string()),
            np.empty(0, TOKEN_ID),
            np.zeros(1, np.int64),
        )

    @property
    def cuts_at_words(self) -> bool:
        return self._token_bytes is not None

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        return (
            self._encode_by_word(texts)
            if self.cuts_at_words
            else self._encode_whole(texts)
        )

    @abstractmethod
    def spellings(self) -> list[bytes]:
        """Return the byte sequence for each token id."""

    @abstractmethod
    def separates(self, pair: str) -> bool:
        """Return whether splitting between these two characters preserves the token ids. Assumes ``cuts_at_words``."""

    @abstractmethod
    def _encode_whole(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Encode texts with the underlying tokenizer, bypassing the word cache."""

    def _encode_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        data, text_offsets = _to_bytes_and_offsets(texts)
        is_boundary = _find_word_starts(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _to_string_array(data, boundaries).dictionary_encode()
        word_offsets = boundaries.searchsorted(text_offsets)

        (ids, starts, lengths), codes = (
            self._look_up(words.dictionary),
            words.indices.to_numpy(),
        )
        for batch in slice_by_bytes(texts):
            offsets = word_offsets[batch.start : batch.stop + 1]
            batch_codes = codes[offsets[0] : offsets[-1]]
            batch_ids = ids[ranges(starts[batch_codes], lengths[batch_codes])]
            yield from (
                batch_ids[start:end]
                for start, end in pairwise(
                    lengths_to_offsets(lengths[batch_codes])[offsets - offsets[0]]
                )
            )

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat token id array and each distinct word's start and length in it, encoding any cache misses."""
        cached_words, ids, offsets = self._known
        word_indices = pc.index_in(cached_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))

        new_ids, new_offsets = self._encode_distinct(new_words)
        ids, offsets = np.concatenate([ids, new_ids]), np.concatenate(
            [offsets[:-1], len(ids) + new_offsets]
        )
        if cached_words.nbytes + new_words.nbytes <= MAX_CACHE_BYTES:
            self._known = (pa.concat_arrays([cached_words, new_words]), ids, offsets)
        return (
            ids,
            offsets[cache_indices],
            offsets[cache_indices + 1] - offsets[cache_indices],
        )

    def _encode_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' concatenated token ids and per-word offsets, derived from the tokens' byte lengths."""
        data, offsets = _to_bytes_and_offsets(words)
        is_run_start = ~_find_word_starts(data)[offsets]
        is_run_start[::WORDS_PER_RUN] = True
        ids = np.concatenate(
            [
                np.empty(0, TOKEN_ID),
                *self._encode_whole(_to_string_array(data, offsets[is_run_start])),
            ]
        )
        return ids, lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)


class TextEncoder(WordwiseEncoder):
    """Encoder whose token ids exactly match ``tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(
            _token_bytes(tokenizer) if _is_plain_byte_level(tokenizer) else None
        )
        self._tokenizer = tokenizer

    def spellings(self) -> list[bytes]:
        """Decode each byte-level vocabulary entry to raw bytes.

        Visible Latin-1 characters map to themselves; the remaining bytes use code points from U+0100 upwards.
        """
        alphabet = sorted(map(ord, pre_tokenizers.ByteLevel.alphabet()))
        visible = [code_point for code_point in alphabet if code_point < 256]
        byte_values = [*visible, *sorted(set(range(256)).difference(visible))]
        char_to_byte = {
            chr(code_point): bytes([byte])
            for code_point, byte in zip(alphabet, byte_values, strict=True)
        }
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        return [
            b"".join(
                char_to_byte.get(char) or char.encode()
                for char in id_to_token.get(token_id, "")
            )
            for token_id in range(max(id_to_token) + 1)
        ]

    def separates(self, pair: str) -> bool:
        """Return whether it is safe to split between the two characters.

        Never split after whitespace or an apostrophe, where the pre-tokenizer depends on more than the next character.
        """
        if pair[0].isspace() or pair[0] == "'":
            return False
        is_in_added_token = any(
            pair in token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return (
            not is_in_added_token
            and len(self._tokenizer.pre_tokenizer.pre_tokenize_str(pair)) == 2
        )

    def _encode_whole(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for batch in slice_by_bytes(texts, BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch].to_pylist(), add_special_tokens=False
            )
            yield from (np.array(encoding.ids, TOKEN_ID) for encoding in encodings)


class PieceEncoder(WordwiseEncoder):
    """SentencePiece encoder that expects the model's dummy prefix space to be explicit in the input.

    For non-empty ``text``, encoding ``" " + text`` matches SentencePiece's ``encode(text)``. Input without a leading
    space is treated as the continuation of a text.
    """

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        pieces = self.spellings()
        is_cacheable = _is_lossless(self._processor) and not any(
            map(re.compile(rb"[^ ] ").search, pieces)
        )
        super().__init__(np.array(list(map(len, pieces))) if is_cacheable else None)
        self._neighbours = {
            pair for piece in pieces for pair in pairwise(piece.decode(errors="ignore"))
        }

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        # A literal SPACE_MARK is read as a space, so token lengths no longer locate word boundaries. Bypass the cache.
        has_mark = pc.match_substring_regex(texts, SPACE_MARK)
        marked_ids, plain_ids = self._encode_whole(
            texts.filter(has_mark)
        ), super().encode(texts.filter(pc.invert(has_mark)))
        return (
            next(marked_ids if text_has_mark else plain_ids)
            for text_has_mark in has_mark.to_pylist()
        )

    def spellings(self) -> list[bytes]:
        token_ids = list(range(self._processor.get_piece_size()))
        pieces = zip(
            self._processor.id_to_piece(token_ids),
            self._processor.is_byte(token_ids),
            strict=True,
        )
        return [
            (
                bytes.fromhex(piece[len("<0x") : -1])
                if is_byte
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for piece, is_byte in pieces
        ]

    def separates(self, pair: str) -> bool:
        return tuple(pair.replace(SPACE_MARK, " ")) not in self._neighbours

    def _encode_whole(self, texts: pa.Array) -> Iterator[np.ndarray]:
        return (np.array(self._ids_of(text), TOKEN_ID) for text in texts.to_pylist())

    def _ids_of(self, text: str) -> list[int]:
        encode = self._processor.encode
        if not text.startswith(" "):
            return encode(NONCHARACTER + text)[len(encode(NONCHARACTER)) :]
        # The input may be a lone trailing space, and the model adds no dummy prefix to an empty string.
        return encode(text[1:]) or [self._processor.piece_to_id(SPACE_MARK)]


def split_at_token_boundaries(
    text: str, chunk_size: int, encoders: Sequence[WordwiseEncoder]
) -> Iterator[str]:
    """Split text into chunks that every encoder can encode independently.

    Each chunk ends at the first safe boundary at or after ``chunk_size`` characters, or at the end of the text.
    """

    @lru_cache(maxsize=2**16)
    def is_boundary(pair: str) -> bool:
        return all(encoder.separates(pair) for encoder in encoders)

    start = 0
    while start < len(text):
        end = next(
            (
                i
                for i in range(start + chunk_size, len(text))
                if is_boundary(text[i - 1 : i + 1])
            ),
            len(text),
        )
        yield text[start:end]
        start = end


def _is_lossless(processor: SentencePieceProcessor) -> bool:
    """Return whether the model has byte fallback and its normalization only adds a prefix space."""
    probe = "  " + "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)])) + "  "
    has_byte_fallback = processor.is_byte(processor.piece_to_id("<0xFF>"))
    return has_byte_fallback and processor.normalize(probe) == (" " + probe).replace(
        " ", SPACE_MARK
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether tokens reproduce the input bytes exactly and never cross a ``_find_word_starts`` boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and isinstance(model, models.BPE)
        and pre_tokenizer.use_regex
        and not (
            pre_tokenizer.add_prefix_space
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            " " in token.content or token.lstrip or token.rstrip
            for token in added_tokens
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Flag the byte offsets where a space follows a visible character. The pre-tokenizer always splits there."""
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    # The two-byte characters from U+00C0 to U+07FF are never whitespace either.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (data[1:] == ord(" ")) & is_visible[:-1]
    return is_word_start


def _to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    return (
        np.frombuffer(pa.concat_arrays([texts]).buffers()[2], np.uint8, offsets[-1]),
        offsets,
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
