"""A common interface to byte-level and SentencePiece tokenizers: token IDs and their bytes.

Neither tokenizer type merges a word with the following space. Texts are therefore split into
words, each with its leading space, and only words missing from the worker's cache are tokenized.
"""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cartomill.llm.corpus import slice_by_size

SPACE_MARKER = "▁"

# Maximum total size, in bytes, of the words whose token IDs a worker caches.
WORD_CACHE_BYTES = 4 << 20

# The tokenizer libraries use about 100x their input size in memory, so keep batches small.
_TOKENIZER_BATCH_BYTES = 1 << 14

# Byte-level vocabularies map these bytes to the same code point, and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Lookup table of the leading bytes of all UTF-8 whitespace characters.
_MAYBE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class TokenizerFile(NamedTuple):
    """A serialized tokenizer that can be sent to workers."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """Read and validate a ``.json`` or ``.model`` file.

        A bare filename is resolved against ``$TOKENIZER_DIR``.
        """
        file_path = (
            Path(path)
            if os.path.dirname(path)
            else Path(os.environ["TOKENIZER_DIR"], path)
        )
        file = cls(file_path.suffix, file_path.read_bytes())
        file.vocabulary()
        return file

    def vocabulary(self) -> Vocabulary:
        """Deserialize the tokenizer into a ``Vocabulary``."""
        return (ByteLevelVocabulary if self.suffix == ".json" else PieceVocabulary)(
            self.content
        )


class Vocabulary(ABC):
    """A tokenizer with a mapping from token IDs to bytes."""

    def __init__(self, token_bytes: list[bytes]):
        self.token_bytes = pa.array(token_bytes, pa.binary())
        self.token_sizes = pc.binary_length(self.token_bytes).to_numpy()

    def spell(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token IDs to its concatenated bytes."""
        tokens = pa.ListArray.from_arrays(
            ids.offsets, self.token_bytes.take(ids.values)
        )
        return pc.binary_join(tokens, b"")

    @abstractmethod
    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode space-prefixed words as token IDs, without adding special tokens."""


class ByteLevelVocabulary(Vocabulary):
    """A byte-level BPE tokenizer from the ``tokenizers`` library, with the standard split regex."""

    def __init__(self, content: bytes):
        self._tokenizer = tokenizer = Tokenizer.from_buffer(content)
        splitter = tokenizer.pre_tokenizer
        added = tokenizer.get_added_tokens_decoder().values()
        if not isinstance(splitter, ByteLevel) or not splitter.use_regex:
            raise ValueError(
                "Only byte-level tokenizers with the standard split are supported."
            )
        if tokenizer.normalizer is not None or not all(
            token.special for token in added
        ):
            raise ValueError("Normalizers and added ordinary tokens are not supported.")
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()

        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
        char_to_byte = dict(enumerate(non_printable, 0x100))
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        super().__init__(
            [t.translate(char_to_byte).encode("latin-1", "replace") for t in tokens]
        )

    def encode_words(self, words: list[str]) -> pa.ListArray:
        [encoded] = self._tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, np.int32)
        byte_offsets = np.cumsum([0, *(len(word.encode()) for word in words)])
        offsets = np.searchsorted(
            np.cumsum(self.token_sizes[ids]), byte_offsets, side="right"
        )
        return pa.ListArray.from_arrays(offsets, ids)


class PieceVocabulary(Vocabulary):
    """A SentencePiece tokenizer. The model adds the leading space to its input itself."""

    def __init__(self, content: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=content)
        pieces = [
            processor.id_to_piece(i).replace(SPACE_MARKER, " ")
            for i in range(len(processor))
        ]
        if any(re.search("[^ ] ", piece) for piece in pieces):
            raise ValueError(
                "Models whose pieces span several words are not supported."
            )
        super().__init__(
            [
                bytes.fromhex(piece[3:5]) if processor.is_byte(i) else piece.encode()
                for i, piece in enumerate(pieces)
            ]
        )

    def encode_words(self, words: list[str]) -> pa.ListArray:
        ids = self._processor.encode([word[1:] for word in words], num_threads=1)
        flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)]), flat_ids)


class WordCache:
    """A cache of words and their token IDs per vocabulary, stored as compact Arrow columns."""

    def __init__(self, files: tuple[TokenizerFile, ...]):
        self.vocabularies = [file.vocabulary() for file in files]
        self._known = self._learn(pa.array([b" "], pa.large_binary()))
        self._n_uses = np.zeros(1)

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """Prefix each UTF-8 text with a space and return its token IDs for each vocabulary.

        A text gets no tokens if it is empty or does not round-trip exactly in every vocabulary.
        """
        words, offsets = _split_words(texts)
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays(
            [self._known["word"], words]
        ).dictionary_encode()
        word_indices = dict_encoded.indices[n_cached:].to_numpy()
        cache = self._known
        if len(dict_encoded.dictionary) > n_cached:
            cache = pa.concat_batches(
                [cache, self._learn(dict_encoded.dictionary[n_cached:])]
            )
        self._remember(cache, word_indices)

        is_exact = cache["is_exact"].to_numpy(zero_copy_only=False)
        has_tokens = np.logical_and.reduceat(is_exact[word_indices], offsets[:-1])
        word_indices = word_indices[np.repeat(has_tokens, np.diff(offsets))]
        offsets = np.concatenate([[0], np.cumsum(np.diff(offsets) * has_tokens)])
        per_word = (ids.take(word_indices) for ids in cache.columns[2:])
        return [
            pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)
            for ids in per_word
        ]

    def _learn(self, words: pa.Array) -> pa.RecordBatch:
        batches = []
        for rows in slice_by_size(
            pc.binary_length(words).to_numpy(), _TOKENIZER_BATCH_BYTES
        ):
            decoded = [
                word.decode(errors="replace") for word in words[rows].to_numpy(False)
            ]
            columns = {"word": words[rows], "is_exact": pa.repeat(True, len(decoded))}
            for i, vocabulary in enumerate(self.vocabularies):
                columns[f"ids_{i}"] = ids = vocabulary.encode_words(decoded)
                round_trips = pc.equal(vocabulary.spell(ids), words[rows])
                columns["is_exact"] = pc.and_(columns["is_exact"], round_trips)
            batches.append(pa.record_batch(columns))
        return pa.concat_batches(batches)

    def _remember(self, cache: pa.RecordBatch, word_indices: np.ndarray) -> None:
        """Update the cache and its usage counts.

        On overflow, shrink to half capacity, keeping the words with the most recent uses per byte.
        """
        n_uses = np.bincount(word_indices, minlength=len(cache)).astype(float)
        n_uses[: len(self._n_uses)] += self._n_uses
        sizes = pc.binary_length(cache["word"]).to_numpy()
        if sizes.sum() > WORD_CACHE_BYTES:
            order = np.argsort(-n_uses / sizes, kind="stable")
            retained_indices = order[np.cumsum(sizes[order]) <= WORD_CACHE_BYTES // 2]
            cache = cache.take(retained_indices)
            n_uses = n_uses[retained_indices] / 2
        self._known, self._n_uses = cache, n_uses


@lru_cache(maxsize=1)
def lexicon_of(files: tuple[TokenizerFile, ...]) -> WordCache:
    """Return this Python worker's word cache, reusing its vocabularies and words across tasks."""
    return WordCache(files)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prefix each text with a space and split before each single space that precedes a word.

    Returns a flat array of the words in order, and each text's offsets into that array.
    """
    data = np.frombuffer(b" " + b" ".join(texts.to_pylist()), np.uint8)
    text_offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(texts).to_numpy() + 1)]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (
        (data[:-2] != 0x20) & (data[1:-1] == 0x20) & ~_MAYBE_WHITESPACE[data[2:]]
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return words, np.searchsorted(word_offsets, text_offsets)
