"""A backtracking encoder and a decoder for SentencePiece BPE models.

A sequence of pieces is a valid BPE encoding if and only if re-encoding each adjacent pair from its
characters yields the same two pieces. So instead of running BPE merges over the whole text, the
encoder takes the longest Aho-Corasick match at each position, falls back to shorter pieces until
one is compatible with the previous piece, and backtracks if none is. A bitset of failed positions
keeps the running time linear.

The sentencepiece library is used to load the model file and apply its normalisation rules;
encoding and decoding are implemented here.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, sha2
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from cartomill.llm.corpus import slice_by_size
from cartomill.llm.workers import resident
from cartomill.session import ship_package

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
UNDECODABLE = re.compile("[\udc80-\udcff]")

BATCH_BYTES = 1 << 20
CACHED_CHUNKS = 1 << 18
CACHED_PAIRS = 1 << 18


def token_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of ids and text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return encode_texts(docs, and_decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_texts(
    docs: DataFrame,
    model_path: str | None = None,
    carry: Sequence[str] = ("doc_id",),
    and_decode: bool = False,
) -> DataFrame:
    """Encode each full text to token ``ids`` without BOS/EOS, passing through ``carry`` columns.

    ``model_path`` is the driver-local path of a BPE model with byte fallback, defaulting to the one
    in ``$TOKENIZER_DIR``. ``and_decode`` adds the ``decoded`` column from ``decode_ids``, computed
    in the same Python worker. Null and empty texts produce no ids. Row order is preserved, and
    duplicate rows and rows with a null ``doc_id`` are encoded like any other row.
    """
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(_read_model(model_path))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = resident(Encoder, broadcast_model.value)
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["utf8"]).to_numpy(), BATCH_BYTES
            ):
                ids = encoder.encode(batch["utf8"][row_slice].to_pylist())
                encoded = batch[row_slice].select(list(carry)).append_column("ids", ids)
                if and_decode:
                    decoded = resident(Decoder, broadcast_model.value).decode(ids)
                    encoded = encoded.append_column("decoded", decoded)
                yield encoded
                pa.default_memory_pool().release_unused()

    schema = StructType([docs.schema[name] for name in carry]).add(
        "ids", ArrayType(IntegerType())
    )
    utf8 = coalesce("text", lit("")).cast("binary").alias("utf8")
    return docs.select(*carry, utf8).mapInArrow(
        encode_batches, schema.add("decoded", "string") if and_decode else schema
    )


def decode_ids(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's token ids, returning ``doc_id``, ``ids`` and the ``decoded`` text.

    Null or empty id arrays decode to an empty string, control ids produce no text, and each invalid
    UTF-8 byte becomes U+FFFD. A null or out-of-range id is treated as the unknown piece.
    """
    ship_package(encoded.sparkSession)
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        _read_model(model_path)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = resident(Decoder, broadcast_model.value)
        for batch in batches:
            for row_slice in slice_by_size(
                4 * batch["ids"].value_lengths().to_numpy(), BATCH_BYTES
            ):
                yield batch[row_slice].append_column(
                    "decoded", decoder.decode(batch["ids"][row_slice])
                )

    ids = coalesce("ids", F.array()).cast("array<int>")
    return encoded.select(col("doc_id").cast("long"), ids.alias("ids")).mapInArrow(
        decode_batches, "doc_id long, ids array<int>, decoded string"
    )


class Encoder:
    """Backtracking BPE encoder. Pieces are stored with plain spaces instead of ``SPACE_MARKER``."""

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
        )
        self._ids = {
            processor.id_to_piece(i).replace(SPACE_MARKER, " "): i
            for i in range(len(processor))
            if not any(check(i) for check in special_token_checks)
        }
        self._scores = {piece: processor.get_score(i) for piece, i in self._ids.items()}
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]

        # A piece is never emitted if BPE merges cannot produce it from its own characters.
        reachable = {p for p in self._ids if len(p) > 1 and self._merge(p) == [p]}
        self._automaton = ahocorasick.Automaton()
        self._shorter = {}
        self._inside_piece = np.zeros((256, 256), bool)
        self._inside_piece[:, 0x80:0xC0] = True
        for piece in reachable:
            self._automaton.add_word(piece, (len(piece) - 1, piece))
            prefixes = (piece[:end] for end in range(len(piece) - 1, 1, -1))
            self._shorter[piece] = next(
                (p for p in prefixes if p in reachable), piece[0]
            )
            for byte_pair in pairwise(piece.encode()):
                self._inside_piece[byte_pair] = True
        self._automaton.make_automaton()

        self._known_chunks = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        self._known_pairs = defaultdict(dict)
        self._n_known_pairs = 0

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text to token ids.

        No merge can join two bytes that are never adjacent within a piece, so texts are split at
        those boundaries into chunks (mostly words), and each distinct chunk is encoded once.
        """
        texts = [
            self._processor.normalize(t).replace(SPACE_MARKER.encode(), b" ")
            for t in texts
        ]
        text_offsets = np.cumsum([0, *map(len, texts)])
        data = np.frombuffer(b"".join(texts), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inside_piece[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        ).dictionary_encode()

        ids = self._chunk_ids(chunks.dictionary).take(chunks.indices)
        first_chunk_indices = np.searchsorted(chunk_offsets, text_offsets)
        return pa.ListArray.from_arrays(
            ids.offsets.take(first_chunk_indices), ids.values
        )

    def _chunk_ids(self, chunks: pa.LargeStringArray) -> pa.ListArray:
        """Return the token ids of distinct chunks, using a compact Arrow-backed LRU cache."""
        new_chunks = chunks.filter(pc.invert(pc.is_in(chunks, self._known_chunks)))
        packed = list(map(self._encode_chunk, new_chunks.to_pylist()))
        new_ids = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, packed)]) // 4,
            np.frombuffer(b"".join(packed), np.int32),
        )
        all_chunks = pa.concat_arrays([self._known_chunks, new_chunks])
        all_ids = pa.concat_arrays([self._known_ids, new_ids])

        # The stable sort puts the requested chunks first, in input order, then other cached chunks.
        order = pc.sort_indices(pc.index_in(all_chunks, chunks))
        recent = order[:CACHED_CHUNKS]
        self._known_chunks, self._known_ids = all_chunks.take(recent), all_ids.take(
            recent
        )
        return all_ids.take(order[: len(chunks)])

    def _encode_chunk(self, chunk: str) -> bytes:
        """Encode one chunk and return its token ids packed as 32-bit integers."""
        # Matches are ordered by end position, so the last match for a given start is the longest.
        longest_matches = list(chunk)
        for last_index, (offset, piece) in self._automaton.iter(chunk):
            longest_matches[last_index - offset] = piece

        size = len(chunk)
        fallbacks = self._shorter
        is_compatible = self._compatible
        failed_positions = bytearray(size // 8 + 1)
        pieces, start, piece = [], 0, longest_matches[0]
        while True:
            end = start + len(piece)
            if not failed_positions[end >> 3] >> (end & 7) & 1 and (
                not pieces or is_compatible(pieces[-1], piece)
            ):
                pieces.append(piece)
                if end == size:
                    break
                start, piece = end, longest_matches[end]
            elif piece in fallbacks:
                piece = fallbacks[piece]
            else:
                failed_positions[start >> 3] |= 1 << (start & 7)
                piece = pieces.pop()
                start -= len(piece)

        ids = array("i")
        for piece in pieces:
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids.tobytes()

    def _compatible(self, left: str, right: str) -> bool:
        """Check whether re-encoding two adjacent pieces yields the same two pieces."""
        result = self._known_pairs[left].get(right)
        if result is None:
            if self._n_known_pairs == CACHED_PAIRS:
                self._known_pairs, self._n_known_pairs = defaultdict(dict), 0
            result = self._known_pairs[left][right] = self._merge(left + right) == [
                left,
                right,
            ]
            self._n_known_pairs += 1
        return result

    def _merge(self, text: str) -> list[str]:
        """Apply naive BPE to a short string: highest-scoring pair first, leftmost on ties."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(parts)]
            best_score = max(scores)
            if best_score == -math.inf:
                break
            pos = scores.index(best_score)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts


class Decoder:
    """Decodes the token ids of a SentencePiece model to text."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        pieces = [processor.id_to_piece(i) for i in range(len(processor))]
        self._unknown = processor.unk_id()
        self._is_control = np.array(
            [processor.is_control(i) for i in range(len(pieces))]
        )
        self._bytes = np.empty(len(pieces), object)
        for i, piece in enumerate(pieces):
            if processor.is_byte(i):
                self._bytes[i] = bytes.fromhex(piece[3:5])
            elif self._is_control[i] or i == self._unknown:
                self._bytes[i] = processor.decode([i]).encode()
            else:
                self._bytes[i] = piece.replace(SPACE_MARKER, " ").encode()
        adds_dummy_prefix = processor.normalize("a").startswith(SPACE_MARKER)
        self._has_added_space = [
            adds_dummy_prefix and piece[0] == SPACE_MARKER for piece in pieces
        ]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._bytes)), ids, self._unknown)
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        return pa.array(
            [self._text(ids[start:end]) for start, end in pairwise(offsets)],
            pa.string(),
        )

    def _text(self, ids: np.ndarray) -> str:
        is_control = self._is_control[ids]
        if is_control.all():
            return ""
        # Decode each segment separately, since a multi-byte character cannot span a control id.
        text = "".join(
            b"".join(self._bytes[segment].tolist()).decode(errors="surrogateescape")
            for segment in np.split(ids, np.flatnonzero(is_control))
        )
        has_dummy_prefix = self._has_added_space[ids[is_control.argmin()]]
        return UNDECODABLE.sub("�", text[1:] if has_dummy_prefix else text)


def _read_model(path: str | None) -> bytes:
    model = Path(path or Path(os.environ["TOKENIZER_DIR"], MODEL_FILE)).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    if not processor.is_byte(processor.piece_to_id("<0x00>")):
        raise ValueError("Only models with byte fallback are supported.")
    return model
