"""Language identification by cross-parsing entropy (Ziv and Merhav 1993).

A suffix automaton recognises all substrings of a language's reference text. A document is split
greedily into the longest phrases that the automaton accepts. The phrase count times the log of the
reference length estimates the cross entropy, and the language with the lowest estimate is chosen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    crc32,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    when,
    xxhash64,
)

from cartomill.execution import materialize_with_metrics
from cartomill.llm.corpus import slice_by_size
from cartomill.session import ship_package

UNDETERMINED = "und"
PASSAGE_CHARS = 512

# Texts are split into lanes of this many bytes, and parsing is vectorized over thousands of lanes.
LANE_BYTES = 256
BATCH_BYTES = 2 << 20

# Pads the last lane of a text. UTF-8 never uses this byte, so no automaton accepts it.
PADDING = b"\xff"


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton whose transitions are interleaved in one array.

    A state is an offset into ``table``, and the start state is 0. State s accepts byte b if the
    low byte of ``table[s + b]`` is b; the remaining bits then hold the next state.
    """

    lang: str
    reference_bytes: int
    table: np.ndarray


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict the language of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    automata = fit_languages(docs.filter(~held_out))
    return identify_languages(docs, automata).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def fit_languages(
    labelled_docs: DataFrame,
    passages_per_language: int = 512,
    max_model_bytes: int = 256 << 20,
) -> list[SuffixAutomaton]:
    """Build one automaton per ``lang``, each in a separate task.

    Each reference text has at most ``passages_per_language`` passages of 512 characters, sampled
    uniformly from all text in that language. Rows without a language or without letters are
    ignored. The automata are broadcast later, so exceeding ``max_model_bytes`` in total raises
    ``ValueError``. An automaton takes about 6 kB per passage, so the defaults allow about 85
    languages, or 340 with 128 passages each.
    """
    ship_package(labelled_docs.sparkSession)
    passages = regexp_extract_all("text", lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    sample_window = Window.partitionBy("lang").orderBy("draw", "passage")
    automata, metrics = materialize_with_metrics(
        labelled_docs.filter(col("lang").isNotNull())
        .select("doc_id", "lang", posexplode(passages).alias("position", "passage"))
        .filter(col("passage").rlike(r"\p{L}"))
        .select("lang", "passage", xxhash64("doc_id", "position").alias("draw"))
        .withColumn("rank", row_number().over(sample_window))
        .filter(col("rank") <= passages_per_language)
        .select("lang", _normalize_text(col("passage")).alias("letters"))
        .groupBy("lang")
        .applyInArrow(
            _build_automaton, "lang string, reference_bytes long, table binary"
        ),
        n_bytes=F.sum(octet_length("table")),
    )
    if (metrics["n_bytes"] or 0) > max_model_bytes:
        raise ValueError(
            f"The automata take {metrics['n_bytes']} bytes; sample fewer passages."
        )
    return [
        SuffixAutomaton(lang, reference_bytes, np.frombuffer(table, np.uint32))
        for lang, reference_bytes, table in sorted(automata.collect())
    ]


def identify_languages(docs: DataFrame, automata: list[SuffixAutomaton]) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a confidence ``score`` from 0 to 1 for each row's text.

    Texts are never truncated. The result is ``und`` with score 0 if the text is null or has no
    letters, or if ``automata`` is empty. Ties go to the language that sorts first. Duplicate rows
    and null ids are processed normally, other columns are ignored regardless of name, and empty
    input produces empty output.
    """
    ship_package(docs.sparkSession)
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(automata)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return _predict(texts, broadcast_automata.value)

    normalized = when(
        col("text").rlike(r"\p{L}"), _normalize_text(col("text"))
    ).otherwise(lit(b""))
    return docs.select("doc_id", predict(normalized).alias("best")).select(
        "doc_id", "best.*"
    )


def _normalize_text(text: Column) -> Column:
    """Return the lowercased words as UTF-8 bytes, separated and surrounded by single spaces."""
    padded = concat(lit(" "), lower(text), lit(" "))
    return regexp_replace(padded, r"[^\p{L}\p{M}]+", " ").cast("binary")


def _build_automaton(sample: pa.Table) -> pa.Table:
    """Build a suffix automaton online (Blumer et al. 1985) from a language's distinct passages."""
    reference = b"".join(sorted(set(sample["letters"].to_pylist())))
    edges = [{}]
    suffix_link = [-1]
    depth = [0]
    last = 0
    for byte in reference:
        state, last = last, len(edges)
        edges.append({})
        suffix_link.append(0)
        depth.append(depth[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        next_state = suffix_link[last] = edges[state][byte]
        if depth[next_state] > depth[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[next_state]))
            suffix_link.append(suffix_link[next_state])
            depth.append(depth[state] + 1)
            suffix_link[next_state] = suffix_link[last] = clone
            while state >= 0 and edges[state].get(byte) == next_state:
                edges[state][byte] = clone
                state = suffix_link[state]
    return pa.table(
        {
            "lang": sample["lang"][:1],
            "reference_bytes": [len(reference)],
            "table": [_pack_transitions(edges).tobytes()],
        }
    )


def _pack_transitions(edges: list[dict[int, int]]) -> np.ndarray:
    """Pack transitions into one array, placing each state at the next collision-free offset."""
    offsets, offset, occupied_mask = [], 0, 0
    for transitions in edges:
        required_mask = sum(1 << byte for byte in transitions)
        while occupied_mask & required_mask:
            offset = offset + 1
            occupied_mask = occupied_mask >> 1
        offsets.append(offset)
        offset = offset + 1
        occupied_mask = (occupied_mask | required_mask) >> 1
    table = np.zeros(offset + 256, np.uint32)
    for start, transitions in zip(offsets, edges, strict=True):
        for byte, target in transitions.items():
            table[start + byte] = offsets[target] << 8 | byte
    return table


def _predict(texts: pa.Array, automata: list[SuffixAutomaton]) -> pa.StructArray:
    sizes = pc.binary_length(texts).to_numpy()
    labels = np.array([automaton.lang for automaton in automata], object)
    langs = np.full(len(sizes), UNDETERMINED, object)
    scores = np.zeros(len(sizes))
    if automata:
        bits = np.log2([automaton.reference_bytes for automaton in automata])
        for chunk in slice_by_size(sizes + LANE_BYTES, BATCH_BYTES):
            costs = (
                count_phrases(texts[chunk].to_pylist(), automata) * bits / bits.max()
            )
            langs[chunk] = labels[costs.argmin(axis=1)]
            scores[chunk] = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(
                axis=1
            )
        langs[sizes == 0], scores[sizes == 0] = UNDETERMINED, 0.0
    return pa.StructArray.from_arrays(
        [pa.array(langs, pa.string()), pa.array(scores)], ["lang_pred", "score"]
    )


def count_phrases(texts: list[bytes], automata: list[SuffixAutomaton]) -> np.ndarray:
    """Count the greedy longest-match phrases for each text (row) and language (column)."""
    sizes = np.array([len(text) for text in texts])
    n_lanes = sizes // LANE_BYTES + 1
    padded = b"".join(
        text.ljust(lanes * LANE_BYTES, PADDING)
        for text, lanes in zip(texts, n_lanes, strict=True)
    )
    lane_matrix = np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T.copy()

    phrase_counts = np.empty((len(texts), len(automata)))
    for column, automaton in enumerate(automata):
        n_breaks = np.add.reduceat(
            _count_phrase_breaks(lane_matrix, automaton.table),
            np.cumsum(n_lanes) - n_lanes,
        )
        phrase_counts[:, column] = 1 + n_breaks - (n_lanes * LANE_BYTES - sizes)
    return phrase_counts


def _count_phrase_breaks(lane_matrix: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Count the phrase boundaries in each lane, starting from the previous lane's end state.

    Greedy parses converge quickly, so the tail of the previous lane usually predicts that state.
    Mispredicted lanes are reparsed, first in a few vectorized passes and then sequentially.
    """
    root_slots = table[:256]
    restart_states = np.where(
        root_slots & 255 == np.arange(256), root_slots >> 8, 0
    ).astype(np.uint32)

    def parse(lanes: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        breaks = np.zeros(len(states), np.int32)
        for byte in lanes:
            slots = table.take(states + byte)
            break_mask = slots.astype(np.uint8) != byte
            states = np.where(break_mask, restart_states.take(byte), slots >> 8)
            breaks += break_mask
        return states, breaks

    predicted_states, _ = parse(
        lane_matrix[-LANE_BYTES // 8 :], np.zeros(lane_matrix.shape[1], np.uint32)
    )
    start_states = np.roll(predicted_states, 1)
    end_states, breaks = parse(lane_matrix, start_states)
    for _ in range(2):
        if len(mispredicted := np.flatnonzero(start_states != np.roll(end_states, 1))):
            start_states[mispredicted] = end_states[mispredicted - 1]
            end_states[mispredicted], breaks[mispredicted] = parse(
                lane_matrix.take(mispredicted, axis=1), start_states[mispredicted]
            )

    slots = memoryview(table)
    restarts = restart_states.tolist()
    for lane in np.flatnonzero(start_states != np.roll(end_states, 1)):
        while lane < len(end_states) and start_states[lane] != end_states[lane - 1]:
            state, n_breaks = int(end_states[lane - 1]), 0
            start_states[lane] = state
            for byte in lane_matrix[:, lane].tolist():
                slot = slots[state + byte]
                is_break = slot & 255 != byte
                state = restarts[byte] if is_break else slot >> 8
                n_breaks = n_breaks + is_break
            end_states[lane], breaks[lane], lane = state, n_breaks, lane + 1
    return breaks
