"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts, up to a few bytes long, with the bytes that followed them. A byte costs
its code length after the longest context that has met it; each longer context on the way there costs an escape. A
text is in the language whose statistics, frozen after training, encode it in the fewest bits.

Before that, texts are put in lower case and everything between letters becomes one space, so that digits, markup
and shouting say nothing about the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargaflow.llm.word_bpe import text_slices
from cargaflow.session import ship_package

#: Bytes in the longest context.
ORDER = 4
#: Texts of each language that are learnt from, about.
LEARNT_TEXTS = 1_000
#: Code lengths are whole numbers of this fraction of a bit, so that sums are exact in any order.
UNIT = 1 << 16
UNKNOWN = "und"
#: Positions whose costs are looked up at a time.
AT_ONCE = 1 << 19


@dataclass
class Level:
    """What is known of sequences of one length: a context and the byte after it."""

    sequences: np.ndarray
    costs: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


@dataclass
class Models:
    """Code lengths for all languages; the levels go from one byte without context to the longest context."""

    languages: list[str]
    levels: list[Level]

    def costs(self, keys: np.ndarray) -> np.ndarray:
        """A row for each key, the last ``len(levels)`` bytes as a number, with the last byte's cost in each language."""
        total = np.zeros((len(keys), len(self.languages)), np.int64)
        open_ = np.arange(len(keys))
        for n in range(len(self.levels), 0, -1):
            level, own = self.levels[n - 1], keys & np.uint64((1 << 8 * n) - 1)
            at, known = look_up(level.sequences, own)
            if n == len(self.levels):
                total[known] = level.costs[at[known]]
            else:
                total[open_[known]] += level.costs[at[known]]
            open_, own, keys = open_[~known], own[~known], keys[~known]
            at, known = look_up(level.contexts, own >> np.uint64(8))
            total[open_[known]] += level.escapes[at[known]]
        total[open_] += 8 * UNIT
        return total


def look_up(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def letters(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' letters as bytes, and where each text begins and ends there; ``order`` spaces stand before each."""
    plain = pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("").cast(pa.large_string())), r"\PL+", " ")
    before, between = (pa.scalar(x, pa.large_string()) for x in (" " * order, ""))
    plain = pc.binary_join_element_wise(before, plain, between)
    bounds = np.frombuffer(plain.buffers()[1], np.int64, plain.offset + len(plain) + 1)[plain.offset :]
    return np.frombuffer(plain.buffers()[2] or b"", np.uint8), bounds[:-1] + order, bounds[1:]


def sequences(data: np.ndarray, start: int, end: int, length: int) -> np.ndarray:
    """For each place from ``start`` to ``end``, the ``length`` bytes up to it as one number."""
    padded = np.r_[np.full(max(0, length - 1 - start), 32, np.uint8), data[max(0, start - length + 1) : end]]
    keys = np.zeros(end - start, np.uint64)
    for k in range(length):
        keys = keys << np.uint64(8) | padded[k : k + end - start]
    return keys


def learn(counts: dict[str, tuple[np.ndarray, np.ndarray]], order: int) -> Models:
    """Models from each language's sequences of ``order`` + 1 bytes and how often each occurs."""
    languages = sorted(counts)
    keys = np.unique(np.concatenate([counts[x][0] for x in languages] or [np.zeros(0, np.uint64)]))
    table = np.zeros((len(keys), len(languages)), np.int64)
    for column, language in enumerate(languages):
        table[np.searchsorted(keys, counts[language][0]), column] = counts[language][1]
    tables = []
    for n in range(order + 1, 0, -1):
        tables.append((keys, table))
        keys, into = np.unique(keys & np.uint64((1 << 8 * (n - 1)) - 1), return_inverse=True)
        shorter = np.zeros((len(keys), len(languages)), np.int64)
        np.add.at(shorter, into, table)
        table = shorter
    levels: list[Level] = []
    for n, (keys, table) in enumerate(reversed(tables), 1):
        contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
        met, different = np.zeros((2, len(contexts), len(languages)))
        np.add.at(met, of, table)
        np.add.at(different, of, table > 0)
        bits = lambda part, whole: np.where(part > 0, -np.log2(np.maximum(part, 1) / np.maximum(whole, 1)) * UNIT, 0).round().astype(np.int64)
        escapes = bits(different, met + different)
        lower = levels[-1].costs[np.searchsorted(levels[-1].sequences, keys & np.uint64((1 << 8 * (n - 1)) - 1))] if levels else 8 * UNIT
        costs = np.where(table > 0, bits(table, (met + different)[of]), escapes[of] + lower)
        levels.append(Level(keys, costs, contexts, escapes))
    return Models(languages, levels)


def train(docs: DataFrame, order: int = ORDER, texts: int = LEARNT_TEXTS) -> Models:
    """Learns from about ``texts`` whole texts of each language, chosen by a hash of ``doc_id``.

    Takes ``doc_id``, ``text`` and ``lang``; rows without text or language are left out. Texts of a language that has
    fewer all count.
    """
    ship_package(docs.sparkSession)
    known = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    shares = known.groupBy("lang").agg((F.lit(float(texts << 20)) / F.count("*")).alias("share"))
    drawn = known.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("share"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, AT_ONCE):
            for language in batch.column("lang").unique():
                data, starts, ends = letters(batch.filter(pc.equal(batch.column("lang"), language)).column("text"), order)
                for a, b in zip(starts.tolist(), ends.tolist()):
                    for start in range(a, b, AT_ONCE):
                        keys, n = np.unique(sequences(data, start, min(b, start + AT_ONCE), order + 1), return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array([language.as_py()] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(n)], ["lang", "sequence", "n"])

    found = drawn.select("lang", "text").mapInArrow(count, "lang string, sequence long, n long").groupBy("lang", "sequence").agg(F.sum("n").alias("n")).toArrow()
    counts = {}
    for language in found["lang"].unique().to_pylist():
        own = found.filter(pc.equal(found["lang"], language))
        counts[language] = own["sequence"].to_numpy().astype(np.uint64), own["n"].to_numpy()
    return learn(counts, order)


def code_lengths(models: Models, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's code length in every language, and whether it has a letter."""
    order = len(models.levels) - 1
    data, starts, ends = letters(texts, order)
    total = np.zeros((len(texts), len(models.languages)), np.int64)
    for a in range(0, len(data), AT_ONCE):
        b = min(len(data), a + AT_ONCE)
        upto = np.zeros((b - a + 1, len(models.languages)), np.int64)
        np.cumsum(models.costs(sequences(data, a, b, order + 1)), axis=0, out=upto[1:])
        total += upto[np.clip(ends, a, b) - a] - upto[np.clip(starts, a, b) - a]
    length = ends - starts
    return total, (length > 1) | (length == 1) & (data[np.minimum(starts, len(data) - 1)] != 32)


def identify_languages(docs: DataFrame, models: Models) -> DataFrame:
    """Adds ``lang_pred`` and ``score``, the language's probability against the others, all alike beforehand.

    Takes ``text``, whole; columns of the two names are replaced. A text that is null or has no letter gets ``und``
    and 0, as does every text if no language was learnt. Repeated rows get the same language; an empty table gives
    an empty one.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(*(f"`{c}`" for c in docs.columns if c not in ("lang_pred", "score")))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            names, score = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            if models.languages and batch.num_rows:
                total, lettered = code_lengths(models, batch.column("text"))
                best = total.argmin(axis=1)
                score = lettered / np.exp2((total.min(axis=1, keepdims=True) - total) / UNIT).sum(axis=1)
                names = [models.languages[k] if known else UNKNOWN for k, known in zip(best, lettered)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(score)], [*batch.schema.names, "lang_pred", "score"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "lang_pred string", "score double"])
    return docs.mapInArrow(identify, schema)
