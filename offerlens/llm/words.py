"""Words of whole texts and their hashes, for code that runs inside tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ODD = np.uint64(0x9E3779B97F4A7C15)
POWERS = np.cumprod(np.full(4096, ODD))
#: Bytes of a text that are hashed at a time.
PART = 1 << 20
GAP = re.compile(rb"[ \t\n\r\x0b\f]")
#: A random code for each byte, 0 for white space.
CODES = np.random.default_rng(5).integers(1, 1 << 64, 256, dtype=np.uint64)
CODES[list(b" \t\n\r\x0b\f")] = 0


def hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word between ASCII white space; the same in every process.

    A word's hash sums its bytes' codes, each times a power for its place.
    Long texts are read in parts, so memory stays within a few times ``PART``.
    """
    if len(text) <= PART:
        return hashed(np.frombuffer(text, np.uint8))
    parts, at = [], 0
    while at < len(text):
        gap = GAP.search(text, at + PART)
        until = gap.end() if gap else len(text)
        parts.append(hashed(np.frombuffer(text[at:until], np.uint8)))
        at = until
    return np.concatenate(parts)


def hashed(data: np.ndarray) -> np.ndarray:
    codes = CODES[data]
    inside = codes != 0
    first = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if len(data) and inside[0]:
        first = np.concatenate([[0], first])
    if not len(first):
        return np.zeros(0, np.uint64)
    length = np.diff(first, append=len(data))
    place = np.arange(first[0], len(data)) - np.repeat(first, length)
    longest = int(length.max())
    powers = POWERS if longest <= len(POWERS) else np.cumprod(np.full(longest, ODD))
    return mixed(np.add.reduceat(codes[first[0]:] * powers[place], first - first[0]))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values, so that their order is as good as random."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive words, by its first word."""
    n = max(0, len(word_hashes) - width + 1)
    out = word_hashes[:n].copy()
    for i in range(1, width):
        out *= ODD
        out += word_hashes[i:i + n]
    return mixed(out)


def repeated(values: np.ndarray) -> np.ndarray:
    """True for each value that occurs more than once."""
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    out = np.zeros(len(values), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def covered(starts: np.ndarray, width: int, n_words: int) -> np.ndarray:
    """True for each word inside a window that ``starts`` marks."""
    change = np.zeros(n_words + 1, np.int64)
    change[:len(starts)] += starts
    change[width:width + len(starts)] -= starts
    return np.cumsum(change[:n_words]) > 0


def free_name(name: str, taken: Iterable[str]) -> str:
    """``name``, with underscores after it until no column is called so."""
    while name in taken:
        name += "_"
    return name


def map_texts(docs: DataFrame, keys: dict[str, Column], text: Column, schema: str,
              compute: Callable[[list[bytes]], dict]) -> DataFrame:
    """Keys of every row beside what ``compute`` makes of its text.

    ``compute`` takes the texts of a batch as bytes (null: empty) and returns a
    list or array for each column of ``schema``.  Rows never wait for others.
    """
    name = free_name("text", keys)
    source = docs.select(*[c.alias(k) for k, c in keys.items()], F.coalesce(text.cast("binary"), F.lit(b"")).alias(name))
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(batch.column(name).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *[x if isinstance(x, pa.Array) else pa.array(x) for x in made.values()]],
                names=[*batch.schema.names[:-1], *made])

    return source.mapInArrow(run, f"{types}, {schema}")
