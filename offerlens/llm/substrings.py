"""Removal of passages that an earlier document holds, by parsing each document against those documents.

This is relative Lempel-Ziv parsing.  A document is cut greedily into factors:
a factor runs on in one reference document for as long as their words agree.
Factors of at least ``width`` words are duplicate spans, and so is each window
of ``width`` words at their borders that some earlier document holds.

Any earlier document can be a reference.  Equal passages share an anchor, the
smallest hash of a few words in reach, so a stretch of text is parsed only
against documents that hold one of its anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm.storage import saved
from offerlens.llm.words import covered, free_name, hashes, mixed, windows

#: Documents whose keys are compared before they are sent.
TOGETHER = 2048
#: Windows without an anchor of a reference that a stretch sent to it may hold in a row.
GAP = 64
ASKED = "doc_id bigint, key bigint, route bigint, held_in bigint"
STRETCHES = "reference bigint, doc_id bigint, text_key bigint, first_word bigint, words binary"
FACTORS = "doc_id bigint, text_key bigint, first_word bigint, n_words bigint, reference bigint, reference_word bigint"
SPANS = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64())]))


def window_anchors(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """The anchor of each window of ``width`` words: the smallest hash of half as many words inside it.

    Shorter anchors would be fewer, but unrelated documents share more of them by chance.
    """
    short = (width + 1) // 2
    out, reach, full = windows(word_hashes, short), 1, width - short + 1
    while reach < full:
        step = min(reach, full - reach)
        out = np.minimum(out[:max(0, len(out) - step)], out[step:])
        reach += step
    return out


def questions(doc_ids: np.ndarray, keys: list[np.ndarray]) -> pa.RecordBatch:
    """A row for each document and key, with what the documents at hand already tell.

    ``held_in`` is the smallest of them that has the key, if several do.  Only
    that one has to ask the rest of the corpus; it goes where the key leads.
    The others go anywhere, so a key of many documents sends few rows to one place.
    """
    doc = np.repeat(doc_ids, [len(k) for k in keys])
    key = np.concatenate([np.zeros(0, np.uint64), *keys])
    order = np.lexsort((doc, key))
    doc, key = doc[order], key[order]
    new_key = np.ones(len(key), bool)
    new_key[1:] = key[1:] != key[:-1]
    new = new_key.copy()
    new[1:] |= doc[1:] != doc[:-1]
    smallest = np.maximum.accumulate(np.where(new_key, np.arange(len(key)), 0))
    asks = doc == doc[smallest]
    route = np.where(asks, key, mixed(key + mixed(doc.astype(np.uint64))))
    alone = asks.copy()
    alone[smallest[~asks]] = False
    # By document, and without keys that the route tells, rows take less room in a shuffle.
    new = np.flatnonzero(new)
    new = new[np.argsort(doc[new], kind="stable")]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[new]), pa.array(key[new].view(np.int64), mask=asks[new]), pa.array(route[new].view(np.int64)),
         pa.array(doc[smallest[new]], mask=alone[new])], names=["doc_id", "key", "route", "held_in"])


def ask(texts: DataFrame, keys: Callable[..., np.ndarray]) -> DataFrame:
    """Each document's ``key`` values that another document has too, and the ``holder``: an earlier one, or itself.

    ``keys`` takes a text and the lists in the columns after ``doc_id`` and ``text``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                here = [(row[0], keys(*row[1:])) for row in rows(batch.slice(at, TOGETHER)) if row[0] is not None and row[1]]
                yield questions(np.array([i for i, _ in here], np.int64), [k for _, k in here])

    same = Window.partitionBy("route")
    first, last = F.min("doc_id").over(same), F.max("doc_id").over(same)
    return texts.mapInArrow(run, ASKED).withColumn("first", first).withColumn("last", last) \
        .where("held_in IS NOT NULL OR first != last") \
        .select("doc_id", F.coalesce("key", "route").alias("key"), F.least("first", "held_in").alias("holder"))


def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Id, text and the lists of numbers in the other columns, row by row."""
    return zip(*[c.to_pylist() for c in batch.columns[:2]], *[list_values(c) for c in batch.columns[2:]], strict=True)


def list_values(column: pa.ListArray) -> list[np.ndarray]:
    """The lists of a column as numbers; a null list is empty."""
    values, ends = column.values.to_numpy(), column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def places(values: np.ndarray, some: np.ndarray) -> np.ndarray:
    """For each value its first place in ``some``, which is sorted, or -1."""
    if not len(some) or not len(values):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(some, values), len(some) - 1)
    return np.where(some[at] == values, at, -1)


def text_key(words: np.ndarray) -> int:
    """A number for a text's words, as rows with different texts may share a doc_id."""
    return int(np.bitwise_xor.reduce(mixed(words + np.arange(len(words), dtype=np.uint64)), initial=0).view(np.int64))


def stretches(doc_id: int, text: bytes, anchors: np.ndarray, holders: np.ndarray, width: int) -> list[tuple]:
    """The parts of a text that may stand elsewhere: to itself as a reference, and to the earlier holders of its anchors."""
    if not len(anchors):
        return []
    words = hashes(text)
    order = np.argsort(anchors.view(np.uint64))
    found = places(window_anchors(words, width), anchors.view(np.uint64)[order])
    near = np.flatnonzero(found >= 0)
    if not len(near):
        return []
    holder = holders[order][found[near]]
    earlier = holder < doc_id
    # Sorted by holder, then by place; the document's own part comes last.
    to = np.concatenate([holder[earlier], np.full(len(near), doc_id)])
    at = np.concatenate([near[earlier], near])
    by = np.lexsort((at, to))
    to, at = to[by], at[by]
    ends = np.flatnonzero(np.append((to[1:] != to[:-1]) | (at[1:] - at[:-1] > np.where(to[1:] < doc_id, GAP, 1)), True))
    begins = np.concatenate([[0], ends[:-1] + 1])
    key = text_key(words)
    return [(int(to[b]), doc_id, key, int(at[b]), words[at[b]:at[e] + width].tobytes())
            for b, e in zip(begins, ends, strict=True)]


class Reference:
    """The stretches of one document, indexed by their windows."""

    def __init__(self, parts: list[tuple[int, np.ndarray]], width: int):
        self.parts, self.width = parts, width
        keys = [windows(words, width) for _, words in parts]
        part = np.repeat(np.arange(len(parts)), [len(k) for k in keys])
        place = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(k)) for k in keys]])
        self.keys, first = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_index=True)
        self.part, self.place = part[first], place[first]

    def factors(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """First word, length and place in the reference of each factor, from left to right.

        A factor starts at the first window that the reference holds and no
        factor covers, so windows across a border are checked too.
        """
        found = places(windows(words, self.width), self.keys)
        starts, at = np.flatnonzero(found >= 0), 0
        while at < len(starts):
            first = int(starts[at])
            begin, other = self.parts[self.part[found[first]]]
            place = int(self.place[found[first]])
            length = agreeing(words[first:], other[place:])
            yield first, length, begin + place
            at = int(np.searchsorted(starts, first + max(1, length - self.width + 1)))


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many values agree from the start."""
    at, step, most = 0, 64, min(len(a), len(b))
    while at < most:
        until = min(most, at + step)
        differ = a[at:until] != b[at:until]
        if differ.any():
            return at + int(differ.argmax())
        at, step = until, 2 * step
    return most


def parsed(sorted_stretches: DataFrame, width: int) -> DataFrame:
    """The factors of all stretches; each partition holds a reference's own ones before those of later documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, index = None, [], None
        for batch in batches:
            out = []
            for to, doc_id, key, first, data in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if to != current:
                    current, parts, index = to, [], None
                words = np.frombuffer(data, np.uint64)
                if doc_id == to:
                    parts.append((first, words))
                    continue
                index = index or Reference(parts, width)
                out += [(doc_id, key, first + at, n, to, place) for at, n, place in index.factors(words)]
            columns = np.array(out, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=names)

    names = [f.split()[0] for f in FACTORS.split(", ")]
    return sorted_stretches.mapInArrow(run, FACTORS)


def marked(firsts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """True for each of ``n`` places in one of the ranges."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, firsts, 1)
    np.add.at(change, firsts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def cut(text: bytes, factors: tuple[np.ndarray, ...], repeated: np.ndarray, width: int) -> tuple[bytes, int, list[dict]]:
    """The text without its duplicate spans, the number of its words, and the spans as word ranges.

    A text that loses words keeps its line breaks, with single spaces between words.
    """
    words = hashes(text)
    n = len(words)
    if not len(repeated) and not len(factors[0]):
        return text, n, []
    keys, firsts, lengths = factors
    own = keys == text_key(words)
    gone = marked(firsts[own], lengths[own], n)
    if len(repeated):
        gone |= covered(places(windows(words, width), np.sort(repeated.view(np.uint64))) >= 0, width, n)
    if not gone.any():
        return text, n, []
    borders = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
    spans = [{"first_word": int(a), "last_word": int(b) - 1} for a, b in borders.reshape(-1, 2)]
    kept = ~gone
    lines, at = [], 0
    for line in text.split(b"\n"):
        own = line.split()
        left = [w for w, k in zip(own, kept[at:at + len(own)], strict=True) if k]
        at += len(own)
        if left or not own:
            lines.append(b" ".join(left))
    return b"\n".join(lines), n, spans


def shared_anchors(texts: DataFrame, width: int) -> DataFrame:
    """Lists of the ``anchors`` that each document shares with others, and of their ``holders``."""
    def anchors(text: bytes) -> np.ndarray:
        return np.unique(window_anchors(hashes(text), width))

    pairs = ask(texts, anchors).groupBy("doc_id").agg(F.collect_list(F.struct("key", "holder")).alias("pairs"))
    return pairs.select("doc_id", F.col("pairs.key").alias("anchors"), F.col("pairs.holder").alias("holders"))


def factors(texts: DataFrame, anchors: DataFrame, width: int) -> DataFrame:
    """The factors of ``width`` words or more of each text, and where in which earlier document they stand.

    A reference's stretches are read once and indexed; those of later documents
    stream past.  Of documents that are read together only the first goes to a
    far reference, the others go to it, so no reference draws many.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                made = [x for row in rows(batch.slice(at, TOGETHER)) if row[1] for x in stretches(*row, width)]
                columns = list(zip(*made, strict=True)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array(c, pa.int64()) for c in columns[:4]], pa.array(columns[4], pa.binary())], names=names)

    names = [f.split()[0] for f in STRETCHES.split(", ")]
    sent = beside(texts, anchors).where("anchors IS NOT NULL").mapInArrow(run, STRETCHES)
    return parsed(sent.repartition("reference").sortWithinPartitions("reference", "doc_id", "text_key", "first_word"), width)


def beside(texts: DataFrame, *lists: DataFrame) -> DataFrame:
    """The texts with the lists of their doc_id, which are null where there are none.

    Always an outer join from the same side, so that Spark shuffles the texts once for all of them.
    """
    for found in lists:
        own = free_name("found_in", [*texts.columns, *found.columns])
        texts = texts.join(found.withColumnRenamed("doc_id", own), F.col("doc_id") == F.col(own), "left").drop(own)
    return texts


def without_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """The documents without passages of ``width`` words or more that a document with a smaller id holds.

    ``text`` is what stays; ``n_words`` counts the words before and ``spans``
    lists the removed ranges; where ``docs`` has such a column, the new one gets
    an underscore after its name.  Other columns stay as they are.  All passages
    are judged on the input.  Repeats inside one document, or between rows with
    the same id, stay.  Rows without an id take no part and keep their text; a
    null text stays null, and has no words.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    anchors = saved(shared_anchors(texts, width), "anchors")
    found = saved(factors(texts, anchors, width), "factors").groupBy("doc_id").agg(
        F.collect_list(F.struct("text_key", "first_word", "n_words")).alias("found")).select(
        "doc_id", *[F.col(f"found.{c}").alias(free_name(c, docs.columns)) for c in ("text_key", "first_word", "n_words")])

    def left_over(text: bytes, shared: np.ndarray, *parsed_as: np.ndarray) -> np.ndarray:
        """Windows that may stand elsewhere and that no factor holds whole.

        The first document with a window has it in no factor, so it is here to be found.
        """
        if not len(shared):
            return np.zeros(0, np.uint64)
        words = hashes(text)
        near = places(window_anchors(words, width), np.sort(shared.view(np.uint64))) >= 0
        keys, firsts, lengths = parsed_as
        own = keys == text_key(words)
        near &= ~marked(firsts[own], lengths[own] - width + 1, len(near))
        return windows(words, width)[near]

    repeated = ask(beside(texts, anchors.drop("holders"), found), left_over).where("holder < doc_id") \
        .groupBy("doc_id").agg(F.collect_set("key").alias(free_name("repeated", docs.columns)))
    kept_columns = [c for c in docs.columns if c != "text"]
    counted, ranges = (free_name(c, docs.columns) for c in ("n_words", "spans"))
    joined = beside(docs.select(*kept_columns, F.col("text").cast("binary").alias("text")), found, repeated)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [cut(t or b"", f, r, width) for t, *f, r in zip(
                batch.column("text").to_pylist(), *map(list_values, batch.columns[-4:]), strict=True)]
            text = pa.array([m[0] for m in made], pa.binary(), mask=np.asarray(batch.column("text").is_null()))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept_columns], text.cast(pa.string()),
                 pa.array([m[1] for m in made], pa.int64()), pa.array([m[2] for m in made], SPANS)],
                names=[*kept_columns, "text", counted, ranges])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept_columns)
    return joined.mapInArrow(
        run, f"{types}, text string, `{counted}` bigint, `{ranges}` array<struct<first_word:bigint,last_word:bigint>>")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document lie in passages of 13 words that an earlier one holds, and a digest of the rest."""
    found = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), width=13)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]++", " "))
    n_kept = F.when(kept == "", 0).otherwise(F.length(kept) - F.length(F.replace(kept, F.lit(" "), F.lit(""))) + 1)
    return found.select("doc_id", "n_words", (F.col("n_words") - n_kept).cast("long").alias("n_removed"),
                        F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
