"""Packing of examples into training sequences under several limits at once.

Every task packs the rows it reads, so nothing is shuffled and memory holds a
pool of examples and one open sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.tokens import tokenizer_file, word_tokenizer

PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                   ("loss_tokens", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                   ("offset", pa.int64())])
#: Sequences that one task can number.
PER_TASK = 1 << 40
#: Examples among which the next one is chosen, and texts encoded at a time.
POOL, ENCODED = 128, 256


@dataclass
class Packer:
    """Fills one sequence after another from a pool of examples.

    An example takes tokens, one segment, and loss-bearing tokens, which are
    its last ones.  Next goes the example whose share of the limits has the
    largest dot product with the room that is left.  What doesn't fit whole is
    cut where a limit is reached.
    """

    tokens: int = 2048
    segments: int = 2048
    loss: int = 2048
    first_id: int = 0
    made: int = 0
    #: Of each example: id, ids, tokens in all, start of what is left.
    docs: list[list] = field(default_factory=list)
    #: Tokens and loss-bearing tokens that are left of each example.
    left: np.ndarray = field(default_factory=lambda: np.zeros((2, 0)))

    def add(self, rows: list[tuple[int, bytes, int]]) -> None:
        """Takes (id, ids, tokens without loss) of further examples."""
        self.docs += [[i, ids, len(ids) // 4, 0] for i, ids, _ in rows]
        more = np.array([[len(ids) // 4, max(0, len(ids) // 4 - silent)] for _, ids, silent in rows], float)
        self.left = np.concatenate([self.left, more.reshape(-1, 2).T], axis=1)

    def pack(self, at_end: bool) -> Iterator[tuple]:
        """Pieces of full sequences; at the end also of shorter ones, each as long as a power of two where it can be."""
        while len(self.docs) > (0 if at_end else POOL):
            there = int(self.left[0].sum())
            yield from self.fill(self.tokens if there >= self.tokens else 1 << (there.bit_length() - 1))

    def fill(self, most: int) -> Iterator[tuple]:
        room, segments, loss_room, offset = most, self.segments, self.loss, 0
        tokens, loss = self.left
        gone: list[int] = []
        while room and segments and len(gone) < len(self.docs):
            # Each example takes one segment, which adds the same to every product.
            value = tokens * (room / most ** 2) + loss * (loss_room / self.loss ** 2)
            value[tokens == 0] = -1
            whole = np.where((tokens <= room) & (loss <= loss_room), value, -1)
            i = int(whole.argmax())
            if whole[i] < 0:
                i = int(value.argmax())
            silent = int(tokens[i] - loss[i])
            length = int(min(tokens[i], room, silent + loss_room))
            if not length:
                break
            doc = self.docs[i]
            doc_id, ids, total, start = doc
            bearing = max(0, length - silent)
            yield (doc_id, start, length, ids[4 * start:4 * (start + length)], bearing, total,
                   self.first_id + self.made, offset)
            room, segments, loss_room, offset = room - length, segments - 1, loss_room - bearing, offset + length
            doc[3] += length
            tokens[i] -= length
            loss[i] -= bearing
            if not tokens[i]:
                gone.append(i)
        self.made += 1
        if gone:
            self.left = np.delete(self.left, gone, axis=1)
            for i in sorted(gone, reverse=True):
                del self.docs[i]


def pack(examples: DataFrame, id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None,
         max_tokens: int = 2048, max_segments: int = 2048, max_loss_tokens: int = 2048, end_id: int = 1,
         tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of examples in sequences of at most ``max_tokens`` (a power of two).

    An example is its prompt's ids, its text's ids and ``end_id``; the prompt
    bears no loss.  Null prompts and texts are empty, so every row has at least
    its end.  Each id lies in exactly one piece.  Sequences that a task's last
    examples can't fill are split into powers of two, which need no padding.
    Repeated rows are packed as often as they come.  Sequence ids are unique,
    and the same again for the same files and split sizes.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1) or min(max_segments, max_loss_tokens) < 1:
        raise ValueError("limits must be positive and max_tokens a power of two")
    content = examples.sparkSession.sparkContext.broadcast(tokenizer_file("word_bpe_49k.json", tokenizer_dir).decode())
    empty = F.lit(b"")
    rows = examples.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("binary"), empty).alias("text"),
        (F.coalesce(F.col(prompt_col).cast("binary"), empty) if prompt_col else empty).alias("prompt"))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(content.value)
        packer = Packer(max_tokens, max_segments, max_loss_tokens, TaskContext.get().partitionId() * PER_TASK)

        def packed(at_end: bool) -> Iterator[pa.RecordBatch]:
            pieces = []
            for piece in packer.pack(at_end):
                pieces.append(piece)
                if len(pieces) == 4096:
                    yield table(pieces)
                    pieces = []
            if pieces:
                yield table(pieces)

        for batch in batches:
            for at in range(0, len(batch), ENCODED):
                part = batch.slice(at, ENCODED).to_pydict()
                prompts = tokenizer.ids(part["prompt"]) if prompt_col else [b""] * len(part["id"])
                packer.add([(i, p + t + end, len(p) // 4) for i, p, t in
                            zip(part["id"], prompts, tokenizer.ids(part["text"]), strict=True)])
                yield from packed(False)
        yield from packed(True)

    return rows.mapInArrow(run, "doc_id bigint, start bigint, length bigint, ids binary, loss_tokens bigint, "
                                "doc_tokens bigint, sequence_id bigint, offset bigint")


def table(pieces: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces), PIECE.types, strict=True)],
                                      schema=PIECE)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
