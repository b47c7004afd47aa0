"""Token ids of whole texts, and tokens counted by section.

Tokenizer files are read where the job starts and sent to the tasks, so
executors need no copy of them.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.words import map_texts

#: Chunks of text whose ids a worker remembers at most.
REMEMBERED = 800_000
#: How the byte-level vocabulary's texts are split before merging.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: White space this long is split here; the splitter's stack can't hold much longer runs.  To it, \x1c to \x1f are none.
LONG_GAP = re.compile(r"[^\S\x1c-\x1f]{4096,}")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's content, from ``folder`` or else the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def split_chunks(text: bytes) -> list[bytes]:
    """A text's chunks between ASCII white space, in lower case where that leaves their ids as they are.

    The tokenizer ignores case, but for its special tokens.  It composes
    letters and marks first, and some marks compose with small letters only.
    """
    if b"<|" in text:
        return text.split()
    if b"\xcc" in text or b"\xcd" in text:  # the first bytes of all marks that compose with ASCII letters
        return [c.lower() if c.isascii() else c for c in text.split()]
    return text.lower().split()


class WordTokenizer:
    """Token ids by a tokenizer whose tokens never span white space.

    Each chunk between ASCII white space is encoded once and then remembered,
    as most chunks of a corpus are frequent ones.
    """

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_str(content)
        self.known: dict[bytes, bytes] = {}

    def ids(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        chunks = [split_chunks(text) for text in texts]
        known = self.known
        new = list(set().union(*chunks).difference(known))
        local = {}
        for i in range(0, len(new), 20_000):
            local.update(self.encoded(new[i:i + 20_000]))
        if len(known) + len(local) <= REMEMBERED:
            known.update(local)
            return [b"".join(map(known.__getitem__, c)) for c in chunks]
        return [b"".join([known[x] if x in known else local[x] for x in c]) for c in chunks]

    def encoded(self, chunks: list[bytes]) -> dict[bytes, bytes]:
        made = self.tokenizer.encode_batch([c.decode() for c in chunks], add_special_tokens=False)
        return {c: np.array(e.ids, "<u4").tobytes() for c, e in zip(chunks, made, strict=True)}


@lru_cache(maxsize=2)
def word_tokenizer(content: str) -> WordTokenizer:
    """One tokenizer, with what it remembers, for each worker process."""
    return WordTokenizer(content)


@lru_cache(maxsize=2)
def byte_encoding(content: bytes) -> tuple[object, np.ndarray]:
    """The byte-level encoding and the bytes that each of its tokens spans."""
    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    spans = np.zeros(max(ranks.values()) + 1, np.int64)
    spans[list(ranks.values())] = [len(t) for t in ranks]
    return tiktoken.Encoding("byte", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), spans


@lru_cache(maxsize=2)
def unsplit(encoding: object) -> object:
    """The same encoding for texts that aren't split before merging."""
    import tiktoken

    ranks = {token: encoding.encode_single_token(token) for token in encoding.token_byte_values()}
    return tiktoken.Encoding("unsplit", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})


def encode_whole(encoding: object, text: str) -> np.ndarray:
    """The token ids of a text, whose white space may be of any length."""
    parts, at = [], 0
    for gap in LONG_GAP.finditer(text):
        # The last character before a word is split from the others and may belong to the word.
        end = gap.end() - (gap.end() < len(text))
        parts += [encoding.encode_ordinary(text[at:gap.start()]),
                  unsplit(encoding).encode_ordinary(text[gap.start():end])]
        at = end
    return np.concatenate([np.array(p, np.int64) for p in [*parts, encoding.encode_ordinary(text[at:])]])


def attributed(text: bytes, encoding: object, spans: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each line of a text, and how many of them cross into the next line.

    ``rule`` says whose a token is that crosses a border: ``first`` gives it to
    the line its first byte stands in, ``most`` to the one that holds most of
    its bytes (on a tie the earlier).
    """
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    if not len(ends) or ends[-1] < len(text) or not text:
        ends = np.append(ends, len(text))
    width = spans[encode_whole(encoding, text.decode())]
    stop = np.cumsum(width)
    start = stop - width
    first = np.searchsorted(ends, start, side="right")
    last = np.searchsorted(ends, stop - 1, side="right")
    owner = first
    if rule == "most":
        owner = first.copy()
        for i in np.flatnonzero(last > first):  # few tokens cross a border
            edges = np.concatenate([[start[i]], ends[first[i]:last[i]], [stop[i]]])
            owner[i] = first[i] + np.argmax(np.diff(edges))
    return np.bincount(owner, minlength=len(ends)), np.bincount(first[last > first], minlength=len(ends))


def token_counts(docs: DataFrame, rule: str = "first", tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of every document: ``doc_id``, ``line``, ``n_tokens``, ``n_crossing``, ``doc_tokens``.

    Each document is encoded once, as a whole, and its tokens are joined to
    lines by their byte spans, so the lines' counts add up to the document's.
    A line ends after its line break.  A null or empty text has one line with
    no tokens; repeated rows each get theirs.
    """
    if rule not in ("first", "most"):
        raise ValueError(f"unknown rule {rule!r}")
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))

    def count(texts: list[bytes]) -> dict:
        encoding, spans = byte_encoding(content.value)
        both = [attributed(t, encoding, spans, rule) for t in texts]
        return {"tokens": pa.array([b[0] for b in both], pa.list_(pa.int64())),
                "crossing": pa.array([b[1] for b in both], pa.list_(pa.int64()))}

    counted = map_texts(docs, {"doc_id": F.col("doc_id")}, F.col("text"),
                        "tokens array<bigint>, crossing array<bigint>", count)
    total = F.aggregate("tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    lines = counted.select("doc_id", total.alias("doc_tokens"),
                           F.posexplode(F.arrays_zip("tokens", "crossing")).alias("line", "counts"))
    return lines.select("doc_id", "line", F.col("counts.tokens").alias("n_tokens"),
                        F.col("counts.crossing").alias("n_crossing"), "doc_tokens")


def line_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
