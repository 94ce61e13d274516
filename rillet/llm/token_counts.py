"""Token counts of whole texts under a byte-level BPE vocabulary.

The vocabulary file is compiled into a transducer whose transitions carry the
number of tokens they emit (see ``bpe``).  A long text is cut into chunks.  Each
chunk is summed up as a map from the state a text arrives in to the state it
leaves in and the tokens emitted on the way.  Such a map needs only what lies
before the chunk's first certain word boundary, the count between the
boundaries, and what lies after the last one, because those decide the rest for
every arriving state.  Maps are composed pairwise, in a tree, and the order of
the pairing doesn't matter.

Null texts count as empty: no bytes and no tokens.  Every input row gives one
output row, repeated rows included.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.bpe import MAX_UNITS, Transducer

LIMIT = 512
CHUNK_CHARS = 32_768

#: The word pattern of byte-level BPE vocabularies.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: White space after anything else always begins a new word.
BOUNDARY = regex.compile(r"(?<=\S)(?=\s)")
LAST_BOUNDARY = regex.compile(r"(?r)(?<=\S)(?=\s)")


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable ones for themselves, the rest from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Counts(NamedTuple):
    """What a stretch of text does to any state it is entered in.

    ``bounded`` is false while the stretch has no certain word boundary; then
    all of it is ``head``.
    """

    head: str
    bounded: bool = False
    tokens: int = 0
    tail: str = ""


class TokenCounter:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        token = lambda text: bytes(letters[c] for c in text)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        ranks = {(token(a), token(b)): i for i, (a, b) in enumerate(pairs)}
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        vocabulary = {token(t) for t in spec["model"]["vocab"] if t not in special}
        self.transducer = Transducer(vocabulary, lambda a, b: ranks.get((a, b)))
        self.words: dict[str, int] = {}

    def plain(self, text: str) -> int:
        """Tokens of a text or of a part between certain boundaries."""
        known, total = self.words, 0
        for word in WORDS.findall(text):
            n = known.get(word)
            if n is None:
                if len(known) >= MAX_UNITS:
                    known.clear()
                n = self.transducer.count(word.encode())
                if len(word) <= 64:
                    known[word] = n
            total += n
        return total

    def chunk(self, text: str) -> Counts:
        first = BOUNDARY.search(text)
        if first is None:
            return Counts(text)
        start, end = first.start(), LAST_BOUNDARY.search(text).start()
        return Counts(text[:start], True, self.plain(text[start:end]), text[end:])

    def compose(self, a: Counts, b: Counts) -> Counts:
        """The map of two neighbouring stretches."""
        if not a.bounded and not b.bounded:
            return self.chunk(a.head + b.head)
        if not a.bounded:
            joint = self.chunk(a.head + b.head)
            return Counts(joint.head, True, joint.tokens + self.plain(joint.tail) * joint.bounded + b.tokens, b.tail)
        joint = self.chunk(a.tail + b.head)
        if not b.bounded:
            return Counts(a.head, True, a.tokens + (self.plain(joint.head) + joint.tokens) * joint.bounded, joint.tail if joint.bounded else joint.head)
        return Counts(a.head, True, a.tokens + self.plain(a.tail + b.head) + b.tokens, b.tail)

    def segment(self, text: str) -> int:
        """Tokens of a text without special strings."""
        if len(text) <= CHUNK_CHARS:
            return self.plain(text)
        maps = [self.chunk(text[i : i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return self.plain(maps[0].head) + maps[0].tokens + self.plain(maps[0].tail)

    def count(self, text: str) -> int:
        """Tokens of a whole text; each special string in it is one token."""
        if self.special is None or not self.special.search(text):
            return self.segment(text)
        return len(self.special.findall(text)) + sum(map(self.segment, self.special.split(text)))


@cache
def _counter(name: str) -> TokenCounter:
    return TokenCounter(SparkFiles.get(name))


def count_batches(name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(name)
        for batch in batches:
            tokens = [counter.count(t.as_py() or "") for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return run


def count_tokens(documents: DataFrame, vocabulary: str, limit: int = LIMIT) -> DataFrame:
    """Bytes and tokens of each text, and whether it has over ``limit`` tokens.

    ``vocabulary`` is the path of a byte-level BPE file of the tokenizers
    library.  Spark sends the file to the executors.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").rpartition("/")[2]
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sized = texts.select("doc_id", "text", F.octet_length("text").cast("long").alias("n_bytes"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    counted = sized.mapInArrow(count_batches(name), f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
