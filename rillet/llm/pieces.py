"""Encoding texts into SentencePiece ids, and decoding ids into texts.

An encoding is a path through the tokens found in the text.  A step from one
token to the next weighs 0 if merging leaves the two side by side and minus
infinity if it doesn't; exactly one path over the whole text has a finite
weight, and that is the encoding.  A long text is cut into chunks at fixed
places.  For each chunk a transfer matrix says which token that crosses its
start leads to which token that crosses its end.  The matrices are combined by
max-plus products, which are associative, in a prefix scan; then each chunk is
traced back by itself between the tokens found at its borders.  Where a word
begins, no token crosses, so the middle of a chunk needs no matrix: its words
are merged pair by pair, all new words of many texts together (see ``bpe``).

Null texts count as empty and have no ids.  Characters outside the vocabulary
become one id per byte.  Every input row gives one output row.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from rillet.llm.bpe import MAX_UNITS, Transducer, WordMerger

CHUNK_CHARS = 16_384
#: Words up to this length are merged together, so many at once, and remembered.
KEPT_CHARS, WORDS_AT_ONCE = 64, 20_000
SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
WORD_START = regex.compile(f"(?<=[^{SPACE}])(?={SPACE})")
LAST_WORD_START = regex.compile(f"(?r)(?<=[^{SPACE}])(?={SPACE})")

#: A token on a path: where it ends, and the token (None where a word begins).
Node = tuple[int, "str | None"]
#: Finite weights only; all others are minus infinity.
Matrix = dict[Node, dict[Node, float]]


def compose(a: Matrix, b: Matrix) -> Matrix:
    """The max-plus product of the matrices of two neighbouring stretches."""
    out: Matrix = {}
    for start, row in a.items():
        best: dict[Node, float] = {}
        for middle, weight in row.items():
            for end, more in b.get(middle, {}).items():
                best[end] = max(best.get(end, -np.inf), weight + more)
        if best:
            out[start] = best
    return out


class PieceCodec:
    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(len(model))
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        scores = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        self.transducer = Transducer(set(self.ids), lambda a, b: scores.get(a + b), counting=False)
        order = {piece: k for k, piece in enumerate(sorted(scores, key=scores.get))}
        self.merger = WordMerger(order)
        self.piece_ids = np.array([self.ids.get(p, -1) for p in self.merger.pieces] + [-1], np.int32)
        self.words: dict[str, bytes] = {}

    def _ids(self, tokens: Iterable[str]) -> bytes:
        """The ids of tokens, four bytes each, which takes far less memory than a list."""
        out: list[int] = []
        for t in tokens:
            if (i := self.ids.get(t)) is not None:
                out.append(i)
            else:
                out.extend(self.bytes[b] for b in t.encode())
        return np.array(out, np.int32).tobytes()

    def learn(self, words: Iterable[str]) -> None:
        """Encode the words not known yet, up to ``KEPT_CHARS`` long."""
        if len(self.words) >= MAX_UNITS:
            self.words.clear()
        new = sorted((w for w in set(words).difference(self.words) if len(w) <= KEPT_CHARS), key=len)
        for part in (new[i : i + WORDS_AT_ONCE] for i in range(0, len(new), WORDS_AT_ONCE)):
            symbols, counts = self.merger.encode(part)
            ids = self.piece_ids[np.minimum(symbols, self.merger.other)]
            # Characters outside the vocabulary have no id of their own.
            whole = ((ids >= 0) | (np.arange(ids.shape[1]) >= counts[:, None])).all(1).tolist()
            texts = lambda k: map(self.merger.text, symbols[k, : counts[k]].tolist())
            encoded = (ids[k, :n].tobytes() if whole[k] else self._ids(texts(k)) for k, n in enumerate(counts.tolist()))
            self.words.update(zip(part, encoded))

    def _words(self, text: str) -> bytes:
        """Ids of a stretch that begins and ends with whole words."""
        words = WORDS.findall(text)
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            self.learn(words)
        known = self.words.get
        return b"".join(known(w) or self._ids(self.transducer.encode(w)) for w in words)

    def _steps(self, text: str, start: Node, stop: int) -> dict[Node, Node]:
        """Every token reachable from ``start``, with the one before it; those that end at ``stop`` or later aren't left."""
        before, open_nodes = {start: start}, [start]
        while open_nodes:
            node = open_nodes.pop()
            end, token = node
            if end >= stop:
                continue
            edge = () if token is None else self.transducer.edge(token)
            for n in range(1, min(self.transducer.longest, len(text) - end) + 1):
                piece = text[end : end + n]
                if (n == 1 or piece in self.ids) and self.transducer.fits(edge, piece) and (to := (end + n, piece)) not in before:
                    before[to] = node
                    open_nodes.append(to)
        return before

    def _entries(self, text: str, at: int) -> list[Node]:
        """Tokens that start before ``at`` and end there or later: all states a path may be in at that place."""
        if at == 0:
            return [(0, None)]
        longest = self.transducer.longest
        spans = ((a, b) for a in range(max(0, at - longest), at) for b in range(at, min(len(text), a + longest) + 1))
        tokens = [(b, text[a:b]) for a, b in spans if b - a == 1 or text[a:b] in self.ids]
        return list(dict.fromkeys((b, None if b == len(text) else t) for b, t in tokens))

    def _middle(self, text: str, start: int, stop: int) -> tuple[int, int] | None:
        """The first and last places in a chunk where a word begins."""
        first = WORD_START.search(text, start, stop) if start else None
        last = LAST_WORD_START.search(text, start, stop)
        if last is None or (start and first is None):
            return None
        return (first.start() if start else 0), last.start()

    def _ends(self, text: str, start: Node, stop: int) -> dict[Node, float]:
        """The row of a transfer matrix: the nodes at ``stop`` that ``start`` leads to."""
        ends = {n for n in self._steps(text, start, stop) if n[0] >= stop}
        return dict.fromkeys(((n[0], None) if n[0] == len(text) else n for n in ends), 0.0)

    def transfer(self, text: str, start: int, stop: int) -> Matrix:
        entries = self._entries(text, start)
        if (middle := self._middle(text, start, stop)) is None:
            return {e: row for e in entries if (row := self._ends(text, e, stop))}
        row = self._ends(text, (middle[1], None), stop)
        return {e: row for e in entries if any(n[0] == middle[0] for n in self._steps(text, e, middle[0]))}

    def _trace(self, text: str, start: Node, stop: int, end: Node) -> list[str]:
        """The tokens after ``start`` up to ``end``, within one chunk."""
        before = self._steps(text, start, stop)
        node = end if end[1] is not None else next(n for n in before if n[0] == end[0])
        tokens = []
        while node != start:
            tokens.append(node[1])
            node = before[node]
        return tokens[::-1]

    def backtrace(self, text: str, start: int, stop: int, entry: Node, end: Node) -> bytes:
        if (middle := self._middle(text, start, stop)) is None:
            return self._ids(self._trace(text, entry, stop, end))
        head = self._trace(text, entry, middle[0], (middle[0], None))
        tail = self._trace(text, (middle[1], None), stop, end)
        return self._ids(head) + self._words(text[middle[0] : middle[1]]) + self._ids(tail)

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; new words of all short texts are encoded together."""
        return [np.frombuffer(ids, np.int32) for ids in self.encode_bytes(texts)]

    def encode_bytes(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, four bytes each."""
        words = [WORDS.findall(SPACE + t.replace(" ", SPACE)) if 0 < len(t) < CHUNK_CHARS else () for t in texts]
        self.learn(chain.from_iterable(words))
        known, out = self.words.__getitem__, []
        for found, text in zip(words, texts):
            try:
                out.append(b"".join(map(known, found)) if found else self._encode(text))
            except KeyError:  # a word too long to be remembered
                out.append(self._encode(text))
        return out

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self._encode(text), np.int32)

    def _encode(self, text: str) -> bytes:
        if not text:
            return b""
        text = SPACE + text.replace(" ", SPACE)
        if len(text) <= CHUNK_CHARS:
            return self._words(text)
        cuts = [*range(0, len(text), CHUNK_CHARS), len(text)]
        chunks = list(zip(cuts, cuts[1:]))
        matrices = [self.transfer(text, a, b) for a, b in chunks]
        reached = list(accumulate(matrices, compose))
        # From the end backwards: a node at each border that is reached from the start and leads on.
        start, node = (0, None), (len(text), None)
        borders = [node]
        for before, matrix in zip(reached[-2::-1], matrices[:0:-1]):
            node = next(n for n in before[start] if node in matrix.get(n, ()))
            borders.append(node)
        borders.append(start)
        borders.reverse()
        return b"".join(self.backtrace(text, a, b, e, x) for (a, b), e, x in zip(chunks, borders, borders[1:]))



class PieceTexts:
    """The text of each id; far smaller than what encoding needs."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        text = lambda i: bytes((int(model.id_to_piece(i)[3:5], 16),)) if model.is_byte(i) else model.id_to_piece(i).replace(SPACE, " ").encode()
        self.texts = [text(i) for i in range(len(model))]
        self.column = pa.array(self.texts, pa.binary())

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")[1:]

    def decode_all(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list of ids; null lists give empty texts."""
        joined = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, self.column.take(lists.values)), b"")
        joined = pc.if_else(lists.is_valid(), joined, b"")
        try:
            # All but an empty text begin with the space before their first word.
            return pc.utf8_slice_codeunits(joined.cast(pa.string()), 1)
        except pa.ArrowInvalid:  # bytes that are no UTF-8
            return pa.array([self.decode(ids or ()) for ids in lists.to_pylist()], pa.string())


@cache
def _codec(name: str) -> PieceCodec:
    return PieceCodec(SparkFiles.get(name))


@cache
def _texts(name: str) -> PieceTexts:
    return PieceTexts(SparkFiles.get(name))


def _shipped(df: DataFrame, model: str) -> str:
    """Send the model file to the executors; its name there."""
    df.sparkSession.sparkContext.addFile(model)
    return model.rstrip("/").rpartition("/")[2]


def encode_batches(name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                encoded = codec.encode_bytes([t or "" for t in part.column("text").to_pylist()])
                ends = pa.array(np.cumsum([0, *map(len, encoded)]) // 4, pa.int32())
                ids = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(encoded), np.int32)))
                yield pa.record_batch([part.column("doc_id"), ids], ["doc_id", "ids"])

    return run


def decode_batches(name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _texts(name)
        for batch in batches:
            rest = [c for c in batch.schema.names if c != "text"]
            yield pa.record_batch([*(batch.column(c) for c in rest), codec.decode_all(batch.column("ids"))], [*rest, "text"])

    return run


def encode_texts(documents: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids): the ids of each text under the BPE model file ``model``, without begin and end ids."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode_batches(_shipped(documents, model)), f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, text): the text that each list of ids stands for; null lists give empty texts."""
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode_batches(_shipped(encoded, model)), f"doc_id {kind}, ids array<int>, text string")
