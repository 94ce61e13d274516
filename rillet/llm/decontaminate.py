"""Finding benchmark items in documents, exact or edited.

An item is found where some stretch of a document can be turned into it by
editing at most a fifth of its words.  Windows of the documents, as long as the
items, are compared with the items in three steps.

1. A walk over the words turns each window into a sequence of fixed length.  At
   each step it writes the present word and then stays or moves on, as a random
   bit for that step and word says.  Windows at a small edit distance get walks
   that soon meet again, so their sequences agree in most places.
2. A few places of the sequence are sampled as a key, and windows with the key
   of an item are candidates.  This is repeated with new walks and places until
   the wanted share of edited items is found; the share is measured on copies of
   the items with the most edits allowed.
3. The exact edit distance between the item and the document's words decides.

Windows far from any unedited run of an item's words are skipped: with few
enough edits a run of a certain length always stays whole, so none is lost.

Words are runs of letters and digits in lower case; in scripts written without
spaces each character is a word.  Null texts and texts without words hold no
item.  Items with under five words are found where they occur unchanged.  As
they also occur by chance, a document isn't dropped for them.  The result has no
rows for clean documents.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.words import spans, word_codes

MAX_EDIT_SHARE = 0.2
TARGET_RECALL = 0.98
#: Shorter items allow no edit and are searched for as they are.
MIN_EDITED_WORDS = 5
SAMPLED = 3
#: Items searched for in one pass over the documents; more items take more passes.
ITEMS_AT_ONCE = 20_000

RESULT = "item_id long, first_word int, end_word int, edits int"


#: Thai to Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def item_words(texts: list[str | None]) -> list[np.ndarray]:
    """A hash of each word of each text."""
    return word_codes([UNSPACED.sub(r" \g<0> ", t) if t and not t.isascii() else t for t in texts])


def allowed_edits(n_words: int) -> int:
    return int(MAX_EDIT_SHARE * n_words)


def closest_place(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """(edits, start, end) of the stretch of ``words`` with the least edit distance to ``item``; the first such."""
    n = len(words)
    places = np.arange(n + 1)
    # Cost and start in one number, so that the least cost wins and then the first start.
    row, step = places.astype(np.int64), np.int64(n + 1)
    for code in item:
        change = row[:-1] + step * (words != code)
        new = np.concatenate([row[:1] + step, np.minimum(change, row[1:] + step)])
        row = np.minimum.accumulate(new - step * places) + step * places
    end = int(np.argmin(row // step))
    return int(row[end] // step), int(row[end] % step), end


def _joined(parts: list[np.ndarray], pad: int) -> tuple[np.ndarray, np.ndarray]:
    """All parts in one array with ``pad`` zeros after each, and where each begins."""
    starts = np.cumsum([0, *(len(p) + pad for p in parts)])[:-1]
    return np.concatenate([x for p in parts for x in (p, np.zeros(pad, np.uint64))]), starts


class ItemClass:
    """Items whose lengths lie between two powers of two, with their sampled keys."""

    def __init__(self, items: list[tuple[int, np.ndarray]], random: np.random.Generator):
        self.items, self.random = items, random
        lengths = [len(w) for _, w in items]
        self.longest, self.steps = max(lengths), 2 * min(lengths)
        # The longest run of an item's words that certainly outlasts the edits, for every item.
        self.run = min(math.ceil((n - allowed_edits(n)) / (allowed_edits(n) + 1)) for n in lengths)
        self.known = np.unique(np.concatenate([self.runs(w) for _, w in items]))
        self.prefixes = np.zeros(1 << 20, bool)
        self.prefixes[self.known >> np.uint64(44)] = True
        self.repetitions = list(self._repeat())

    def runs(self, words: np.ndarray) -> np.ndarray:
        """A hash of the run of words at each place."""
        n = max(0, len(words) - self.run + 1)
        total = np.zeros(n, np.uint64)
        for k in range(self.run):
            total = (total ^ words[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        return total

    def walk(self, words: np.ndarray, starts: np.ndarray, moves: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The key of the window at each start: the words written at the sampled places of its walk."""
        at, key = starts.copy(), np.zeros(len(starts), np.uint64)
        for step in range(places[-1] + 1):
            word = words[at]
            if step in places:
                key = (key ^ word) * np.uint64(0xD6E8FEB86659FD93)
            at += ((word * moves[step]) >> np.uint64(63)).astype(np.int64)
        return key

    def _edited(self, words: np.ndarray) -> np.ndarray:
        """A copy with the most edits allowed, of random kinds at random places."""
        words = list(words)
        for _ in range(allowed_edits(len(words))):
            at, kind = self.random.integers(len(words)), self.random.integers(3)
            words[at : at + (kind != 2)] = [] if kind == 1 else [self.random.integers(1 << 63, dtype=np.uint64)]
        return np.array(words, np.uint64)

    def _repeat(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Walks, places, sorted keys and their items, until enough of the edited copies share a key with their item."""
        words, starts = _joined([w for _, w in self.items], self.steps)
        trials = np.repeat(np.arange(len(self.items)), math.ceil(400 / len(self.items)))
        edited, edited_starts = _joined([self._edited(self.items[k][1]) for k in trials], self.steps)
        found = np.zeros(len(trials), bool)
        while found.mean() < TARGET_RECALL:
            moves = self.random.integers(1 << 63, size=self.steps, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            places = np.sort(self.random.choice(self.steps, SAMPLED, replace=False))
            keys = self.walk(words, starts, moves, places)
            found |= self.walk(edited, edited_starts, moves, places) == keys[trials]
            order = np.argsort(keys, kind="stable")
            yield moves, places, keys[order], order

    def windows(self, words: np.ndarray) -> np.ndarray:
        """Starts of the windows that hold a run of some item."""
        runs = self.runs(words)
        near = np.flatnonzero(self.prefixes[runs >> np.uint64(44)])
        near = near[np.isin(runs[near], self.known)]
        marks = np.zeros(len(words) + 1, np.int64)
        np.add.at(marks, np.maximum(near - self.longest - allowed_edits(self.longest), 0), 1)
        np.add.at(marks, near + 1, -1)
        return np.flatnonzero(np.cumsum(marks[:-1]))

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, start) of the windows that share a sampled key with an item."""
        starts = self.windows(words)
        if not len(starts):
            return
        padded = np.concatenate([words, np.zeros(self.steps, np.uint64)])
        for moves, places, keys, order in self.repetitions:
            found = self.walk(padded, starts, moves, places)
            left = np.searchsorted(keys, found)
            for k in np.flatnonzero(keys[np.minimum(left, len(keys) - 1)] == found):
                for item in order[left[k] : np.searchsorted(keys, found[k], "right")]:
                    yield int(item), int(starts[k])


class ShortItems:
    """Items of the same few words in number, found where they occur unchanged."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.n_words = len(items[0][1])
        codes = np.array([spans(words, self.n_words)[0] for _, words in items])
        self.order = np.argsort(codes, kind="stable")
        self.codes, self.ids = codes[self.order], [items[k][0] for k in self.order]

    def find(self, words: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item id, first word, end, edits) of the first place of each item."""
        codes, places = np.unique(spans(words, self.n_words), return_index=True)
        at = np.minimum(np.searchsorted(codes, self.codes), max(0, len(codes) - 1))
        for k in np.flatnonzero(codes[at] == self.codes) if len(codes) else ():
            first = int(places[at[k]])
            yield self.ids[k], first, first + self.n_words, 0


class ItemIndex:
    def __init__(self, items: list[tuple[int, str]], seed: int = 1):
        classes, short = defaultdict(list), defaultdict(list)
        for (item_id, _), words in zip(items, item_words([t for _, t in items])):
            if len(words) >= MIN_EDITED_WORDS:
                classes[len(words).bit_length()].append((item_id, words))
            elif len(words):
                short[len(words)].append((item_id, words))
        self.short = [ShortItems(members) for members in short.values()]
        random = np.random.default_rng(seed)
        self.classes = [ItemClass(members, random) for members in classes.values()]

    def find(self, documents: list[np.ndarray]) -> list[tuple[int, int, int, int, int]]:
        """(document, item id, first word, end, edits) of each item in each document, at its closest place."""
        words = np.concatenate([np.zeros(0, np.uint64), *documents])
        ends = np.cumsum([len(d) for d in documents])
        out = [(k, *found) for members in self.short for k, document in enumerate(documents) for found in members.find(document)]
        for members in self.classes:
            places = defaultdict(set)
            for item, start in members.candidates(words):
                document = int(np.searchsorted(ends, start, "right"))
                places[document, item].add(start - int(ends[document]) + len(documents[document]))
            for (document, item), starts in places.items():
                if found := self._verify(*members.items[item], sorted(starts), documents[document]):
                    out.append((document, *found))
        return sorted(out)

    def _verify(self, item_id: int, item: np.ndarray, starts: list[int], words: np.ndarray) -> tuple[int, int, int, int] | None:
        slack = 2 * allowed_edits(len(item)) + 1
        best, done = None, -1
        for start in starts:
            if start < done:
                continue
            # One look covers all windows that start close by.
            done = start + slack
            low = max(0, start - slack)
            edits, a, b = closest_place(item, words[low : done + len(item) + slack])
            if edits <= allowed_edits(len(item)) and (best is None or edits < best[3]):
                best = (item_id, low + a, low + b, edits)
        return best


#: Characters of documents searched together.
CHARS_AT_ONCE = 1_000_000


def _groups(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The words of consecutive documents, about ``CHARS_AT_ONCE`` characters together, and the row of the first."""
    first, group, size = 0, [], 0
    for row, text in enumerate(texts.to_pylist()):
        group.append(text)
        size += len(text or "")
        if size >= CHARS_AT_ONCE:
            yield first, item_words(group)
            first, group, size = row + 1, [], 0
    if group:
        yield first, item_words(group)


def _search(documents: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    """One pass over the documents for a bounded list of items."""
    index = ItemIndex(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, group in _groups(batch.column("text")):
                if found := index.find(group):
                    rows, *values = zip(*found)
                    ids = batch.column("doc_id").take(pa.array([first + r for r in rows]))
                    columns = [pa.array(v, t) for v, t in zip(values, (pa.int64(), pa.int32(), pa.int32(), pa.int32()))]
                    yield pa.record_batch([ids, *columns], ["doc_id", "item_id", "first_word", "end_word", "edits"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {RESULT}")


def find_items(documents: DataFrame, benchmark: DataFrame, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """(doc_id, item_id, first_word, end_word, edits): where documents hold items of ``benchmark`` (item_id, text)."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    passes = max(1, math.ceil(items.count() / items_at_once))
    dealt = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)))
    found = (_search(documents, sorted(map(tuple, dealt.where(F.col("part") == k).drop("part").collect()), key=str)) for k in range(passes))
    return reduce(DataFrame.union, found)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item of five words or more, with all their columns.

    A repeated doc_id goes if any of its rows does.
    """
    found = find_items(documents, benchmark).where((F.col("edits") > 0) | (F.col("end_word") - F.col("first_word") >= MIN_EDITED_WORDS)).select(F.col("doc_id").alias("_found")).distinct()
    return documents.join(found, documents["doc_id"].eqNullSafe(found["_found"]), "left_anti")
