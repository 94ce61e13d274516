"""Quality rules: text statistics and a learned, ordered list of rejections.

Each document gets a handful of counts.  Fixed rules reject documents that are
too short or mostly repeat themselves.  Further rules are learned from
labelled documents by sequential covering: a rule is a conjunction of
thresholds, grown on one part of the labelled rows until it covers almost only
bad documents, pruned on the other part, and kept if it is still precise there;
the rows it covers are set aside and the next rule is grown.  The list becomes
one ordered ``CASE WHEN`` expression, so scoring is plain Spark SQL.

Null texts count as empty (no words: rejected).  Every input row gives one
output row, repeated rows included.  Without labels of both kinds the learned
list is empty and only the fixed rules reject.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.tables import let, stored

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Most labelled documents the rules are learned from, chosen by a hash of their ids.
LABELLED_ROWS = 20_000
MIN_PRECISION = 0.95
MIN_COVERED = 8
MAX_RULES = 12
MAX_CONDITIONS = 3

#: Ratios the learned rules may test; each is worked out from the counts of one text.
RATIOS = {
    "symbols_per_word": lambda s: s.n_symbols / s.n_words,
    "chars_per_word": lambda s: s.word_chars / s.n_words,
    "repeat_share": lambda s: s.n_repeat_words / s.n_words,
    "dup_lines_per_word": lambda s: s.n_dup_lines / s.n_words,
    "distinct_share": lambda s: s.n_distinct_words / s.n_words,
    "marks_per_word": lambda s: s.n_marks / s.n_words,
}


def _count(text: Column, pattern: str) -> Column:
    """Code points of ``text`` outside the class of ``pattern``, a negated character class."""
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of eight words that occurs again in the text.

    Windows are compared by a 64-bit hash.  A text without a repeated window
    costs one distinct count; only the others are sorted.
    """
    starts = F.when(F.size(words) > WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW))
    hashes = let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(starts, lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW)))),
    )

    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def same(pairs: Column, x: Column, k: Column) -> Column:
            return F.coalesce(F.get(pairs, k)["h"] == x["h"], F.lit(False))

        repeats = let(ordered, lambda p: F.filter(p, lambda x, k: same(p, x, k - 1) | same(p, x, k + 1)))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

        def add(acc: Column, i: Column) -> Column:
            return F.struct((i + WINDOW).alias("end"), (acc["n"] + i + WINDOW - F.greatest(i, acc["end"])).alias("n"))

        return F.aggregate(F.sort_array(F.transform(repeats, lambda x: x["i"])), start, add, lambda acc: acc["n"])

    found = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)))
    return F.coalesce(found, F.lit(0)).cast("long")


def text_statistics(text: Column) -> Column:
    """The counts of one text, as a struct."""
    text = F.coalesce(text, F.lit(""))

    def lines(pieces: Column) -> Column:
        return (F.size(pieces) - F.size(F.array_distinct(pieces))).cast("long")

    def from_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _count(text, r"[^#*$%&|<>]+").alias("n_symbols"),
            let(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lines).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct_words"),
            _count(text, r"[^!?]+").alias("n_marks"),
        )

    return let(F.array_remove(F.split(text, SPACES), ""), from_words)


def base_failed(s: Column) -> Column:
    return (s.n_words < MIN_WORDS) | (100 * s.n_repeat_words > MAX_REPEAT_PERCENT * s.n_words)


@dataclass(frozen=True)
class Condition:
    """``ratio >= threshold`` if ``above``, else ``ratio < threshold``."""

    ratio: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.ratio] >= self.threshold) == self.above

    def column(self, s: Column) -> Column:
        ratio = RATIOS[self.ratio](s)
        return ratio >= self.threshold if self.above else ratio < self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(values) for c in rule))


def _precision(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, int]:
    """Share of bad rows among those covered, counting one good row that was not seen, and their number."""
    hit = _covers(rule, values)
    n = int(hit.sum())
    return float(bad[hit].sum() / (n + 1)), n


def _thresholds(column: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Cuts between quantiles of the bad rows and the nearest good rows beside them."""
    good = np.sort(column[~bad])
    marks = np.quantile(column[bad], np.linspace(0, 1, 33))
    below, above = np.searchsorted(good, marks, "left") - 1, np.searchsorted(good, marks, "right")
    cuts = [(good[b] + m) / 2 for b, m in zip(below, marks) if b >= 0]
    return np.unique(cuts + [(good[a] + m) / 2 for a, m in zip(above, marks) if a < len(good)])


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition of largest information gain until only bad rows are covered."""
    rule: Rule = ()
    rows = np.ones(len(bad), bool)
    while len(rule) < MAX_CONDITIONS and bad[rows].any() and not bad[rows].all():
        before = np.log2(bad[rows].mean())
        best, gain = None, 0.0
        for name, column in values.items():
            for threshold in _thresholds(column[rows], bad[rows]):
                above = column >= threshold
                for side in (True, False):
                    hit = rows & (above == side)
                    n, p = int(hit.sum()), int(bad[hit].sum())
                    if p and p * (np.log2(p / n) - before) > gain:
                        best, gain = Condition(name, side, float(threshold)), p * (np.log2(p / n) - before)
        if best is None:
            break
        rule, rows = (*rule, best), rows & best.holds(values)
    return rule


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """Rejection rules, most useful first, from ratios and labels of the same rows."""
    pruning = np.arange(len(bad)) % 3 == 0
    left = np.ones(len(bad), bool)
    rules: list[Rule] = []
    while len(rules) < MAX_RULES and bad[left].any():
        part = lambda rows: {k: v[rows] for k, v in values.items()}
        grow, prune = left & ~pruning, left & pruning
        rule = _grow(part(grow), bad[grow])
        if not rule:
            break
        shorter = [rule[:n] for n in range(1, len(rule) + 1)]
        rule = max(shorter, key=lambda r: (_precision(r, part(prune), bad[prune])[0], -len(r)))
        if (found := _precision(rule, part(left), bad[left]))[0] < MIN_PRECISION * found[1] / (found[1] + 1) or found[1] < MIN_COVERED:
            break
        rules.append(rule)
        left &= ~_covers(rule, values)
    return rules


def fit_rules(documents: DataFrame, labels: DataFrame, max_rows: int = LABELLED_ROWS) -> list[Rule]:
    """Learn rejection rules from at most ``max_rows`` labelled documents (quality 0 is bad)."""
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .select("doc_id", F.col("quality").alias("_quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # Stored first: Spark would otherwise work out the statistics of all documents before it picks the labelled ones.
    labelled = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    measured = labelled.select("doc_id", "_quality", text_statistics(F.col("text")).alias("s"))
    usable = measured.where(~base_failed(F.col("s")))
    rows = sorted(usable.select("doc_id", "_quality", *(f(F.col("s")).alias(k) for k, f in RATIOS.items())).collect())
    if not rows:
        return []
    table = np.array([r[1:] for r in rows], float)
    return learn_rules({k: table[:, i + 1] for i, k in enumerate(RATIOS)}, table[:, 0] == 0)


def accepted(s: Column, rules: list[Rule]) -> Column:
    """The ordered decision list as one conditional expression."""
    verdict = F.when(base_failed(s), False)
    for rule in rules:
        verdict = verdict.when(reduce(lambda a, b: a & b, (c.column(s) for c in rule)), False)
    return verdict.otherwise(True)


def judge_quality(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per document: its counts, whether the fixed rules reject it, and the final verdict."""
    s = F.col("s")
    measured = documents.select("doc_id", text_statistics(F.col("text")).alias("s"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return measured.select(
        "doc_id", *(s[n].alias(n) for n in names), base_failed(s).alias("base_failed"), accepted(s, rules).alias("kept")
    )


def keep_accepted(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that the rules accept, with all their columns."""
    return documents.where(let(text_statistics(F.col("text")), lambda s: accepted(s, rules)))
