"""Secrets in texts: known forms, and strings that pass for random.

Known forms are assignments to names such as ``password``, access key ids and
long hexadecimal runs.  Further candidates are long runs of letters and digits.
Each candidate's encoding is inferred from the characters it uses, and its
symbols are tested for three marks of randomness: all parts of the alphabet
equally often (chi-squared), as many runs above and below the middle as chance
gives, and no correlation of neighbouring symbols.  The squared scores add up to
one statistic with ten degrees of freedom, which gives a p-value.

Random strings have even p-values and written ones have small p-values.  For
each class of lengths, the different candidates of the corpus show how many of
those above a cutoff can't be random; the lowest cutoff at which that share is
small enough holds for the class.  A candidate counts once, however often it is
copied.  Short strings are tested with less power and so get a higher cutoff.

A few candidates say little about their class, so a class's own cutoff is mixed
with the lowest one, 0.01, which misses a random string once in a hundred times.
Its own cutoff weighs more with the square of the number of candidates.  It is 1
if none of them can be random.

Null texts count as empty and have no findings.  Every input row gives one
output row.  Positions are code points; ends are exclusive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.tables import let

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEXADECIMAL = r"(?<![0-9a-f])[0-9a-f]{32,}"
MIN_ASSIGNED = 8
SPANS = "array<struct<start:int,kind:int,end:int>>"
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{20})(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]+"
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
#: Encodings by the characters they use, narrowest first.
ALPHABETS = {
    r"^[0-9a-f]+$": DIGITS + LOWER[:6],
    r"^[0-9A-F]+$": DIGITS + UPPER[:6],
    r"^[A-Z2-7]+$": UPPER + DIGITS[2:8],
    r"^[0-9a-z]+$": DIGITS + LOWER,
    r"^[0-9A-Z]+$": DIGITS + UPPER,
    r"^[0-9A-Za-z]+$": UPPER + LOWER + DIGITS,
    r"^[0-9A-Za-z_-]+$": UPPER + LOWER + DIGITS + "-_",
}
ANY_ALPHABET = UPPER + LOWER + DIGITS + "+/"
PARTS = 9

MAX_FALSE_SHARE = 0.05
#: Length classes begin at these numbers of symbols.
LENGTHS = (20, 28, 40, 64, 128)
LEVELS = 100
#: With this many different candidates above the lowest level, a class's own cutoff and the lowest one weigh the same.
FEW_VALUES = 20
REDACTED = "[secret]"
#: Findings of one text that are gathered together.
BLOCK = 256


def _running(n: Column, step) -> Column:
    """The outputs of ``step`` for 0 to n - 1, each call getting the state that the last one left, from 0 on.

    ``step`` gives the next state and an output, both integers.  Spark copies an
    array to add to it, so outputs are gathered in blocks: the time follows
    their number, not its square.
    """
    ints = F.array().cast("array<int>")

    def block(acc: Column, first: Column) -> Column:
        def add(inner: Column, i: Column) -> Column:
            state, out = step(inner["state"], i)
            return F.struct(state.alias("state"), F.concat(inner["out"], F.array(out)).alias("out"))

        places = F.sequence(first, F.least(first + BLOCK, n) - 1)
        done = F.aggregate(places, F.struct(acc["state"].alias("state"), ints.alias("out")), add)
        return let(done, lambda d: F.struct(d["state"].alias("state"), F.concat(acc["out"], F.array(d["out"])).alias("out")))

    begin = F.struct(F.lit(0).alias("state"), F.array().cast("array<array<int>>").alias("out"))
    outputs = F.aggregate(F.sequence(F.lit(0), n - 1, F.lit(BLOCK)), begin, block, lambda acc: F.flatten(acc["out"]))
    return F.when(n > 0, outputs).otherwise(ints)


def _places(text: Column, pattern: str, kind: int, keep=None, group: int = 0) -> Column:
    """Start, kind and end of each match of ``pattern``; ``keep`` decides by the text of ``group``.

    The text between the matches gives their places.  Texts without a match, most of them, are read once.
    """
    parts = F.struct(
        F.split(text, pattern, -1).alias("gaps"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        (F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else F.lit(None)).alias("group"),
    )

    def locate(p: Column) -> Column:
        def start_and_end(at: Column, i: Column) -> tuple[Column, Column]:
            start = at + F.length(F.get(p["gaps"], i))
            return start + F.length(F.get(p["found"], i)), start

        def span(start: Column, i: Column) -> Column:
            return F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(F.get(p["found"], i))).alias("end"))

        spans = F.transform(_running(F.size(p["found"]), start_and_end), span)
        return F.filter(spans, lambda _, i: keep(F.get(p["group" if group else "found"], i))) if keep else spans

    return F.when(text.rlike(pattern), let(parts, locate)).otherwise(F.array().cast(SPANS))


def _apart(assigned: Column, others: Column) -> Column:
    """Those of ``others`` that overlap no assignment.  Spans of either list don't overlap each other."""

    def merged(spans: Column) -> Column:
        def covered(end: Column, i: Column) -> tuple[Column, Column]:
            span = F.get(spans, i)
            return F.when(span["kind"] == 0, span["end"]).otherwise(end), end

        def free(span: Column, i: Column, ends: Column) -> Column:
            after = F.get(spans, i + 1)
            reaches = F.coalesce((after["kind"] == 0) & (after["start"] < span["end"]), F.lit(False))
            return (span["kind"] != 0) & (F.get(ends, i) <= span["start"]) & ~reaches

        return let(_running(F.size(spans), covered), lambda ends: F.filter(spans, lambda span, i: free(span, i, ends)))

    both = (F.size(assigned) > 0) & (F.size(others) > 0)
    return F.when(both, let(F.array_sort(F.concat(assigned, others)), merged)).otherwise(others)


def assigned_secrets(text: Column) -> Column:
    """Spans of the assignments to telling names."""
    found = _places(text, ASSIGNMENT, 0, lambda value: F.length(value) >= MIN_ASSIGNED, group=1)
    return F.when(text.contains("=") | text.contains(":"), found).otherwise(F.array().cast(SPANS))


def randomness(value: Column) -> Column:
    """The p-value of ``value`` as a string of random symbols of its inferred encoding."""
    alphabet = reduce(lambda rest, x: F.when(value.rlike(x[0]), F.lit(x[1])).otherwise(rest), reversed(ALPHABETS.items()), F.lit(ANY_ALPHABET))

    def tested(x: Column) -> Column:
        size, v = F.length(x["alphabet"]).cast("double"), x["symbols"]
        n = F.size(v).cast("double")
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
        pairs = F.sequence(F.lit(1), F.size(v) - 1)

        def excess(part: Column) -> Column:
            width = F.ceil((part + 1) * size / PARTS) - F.ceil(part * size / PARTS)
            expected = n * width / size
            found = F.size(F.filter(v, lambda s: F.floor(s * PARTS / size) == part))
            return (found - expected) * (found - expected) / expected

        uniform = total(F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), excess))
        high = lambda i: F.get(v, i) >= size / 2
        changes = F.size(F.filter(pairs, lambda i: high(i) != high(i - 1)))
        runs = F.pow(2 * changes - (n - 1), F.lit(2.0)) / (n - 1)
        off = lambda i: F.get(v, i) - (size - 1) / 2
        serial = F.pow(total(F.transform(pairs, lambda i: off(i) * off(i - 1))) / ((size * size - 1) / 12), F.lit(2.0)) / (n - 1)

        def tail(half: Column) -> Column:
            # Chi-squared with ten degrees of freedom: 8 of the uniformity test, 1 of each other.
            return F.exp(-half) * (1 + half * (1 + half / 2 * (1 + half / 3 * (1 + half / 4))))

        return let((uniform + runs + serial) / 2, tail)

    def symbols(a: Column) -> Column:
        return F.struct(a.alias("alphabet"), F.transform(F.split(value, ""), lambda c: (F.instr(a, c) - 1).cast("double")).alias("symbols"))

    return let(let(alphabet, symbols), tested)


def _length_class(n: Column) -> Column:
    return sum(((n >= m).cast("int") for m in LENGTHS), F.lit(0))


def randomness_cutoffs(documents: DataFrame) -> dict[int, float]:
    """For each length class, the least p-value at which few enough different candidates of the corpus are not random."""
    found = documents.where(F.col("text").rlike(CANDIDATE)).select(F.explode(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))).alias("value")).distinct()
    level = F.least(F.floor(randomness(F.col("value")) * LEVELS), F.lit(LEVELS - 1)).cast("int")
    counts = found.select(_length_class(F.length("value")).alias("class"), level.alias("level")).groupBy("class", "level").count().collect()
    cutoffs = {}
    for c in {r["class"] for r in counts}:
        at = {r["level"]: r["count"] for r in counts if r["class"] == c}
        above = lambda k: sum(n for x, n in at.items() if x >= k)
        random, levels = 2 * above(LEVELS // 2), range(1, LEVELS // 2 + 1)
        few_written = lambda k: above(k) - random * (1 - k / LEVELS) <= MAX_FALSE_SHARE * above(k)
        estimate = next((k / LEVELS for k in levels if above(k) and few_written(k)), 1.0)
        known, assumed = above(1) ** 2, FEW_VALUES**2
        cutoffs[c] = (known * estimate + assumed / LEVELS) / (known + assumed)
    return cutoffs


def secret_spans(text: Column, cutoffs: dict[int, float]) -> Column:
    """Known secrets, without overlaps within a kind, and the random-looking candidates apart from them, in text order."""

    def random(value: Column) -> Column:
        cutoff = reduce(lambda rest, c: F.when(_length_class(F.length(value)) == c[0], c[1]).otherwise(rest), cutoffs.items(), F.lit(2.0))
        # Access keys and hexadecimal runs lie whole within a candidate, if they touch it.
        return F.when(value.rlike(ACCESS_KEY) | value.rlike(HEXADECIMAL), False).otherwise(randomness(value) >= cutoff)

    def joined(assigned: Column) -> Column:
        others = _apart(assigned, _places(text, CANDIDATE, 3, random))
        return F.array_sort(F.concat(assigned, _places(text, ACCESS_KEY, 1), _places(text, HEXADECIMAL, 2), others))

    return let(assigned_secrets(text), joined)


def _digest_text(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def scan_secrets(documents: DataFrame, cutoffs: dict[int, float]) -> DataFrame:
    """One row per document: counts of known secrets, the hash of their spans, and all spans as kind:start:end."""
    text = F.coalesce("text", F.lit(""))
    found = documents.select("doc_id", let(text, lambda t: secret_spans(t, cutoffs)).alias("found"))
    known = F.filter("found", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:3])),
        F.sha2(_digest_text(known), 256).alias("base_sha256"),
        _digest_text(F.col("found")).alias("spans"),
    )


def redact(text: Column, cutoffs: dict[int, float]) -> Column:
    """``text`` with a marker in place of each secret; overlapping ones share a marker."""

    def cut(spans: Column) -> Column:
        def covered(end: Column, i: Column) -> tuple[Column, Column]:
            return F.greatest(end, F.get(spans, i)["end"]), end

        def block(first: Column, ends: Column) -> Column:
            # Spark finds a place in a text by counting from its start, so a part of the text is cut out first.
            begin, last = F.get(ends, first), F.least(first + BLOCK, F.size(spans)) - 1
            part = F.substring(text, begin + 1, F.greatest(F.get(spans, last)["start"] - begin, F.lit(0)))

            def before(part: Column, i: Column) -> Column:
                end, start = F.get(ends, i), F.get(spans, i)["start"]
                return F.when(start < end, "").otherwise(F.concat(F.substring(part, end - begin + 1, start - end), F.lit(REDACTED)))

            return let(part, lambda p: F.array_join(F.transform(F.sequence(first, last), lambda i: before(p, i)), ""))

        def pieces(ends: Column) -> Column:
            return F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans) - 1, F.lit(BLOCK)), lambda first: block(first, ends)), "")

        rest = F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text))
        return F.when(F.size(spans) == 0, text).otherwise(F.concat(let(_running(F.size(spans), covered), pieces), rest))

    return let(secret_spans(text, cutoffs), cut)
