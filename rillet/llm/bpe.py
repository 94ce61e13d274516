"""Byte-pair encoding as a deterministic transducer, built while it reads.

A unit is a piece of text that merges never cross, such as a word with its
leading space.  In an encoded unit every two neighbouring tokens also encode to
themselves alone, and the encoding of a prefix ends in one certain token.  So
the token that ends at a position follows from the tokens that end shortly
before it, as far back as a vocabulary token can still grow.  That short history
is the transducer's state.  Each transition is annotated with the change it
makes to the number of emitted tokens.  States and transitions are added when a
text first needs them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: A worker forgets its tables when they hold this many entries.
MAX_STATES = 200_000
MAX_PAIRS = 300_000
MAX_UNITS = 400_000

#: ``rank(left, right)``: the order of merging two symbols, or None if they don't merge.
Rank = Callable[[object, object], "float | None"]


def merge(symbols: list, rank: Rank, least: int = 1) -> list:
    """Plain byte-pair encoding: merge the pair of lowest rank, leftmost first, until none or ``least`` symbols are left."""
    symbols = list(symbols)
    while len(symbols) > least:
        ranks = [(r, i) for i in range(len(symbols) - 1) if (r := rank(symbols[i], symbols[i + 1])) is not None]
        if not ranks:
            break
        i = min(ranks)[1]
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


class State(dict):
    """Transitions by symbol: the next state, the change in the number of emitted tokens, and the token that ends there.

    ``history[k]`` belongs to the position before ``pending[k]``: what of the
    token that ends there can still merge, and the count there less the count
    here.
    """

    __slots__ = ("transducer", "pending", "history")

    def __init__(self, transducer: Transducer, pending, history: tuple):
        self.transducer, self.pending, self.history = transducer, pending, history

    def __missing__(self, symbol) -> tuple[State, int, object]:
        t = self.transducer
        text = self.pending + t.single(symbol)
        for k, (before, count) in enumerate(self.history):
            token = text[k:]
            if (token in t.tokens or len(token) == 1) and t.fits(before, token):
                break
        else:
            raise ValueError(f"no token of the vocabulary ends {text!r}")
        change = count + 1 if t.counting else 0
        keep = 0
        while keep < len(text) and text[keep:] not in t.starts:
            keep += 1
        history = (*((b, c - change) for b, c in self.history[keep:]), (t.edge(token), 0))
        key = (text[keep:], history)
        if (to := t.states.get(key)) is None:
            to = t.states[key] = State(t, text[keep:], history)
        self[symbol] = to, change, token
        return self[symbol]


class Transducer:
    """Encodes units over a vocabulary of ``bytes`` or ``str`` tokens.

    Symbols outside the vocabulary stand alone and never merge.  Without
    ``counting``, transitions carry tokens only, which takes fewer states.
    """

    def __init__(self, vocabulary: set, rank: Rank, counting: bool = True):
        self.counting = counting
        self.rank = rank
        self.empty = next(iter(vocabulary))[:0]
        self.single = (lambda c: bytes((c,))) if isinstance(self.empty, bytes) else (lambda c: c)
        self.tokens = {t for t in vocabulary if t}
        self.starts = {t[:n] for t in self.tokens for n in range(1, len(t))}
        self.longest = max(map(len, self.tokens))
        self.pairs: dict = {}
        self.trees: dict = {}
        self.edges: dict = {}
        self.shared: dict = {}
        self.states: dict[tuple, State] = {}

    def _start(self) -> State:
        """The state before the first symbol: nothing pending, no token, no count."""
        if not 0 < len(self.states) < MAX_STATES:
            self.states.clear()
            self.states[self.empty, (((), 0),)] = State(self, self.empty, (((), 0),))
        return next(iter(self.states.values()))

    def built(self, token) -> tuple | None:
        """How merging makes ``token`` from its symbols: (left, right, rank), or None if it doesn't.

        A single symbol is there from the start: (None, None, -1).
        """
        if token not in self.trees:
            left = [token[i : i + 1] for i in range(len(token))]
            tree = (None, None, -1) if len(left) == 1 else None
            if tree is None and len(left := merge(left, self.rank, 2)) == 2 and (rank := self.rank(*left)) is not None:
                tree = (*left, rank)
            self.trees[token] = tree
        return self.trees[token]

    def _spine(self, token, side: int) -> list[tuple]:
        """The symbols that reach one end of ``token`` while it is built: each with the ranks that make and end it."""
        spine, until = [], float("inf")
        while token is not None:
            tree = self.built(token)
            spine.append((token, tree[2], until))
            token, until = tree[side], tree[2]
        return spine

    def edge(self, token) -> tuple:
        """What of a token can merge with a symbol after it, while it is built or later.

        Tokens with equal edges lead to the same encodings from here on.
        """
        if (known := self.edges.get(token)) is None:
            known = tuple(x for x in self._spine(token, 1) if x[0] in self.starts)
            known = self.edges[token] = self.shared.setdefault(known, known)
        return known

    def fits(self, edge: tuple, right) -> bool:
        """Whether ``right`` stands after a token with this edge in an encoding; the edge is empty at the start.

        It doesn't if a merge across their border comes while both of its
        symbols are there.  Of equal merges the leftmost comes first.
        """
        key = (edge, right)
        if (known := self.pairs.get(key)) is None:
            if len(self.pairs) >= MAX_PAIRS:
                self.pairs.clear()
            known = self.built(right) is not None and not any(
                (rank := self.rank(x, y)) is not None and max(x_from, y_from) <= rank and rank < x_until and rank <= y_until
                for x, x_from, x_until in edge
                for y, y_from, y_until in (self._spine(right, 0) if edge else ())
            )
            self.pairs[key] = known
        return known

    def count(self, unit) -> int:
        """Tokens in the encoding of ``unit``."""
        state, total = self._start(), 0
        for symbol in unit:
            state, change, _ = state[symbol]
            total += change
        return total

    def encode(self, unit) -> list:
        """The tokens of ``unit``, traced back from its end."""
        state, ends = self._start(), []
        for symbol in unit:
            state, _, token = state[symbol]
            ends.append(token)
        tokens, i = [], len(unit)
        while i:
            tokens.append(ends[i - 1])
            i -= len(tokens[-1])
        return tokens[::-1]


class WordMerger:
    """Byte-pair encoding of many short words at once: all words take one merge per step.

    Symbols are the pieces of a vocabulary, each with a rank, and the characters
    that pieces consist of.  Any two neighbours whose joint text is a piece merge.
    """

    NONE = np.iinfo(np.int32).max

    def __init__(self, ranks: dict[str, int]):
        self.pieces = list(dict.fromkeys([*ranks, *(c for piece in ranks for c in piece)]))
        number = {piece: k for k, piece in enumerate(self.pieces)}
        # One symbol stands for no merge and for the places after a word, those beyond it for characters outside the vocabulary.
        self.other = len(self.pieces)
        self.of_character = np.arange(0x110000, dtype=np.int32) + self.other + 1
        self.base = self.other + 1 + len(self.of_character)
        for piece, k in number.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = k
        pairs = {
            number[piece[:at]] * self.base + number[piece[at:]]: number[piece]
            for piece in ranks
            for at in range(1, len(piece))
            if piece[:at] in number and piece[at:] in number
        }
        keys = np.array(sorted(pairs), np.int64)
        self.keys, self.merged = np.r_[keys, -1], np.array([*(pairs[k] for k in keys.tolist()), self.other], np.int32)
        self.rank = np.full(self.other + 1, self.NONE, np.int32)
        self.rank[[number[p] for p in ranks]] = list(ranks.values())

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol that each pair merges into, or ``other``."""
        wanted = left.astype(np.int64) * self.base + right
        at = np.searchsorted(self.keys[:-1], wanted)
        return np.where(self.keys[at] == wanted, self.merged[at], np.int32(self.other))

    def text(self, symbol: int) -> str:
        return self.pieces[symbol] if symbol < self.other else chr(symbol - self.other - 1)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of each word, one word per row, and how many there are."""
        counts = np.array([len(w) for w in words])
        width = int(counts.max()) + 1
        symbols = np.full((len(words), width), self.other, np.int32)
        characters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols[np.arange(width) < counts[:, None]] = self.of_character[characters]
        into = np.full((len(words), width), self.other, np.int32)
        into[:, :-1] = self._joined(symbols[:, :-1], symbols[:, 1:])
        rows, out, places = np.arange(len(words)), symbols.copy(), np.arange(width)
        while len(rows):
            at = self.rank[into].argmin(1)
            new = into[np.arange(len(rows)), at]
            more = new != self.other
            if not more.all():
                out[rows[~more]] = symbols[~more]
                rows, symbols, into, at, new = rows[more], symbols[more], into[more], at[more], new[more]
            counts[rows] -= 1
            # What stands after the merged pair moves one place to the left.
            each = np.arange(len(rows))
            source = np.minimum(places + (places > at[:, None]), width - 1) + width * each[:, None]
            symbols, into = symbols.take(source), into.take(source)
            symbols[each, at] = new
            into[each, at] = self._joined(new, symbols[each, np.minimum(at + 1, width - 1)])
            before = np.flatnonzero(at)
            into[before, at[before] - 1] = self._joined(symbols[before, at[before] - 1], new[before])
        return out, counts
