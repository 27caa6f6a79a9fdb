"""A finite-state transducer that counts byte-pair-encoding tokens.

Byte pair encoding has a local structure: a sequence of tokens is the encoding of a
word exactly when the word's start encodes to the first token and every neighbouring
pair of tokens encodes to itself.  So the last token of each prefix of a word follows
from the last tokens of shorter prefixes, and only those that a later token can still
reach matter.  Words that agree on them share a state, which makes the machine finite.

Each transition carries the change of the token count, so a word is counted by adding up
the changes along its path.  States and transitions are compiled when a text first needs
them and are kept; the last symbol of a word is a symbol of its own, as in vocabularies
that mark word ends.
"""

from __future__ import annotations

from collections.abc import Sequence

class State:
    """``text``: the end of the word so far in which a longer token may have begun; ``back``:
    for each distance back into it, the last token before that place and how many tokens
    fewer the word has up to there; ``moves``: next state and change of the count by symbol."""

    __slots__ = ("text", "back", "moves")

    def __init__(self, text: str, back: tuple[tuple[str | None, int], ...]):
        self.text, self.back, self.moves = text, back, {}


class TokenCountTransducer:
    """Counts the tokens of words under an ordered list of merges.

    ``merges`` holds pairs of token strings, best first; ``end`` is the mark that the
    vocabulary puts on the last symbol of a word.  ``max_states`` bounds memory: beyond
    it the machine starts anew, which costs time but changes no count.
    """

    def __init__(self, merges: Sequence[tuple[str, str]], end: str = "</w>",
                 max_states: int = 400_000):
        self.ranks = {pair: rank for rank, pair in enumerate(map(tuple, merges))}
        self.end = end
        self.max_states = max_states
        #: Tokens of two or more symbols, and every proper beginning of one.
        self.tokens = {a + b for a, b in self.ranks}
        self.begun = {token[:i] for token in self.tokens
                      for i in range(1, len(token.removesuffix(end)))}
        self._single: dict[str, bool] = {}
        self._pairs: dict[tuple[str, str], bool] = {}
        self._reset()

    def _reset(self) -> None:
        self.start = State("", ((None, 0),))
        self.states = {("", ((None, 0),)): self.start}

    def merge(self, symbols: list[str]) -> list[str]:
        """Byte pair encoding by its definition: join the best pair until none is left."""
        symbols, none = list(symbols), len(self.ranks)
        while len(symbols) > 1:
            ranks = [self.ranks.get(pair, none) for pair in zip(symbols, symbols[1:])]
            best = min(ranks)
            if best == none:
                break
            at = ranks.index(best)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def symbols(self, token: str) -> list[str]:
        body = token.removesuffix(self.end)
        parts = list(body)
        if len(body) < len(token):
            parts[-1] += self.end
        return parts

    def _stands(self, before: str | None, token: str) -> bool:
        """Whether encoding leaves ``token`` as it is, after the token ``before``."""
        if before is None:
            if token not in self._single:
                self._single[token] = self.merge(self.symbols(token)) == [token]
            return self._single[token]
        pair = (before, token)
        if pair not in self._pairs:
            if len(self._pairs) > 4 * self.max_states:
                self._pairs.clear()
            self._pairs[pair] = self.merge(self.symbols(before) + self.symbols(token)) == [before, token]
        return self._pairs[pair]

    def _compile(self, state: State, symbol: str) -> tuple[State, int]:
        """The transition from a state by a symbol; a word's last symbol leads to the start."""
        grown, last = state.text + symbol, len(state.text)
        for begin in range(last + 1):
            token = grown[begin:]
            before, fewer = state.back[last - begin]
            if (begin == last or token in self.tokens) and self._stands(before, token):
                change = 1 - fewer
                break
        if symbol.endswith(self.end):
            state.moves[symbol] = self.start, change
            return state.moves[symbol]
        kept = 0
        while kept < len(grown) and grown[kept:] not in self.begun:
            kept += 1
        places = [(token, 0)] + [(before, fewer + change) for before, fewer in state.back]
        key = (grown[kept:], tuple(places[:len(grown) - kept + 1]))
        if key not in self.states:
            self.states[key] = State(*key)
        state.moves[symbol] = self.states[key], change
        return state.moves[symbol]

    def count(self, word: str) -> int:
        """The number of tokens of one word (a run that is encoded by itself)."""
        if not word:
            return 0
        if len(self.states) > self.max_states:
            self._reset()
        state, total = self.start, 0
        for symbol in word[:-1]:
            state, change = state.moves.get(symbol) or self._compile(state, symbol)
            total += change
        symbol = word[-1] + self.end
        return total + (state.moves.get(symbol) or self._compile(state, symbol))[1]
