"""Generalised suffix automaton: one state machine that reads every substring of the texts added."""

from __future__ import annotations

from collections.abc import Iterable


class SuffixAutomaton:
    """States hold their transitions, their suffix link and the length of their longest string."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, symbols: Iterable) -> None:
        last = 0
        for symbol in symbols:
            last = self._extend(last, symbol)

    def _extend(self, last: int, word: int) -> int:
        nxt, link, length = self.next, self.link, self.length
        known = nxt[last].get(word)
        if known is not None and length[known] == length[last] + 1:
            return known
        if known is None:
            state = self._state({}, -1, length[last] + 1)
            p = last
            while p != -1 and word not in nxt[p]:
                nxt[p][word] = state
                p = link[p]
            if p == -1:
                link[state] = 0
                return state
        else:
            state, p = None, last
        q = nxt[p][word]
        if length[q] != length[p] + 1:
            copy = self._state(dict(nxt[q]), link[q], length[p] + 1)
            link[q] = copy
            while p != -1 and nxt[p].get(word) == q:
                nxt[p][word] = copy
                p = link[p]
            q = copy
        if state is None:
            return q
        link[state] = q
        return state

    def _state(self, following: dict, link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1
