"""One automaton that knows every run of words in a set of templates.

It reads a text once and always knows the longest run of words ending here that also stands in a
template (the matching statistic), at a constant cost per word however many templates there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Generalised suffix automaton over sequences of words.

    Each state stands for runs that end at the same places of the templates; ``length`` is its longest run,
    ``link`` the state of the longest run's suffixes that also end elsewhere.
    """

    def __init__(self, templates: Iterable[list[bytes]], least: int):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [[]]
        self.whole: dict[int, list[int]] = {}
        lengths = []
        for number, words in enumerate(templates):
            lengths.append(len(words))
            state = 0
            for at, word in enumerate(words, 1):
                state = self._extend(state, word)
                self.ends[state].append((number, at))
            if words:
                self.whole.setdefault(state, []).append(number)
        self.words = {word for steps in self.next for word in steps}
        self._finish(lengths, least)

    def _add(self, length: int, steps: dict[bytes, int], link: int) -> int:
        self.next.append(steps)
        self.link.append(link)
        self.length.append(length)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, state: int, target: int, word: bytes) -> int:
        """State for the runs of ``target`` that are no longer than one step from ``state``."""
        if self.length[target] == self.length[state] + 1:
            return target
        made = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = made
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = made
            state = self.link[state]
        return made

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, self.next[last][word], word)
        made = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = made
            last = self.link[last]
        if last >= 0:
            self.link[made] = self._split(last, self.next[last][word], word)
        return made

    def _finish(self, lengths: list[int], least: int) -> None:
        """Pass places down the links, for runs of ``least`` words and more, and whole templates up."""
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(order):
            if self.length[self.link[state]] >= least:
                self.ends[self.link[state]] += self.ends[state]
        # Templates that end where a state's runs end, longest first; a run must be as long as they are.
        self.closed: list[list[tuple[int, int]]] = [[] for _ in self.next]
        for state in order:
            own = [(lengths[number], number) for number in self.whole.get(state, [])]
            self.closed[state] = own + self.closed[self.link[state]]

    def read(self, words: list[bytes]) -> Iterator[tuple[int, int, int, bool]]:
        """Steps through a text: (end, length of the match that ends there, state, last step of the match).

        Ends count from 1. Words that no template holds give no step.
        """
        state = length = 0
        steps, known = self.next, self.words
        for at, word in enumerate(words):
            if word not in known:
                if length:
                    yield at, length, state, True
                state = length = 0
                continue
            if length:
                yield at, length, state, word not in steps[state]
            while word not in steps[state]:
                state = self.link[state]
                length = self.length[state]
            state = steps[state][word]
            length += 1
        if length:
            yield len(words), length, state, True
