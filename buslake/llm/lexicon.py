"""Fuzzy matching of words against a lexicon."""

import re
from collections.abc import Iterable

_ROOT, _DEAD = 0, 0
# Map common leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans(
    "013457@$!",
    "oieastasi",
)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")


def max_edit_distance(term: str) -> int:
    """Return the edits allowed for a term. Short terms get none, to avoid false positives."""
    return (len(term) >= 5) + (len(term) >= 9)


class FuzzyLexicon:
    """The Levenshtein automaton of every term, intersected with the trie of all terms.

    A state of the product automaton is the set of trie nodes reachable from the input so far, each
    with its minimum edit count (Schulz and Mihov, "Fast string correction with Levenshtein automata",
    2002). States are determinised lazily and cached, so once the cache is warm a word costs one
    lookup per character regardless of lexicon size. Most words are rejected after a few characters.
    """

    def __init__(self, terms: Iterable[str], max_states: int = 100_000):
        self.children = [{}]
        self.slack = [0]
        self.term_at = {}
        for term in terms:
            path = [_ROOT]
            for character in term:
                path.append(
                    self.children[path[-1]].setdefault(character, len(self.children))
                )
                if path[-1] == len(self.children):
                    self.children.append({})
                    self.slack.append(0)
            self.term_at[path[-1]] = term
            for node in path:
                self.slack[node] = max(self.slack[node], max_edit_distance(term))
        self.max_states = max_states
        self._forget_states()

    def _forget_states(self) -> None:
        self.numbers, self.states, self.moves, self.accepted = {}, [], [], []
        self._state([])
        self.start = self._state([(_ROOT, 0)])

    def _state(self, pending: list[tuple[int, int]]) -> int:
        """Get or create the state id for these `(node, edits)` pairs, closed under deletions."""
        min_edits = {}
        while pending:
            node, edits = pending.pop()
            if edits < min_edits.get(node, self.slack[node] + 1):
                min_edits[node] = edits
                if edits < self.slack[node]:
                    pending += [
                        (child, edits + 1) for child in self.children[node].values()
                    ]
        state = tuple(sorted(min_edits.items()))
        if state not in self.numbers:
            candidates = [
                (edits, self.term_at[node])
                for node, edits in state
                if node in self.term_at
            ]
            matches = [
                (edits, term)
                for edits, term in candidates
                if edits <= max_edit_distance(term)
            ]
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            self.accepted.append(min(matches, default=None))
        return self.numbers[state]

    def _step(self, state: int, character: str) -> int:
        successors = []
        for node, edits in self.states[state]:
            children = self.children[node]
            if character in children:
                successors.append((children[character], edits))
            if edits < self.slack[node]:
                successors += [
                    (next_node, edits + 1) for next_node in (node, *children.values())
                ]
        next_state = self.moves[state][character] = self._state(successors)
        return next_state

    def closest(self, word: str) -> tuple[int, str] | None:
        """Return `(edits, term)` for the nearest term within its edit limit, or None.

        Ties are broken lexicographically.
        """
        if len(self.states) > self.max_states:
            self._forget_states()
        state, transitions = self.start, self.moves
        for character in word:
            next_state = transitions[state].get(character)
            state = self._step(state, character) if next_state is None else next_state
            if state == _DEAD:
                return None
        return self.accepted[state]

    def reading(self, word: str) -> tuple[bool, int, str] | None:
        """Return `(obfuscated, edits, term)` for a word's best match, or None; lower tuples are better.

        If there is no direct match, leetspeak and repeated characters are normalized first. This
        costs no edits, so obfuscated forms of short or misspelled terms still match.
        """
        if match := self.closest(word):
            return False, *match
        if not word.isdigit() and (
            not word.isalpha() or _REPEATED_CHAR_PATTERN.search(word)
        ):
            normalized = word.translate(_LEETSPEAK_TABLE)
            variants = {
                _REPEATED_CHAR_PATTERN.sub(replacement, normalized)
                for replacement in (r"\1", r"\1\1")
            }
            match = min(filter(None, map(self.closest, variants)), default=None)
        return match and (True, *match)

    def recognise(self, word: str) -> str | None:
        """Return the term that `reading` matches for a word, or None."""
        match = self.reading(word)
        return match and match[2]
