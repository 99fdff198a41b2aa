"""Fuzzy matching of lexicon terms, with context scores for each match."""

import re
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

# Letters and digits, plus symbols commonly substituted for letters.
TOKEN = re.compile(r"[^\W_]+(?:[@$*]+[^\W_]+)*")
LOOKALIKES = str.maketrans("013457@$", "oieastas")
# A term ending in this marker is a stem and matches any word with that prefix.
STEM_MARK = "-"
MAX_EDITS = 2

CONTEXT_WORDS = 6
QUOTATION = re.compile(
    r""""[^"\n]*"|„[^„“\n]*“|“[^“”\n]*”|‘[^‘’\n]*’|«[^«»\n]*»|(?<!\w)'[^'\n]*'(?!\w)|^>.*""",
    re.M,
)
# English, German, French and Spanish cue words for reported speech or discussion of a word.
REPORTING = frozenset(
    """said says wrote called calling quoted quote reported word term slur insult means
    sagte schrieb nannte zitat wort begriff dit écrit traité citation mot terme
    dijo escribió llamó cita palabra término""".split()
)
# Second-person pronouns in the same languages. "du" is excluded because it is a French article.
ADDRESSING = frozenset(
    "you your yourself dich dir dein ihr euch tu toi vous votre tú usted vosotros".split()
)
_MAX_STATES = 20_000


class LexiconMatch(NamedTuple):
    """A word that matches the term at index ``term`` with edit distance ``edits``.

    ``start`` and ``end`` are code point offsets. The context scores range from 0 to 1: ``quoted``
    flags a word inside a quotation, while ``reported`` and ``addressed`` measure its proximity to a
    reported-speech cue and a second-person pronoun, respectively.
    """

    term: int
    edits: int
    quoted: float
    reported: float
    addressed: float
    start: int
    end: int


@dataclass(eq=False, slots=True)
class _Node:
    """A trie node. ``budget`` is the maximum edit distance allowed by any term in its subtree."""

    open_ended: bool = False
    budget: int = 0
    term: int | None = None
    children: dict[str, "_Node"] = field(default_factory=dict)


@dataclass(eq=False, slots=True)
class _State:
    """An automaton state: the trie nodes reachable so far, each with its minimum edit distance."""

    reach: dict[_Node, int]
    match: tuple[int, int] | None
    moves: dict[str, "_State"] = field(default_factory=dict)


def folded(word: str) -> str:
    """Lowercase a word and map lookalike characters to letters. Numbers are left unchanged."""
    return word if word.isdigit() else word.lower().translate(LOOKALIKES)


def max_edit_distance(term: str) -> int:
    """Return the allowed edits: 0 for stems and terms under 5 letters, 1 for 5 to 7, otherwise 2."""
    return 0 if term.endswith(STEM_MARK) else min(max(len(term) - 2, 0) // 3, MAX_EDITS)


class Lexicon:
    """Fuzzy matcher built as the product of a Levenshtein automaton and a trie of ``terms``.

    States are built lazily and cached, so after warm-up a word costs one lookup per character
    regardless of the number of terms. ``ordinary`` is an allowlist of words that are known not to
    be misspellings and never match.
    """

    def __init__(self, terms: Sequence[str], ordinary: Iterable[str] = ()):
        self._terms = terms
        self._ordinary = frozenset(ordinary)
        self._root = _Node(budget=MAX_EDITS)
        for term_index, term in enumerate(terms):
            node = self._root
            for char in term:
                node = node.children.setdefault(
                    char, _Node(open_ended=char == STEM_MARK)
                )
                node.budget = max(node.budget, max_edit_distance(term))
            node.term = term_index
        self._restart()
        self.match = lru_cache(maxsize=2**17)(self._match)

    def hits(self, text: str) -> list[LexiconMatch]:
        """Return all term matches in ``text``, in order of occurrence."""
        matches = {
            word: match
            for word in set(TOKEN.findall(text))
            if (match := self.match(word))
        }
        if not matches:
            return []
        tokens = list(TOKEN.finditer(text))
        quote_boundaries = [
            offset
            for quotation in QUOTATION.finditer(text)
            for offset in quotation.span()
        ]

        def score_proximity(index: int, cues: frozenset[str]) -> float:
            window = range(
                max(index - CONTEXT_WORDS, 0),
                min(index + CONTEXT_WORDS + 1, len(tokens)),
            )
            neighbours = (i for i in window if i != index)
            gaps = [
                abs(i - index) - 1 for i in neighbours if tokens[i][0].lower() in cues
            ]
            return 1 - min(gaps, default=CONTEXT_WORDS) / CONTEXT_WORDS

        return [
            LexiconMatch(
                *matches[token[0]],
                float(bisect_right(quote_boundaries, token.start()) % 2),
                score_proximity(index, REPORTING),
                score_proximity(index, ADDRESSING),
                *token.span(),
            )
            for index, token in enumerate(tokens)
            if token[0] in matches
        ]

    def _match(self, word: str) -> tuple[int, int] | None:
        """Return the closest term's index and edit distance, or None. The lowest index wins ties."""
        word = folded(word)
        if word in self._ordinary:
            return None
        if len(self._states) > _MAX_STATES:
            self._restart()
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if not state.reach:
                break
        return state.match

    def _restart(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._start = self._state([(self._root, 0)])

    def _move(self, state: _State, char: str) -> _State:
        successors = []
        for node, edits in state.reach.items():
            successors.append((node, edits + (not node.open_ended)))
            successors += [
                (child, edits + (label != char))
                for label, child in node.children.items()
            ]
        state.moves[char] = self._state(successors)
        return state.moves[char]

    def _state(self, pending: list[tuple[_Node, int]]) -> _State:
        """Get or create the state for the epsilon closure (skipped term letters) of ``pending``."""
        reachable: dict[_Node, int] = {}
        while pending:
            node, edits = pending.pop()
            if edits < reachable.get(node, node.budget + 1):
                reachable[node] = edits
                for child in node.children.values():
                    pending.append((child, edits + (not child.open_ended)))
        accepted = [
            (node.term, edits)
            for node, edits in reachable.items()
            if node.term is not None
            and edits <= max_edit_distance(self._terms[node.term])
        ]
        match = min(accepted, key=lambda candidate: candidate[::-1], default=None)
        return self._states.setdefault(
            frozenset(reachable.items()), _State(reachable, match)
        )
