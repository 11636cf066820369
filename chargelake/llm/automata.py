"""Probabilistic automata that model the formats of short strings, inferred by state merging.

Examples form a prefix tree whose edges are character classes; each state counts the exact characters
it emits. States whose suffix distributions pass a Hoeffding test are merged (Carrasco and Oncina,
"Learning stochastic regular grammars by means of a state merging method", 1994). A fixed prefix thus
remains a chain of states, while a random body collapses into a loop.
"""

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

# Characters found in credentials, grouped into classes that formats tend to use as a whole.
CHARACTER_CLASSES = (
    string.digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
    *"+/_.=-",
)
START, END = "^", "$"

_CLASS_BY_CHARACTER = {
    character: char_class
    for char_class in (*CHARACTER_CLASSES, START, END)
    for character in char_class
}
_LITERAL_VISITS = 8


@dataclass(frozen=True)
class Automaton:
    """Transition table mapping each state's allowed characters to (log2 probability, next state). Starts in state 0."""

    steps: list[dict[str, tuple[float, int]]]

    def log_probability(self, value: str) -> float:
        log_prob, state = 0.0, 0
        for character in value + END:
            transition = self.steps[state].get(character)
            if transition is None:
                return -math.inf
            log_prob = log_prob + transition[0]
            state = transition[1]
        return log_prob


class _State:
    """A prefix tree node. Successors are built lazily, so long examples do not need a node per character."""

    def __init__(self, examples: list[str], depth: int = 0):
        self.examples, self.depth = examples, depth
        self.counts = Counter(example[depth] for example in examples)

    @cached_property
    def successors(self) -> dict[str, "_State"]:
        branches = defaultdict(list)
        for example in self.examples:
            branches[_CLASS_BY_CHARACTER[example[self.depth]]].append(example)
        return {
            char_class: _State(examples, self.depth + 1)
            for char_class, examples in branches.items()
            if char_class != END
        }

    @property
    def is_literal(self) -> bool:
        return len(self.counts) == 1 and self.counts.total() >= _LITERAL_VISITS

    def probabilities(self, alphabet: Iterable[str]) -> dict[str, float]:
        """Return smoothed emission probabilities.

        A literal state allows its own character; other states allow every character in their observed
        classes. Any remaining characters in `alphabet` share a single pseudocount.
        """
        weights, visits = dict(self.counts), self.counts.total()
        for char_class in (
            ()
            if self.is_literal
            else {_CLASS_BY_CHARACTER[character] for character in self.counts}
        ):
            class_count = sum(self.counts[character] for character in char_class)
            for character in char_class:
                weights[character] = (
                    class_count
                    * (self.counts[character] + 1)
                    / (class_count + len(char_class))
                )
        unseen = [character for character in alphabet if character not in weights]
        weights |= {character: 1 / len(unseen) for character in unseen}
        return {
            character: weight / (visits + bool(unseen))
            for character, weight in weights.items()
        }

    def after(self, character: str) -> "_State":
        """Return the next state. An unseen character class falls back to the most frequent character's transition."""
        fallback_classes = (
            _CLASS_BY_CHARACTER[seen] for seen, _ in self.counts.most_common()
        )
        return next(
            (
                self.successors[key]
                for key in (_CLASS_BY_CHARACTER[character], *fallback_classes)
                if key in self.successors
            ),
            self,
        )


def infer_automaton(examples: Iterable[str], significance: float = 0.01) -> Automaton:
    """Visit prefix tree states by descending frequency, merging each into the most similar compatible state, if any."""
    states = [_State([example + END for example in examples])]
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    while frontier := [
        (state, *edge)
        for state in states
        for edge in state.successors.items()
        if edge[1] not in states
    ]:
        parent, char_class, candidate = max(
            frontier, key=lambda edge: edge[2].counts.total()
        )
        by_similarity = sorted(
            states, key=lambda state: _max_frequency_difference(state, candidate)
        )
        target = next(
            (
                state
                for state in by_similarity
                if _are_compatible(state, candidate, tolerance)
            ),
            None,
        )
        if target is None:
            states.append(candidate)
        else:
            parent.successors[char_class] = target
            _fold(target, candidate)

    # After the fixed prefix, the sample covers too few paths to rule out any letter, digit or symbol of the format.
    prefix = _fixed_prefix(states[0])
    alphabet = [
        character
        for character in _CLASS_BY_CHARACTER
        if character.isalnum() or any(character in state.counts for state in states)
    ]

    def build_transitions(state: _State) -> dict[str, tuple[float, int]]:
        return {
            character: (math.log2(probability), states.index(state.after(character)))
            for character, probability in state.probabilities(
                () if state in prefix else alphabet
            ).items()
        }

    return Automaton([build_transitions(state) for state in states])


def build_class_markov_chain(
    bigram_counts: Mapping[str, int], smoothing: float = 20
) -> Automaton:
    """Build a first-order Markov chain over character classes from bigram counts, smoothed to accept any string."""
    states = (START, *CHARACTER_CLASSES, END)
    counts = {
        state: Counter(dict.fromkeys("".join(states[1:]), smoothing))
        for state in states
    }
    for (previous, character), count in bigram_counts.items():
        counts[_CLASS_BY_CHARACTER[previous]][character] += count

    def build_transitions(emissions: Counter) -> dict[str, tuple[float, int]]:
        return {
            character: (
                math.log2(count / emissions.total()),
                states.index(_CLASS_BY_CHARACTER[character]),
            )
            for character, count in emissions.items()
        }

    return Automaton([build_transitions(counts[state]) for state in states])


def _fixed_prefix(start: _State) -> list[_State]:
    """Return the chain of literal states that every example begins with."""
    chain, state = [], start
    while state.is_literal and state not in chain:
        chain.append(state)
        state = state.after(*state.counts)
    return chain


def _max_frequency_difference(left: _State, right: _State) -> float:
    """Return the largest difference between the states' relative frequencies of any character or class."""
    differences = Counter()
    for state, weight in (
        (left, 1 / left.counts.total()),
        (right, -1 / right.counts.total()),
    ):
        for character, count in state.counts.items():
            for event in {character, _CLASS_BY_CHARACTER[character]}:
                differences[event] += weight * count
    return max(map(abs, differences.values()))


def _are_compatible(target: _State, candidate: _State, tolerance: float) -> bool:
    """Check that the two states, and all pairs of corresponding descendants, are within the Hoeffding bound.

    States with fewer than `tolerance` squared visits are skipped, since no difference can exceed the bound.
    """
    bounds = (
        (
            left,
            right,
            tolerance * (left.counts.total() ** -0.5 + right.counts.total() ** -0.5),
        )
        for left, right in _iter_state_pairs(
            target, candidate, least_visits=tolerance**2
        )
    )
    return all(
        bound >= 1 or _max_frequency_difference(left, right) <= bound
        for left, right, bound in bounds
    )


def _fold(target: _State, candidate: _State) -> None:
    for left, right in _iter_state_pairs(target, candidate):
        left.counts.update(right.counts)
        left.successors, right.successors = right.successors | left.successors, {}


def _iter_state_pairs(
    target: _State, candidate: _State, least_visits: float = 0
) -> Iterator[tuple[_State, _State]]:
    """Yield the state pairs reached by the same string from both states. Terminates because `candidate` is a tree."""
    stack = [(target, candidate)]
    while stack:
        left, right = stack.pop()
        if right.counts.total() < least_visits:
            continue
        stack += [
            (left.successors[key], child)
            for key, child in right.successors.items()
            if key in left.successors
        ]
        yield left, right
