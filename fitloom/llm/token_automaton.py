"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

Construction starts from one state with a self-loop for every byte. Each merge
`left right -> merged`, in rank order, then adds (Berglund, Martens and van der Merwe, 2024):

- for every path `left, right`, a transition on `merged` to the same target state;
- a copy of the target state of `left` with no transition on `right`, as the new target of `left`.

All transitions on a token share one target state, so a single table stores the targets. A state
with no transition on `right` also has none on later merges that start with it. Tokens are numbered
so that these form a contiguous interval, and a second table stores each state's excluded intervals
instead of its many transitions.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

MergeRule = tuple[int, int, int]
START_STATE = 0
NONE = -1
_DEAD, _ROOT = 0, 1
# One vectorized step over all words costs about as much as this many scalar steps.
_SMALL_BATCH_WORDS = 24


@dataclass(frozen=True)
class TokenAutomaton:
    """Transition tables of the DFA. Tokens are represented by their vocabulary ids."""

    # Per token: its length in bytes, its target state, and its preorder number.
    sizes: np.ndarray
    targets: np.ndarray
    numbers: np.ndarray
    # Sorted bounds of all excluded intervals, each encoded as `state * n_tokens + number`.
    gaps: np.ndarray
    # A trie over the token bytes, one nibble per level. `longest` maps each node to the longest
    # token on its path, and `shorter` maps each token to the longest token that is a proper prefix.
    trie: np.ndarray
    longest: np.ndarray
    shorter: np.ndarray

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the next state for each state and token, or `NONE` if there is no transition."""
        transition_keys = (
            states.astype(np.int64) * len(self.sizes) + self.numbers[tokens]
        )
        is_excluded = self.gaps.searchsorted(transition_keys, "right") & 1
        return np.where(is_excluded, NONE, self.targets[tokens])

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize non-empty words, returning the tokens and the word offsets into them.

        A backtracking search advances all words in lockstep, trying longer tokens first. Only one
        path reaches any position, so none is entered twice and the time is linear in word length.
        The last few words, which are the longest, are finished individually.
        """
        longest_match = self._longest_tokens(data, offsets)
        incoming, outgoing = np.full((2, len(data) + 1), NONE, np.int32)
        start, end = offsets[:-1], offsets[1:]
        position, token = start.copy(), longest_match[start]
        while len(position) > _SMALL_BATCH_WORDS:
            state = np.where(
                position == start, START_STATE, self.targets[incoming[position]]
            )
            advancing = np.flatnonzero(self.step(state, token) != NONE)
            accepted, token = token[advancing], self.shorter[token]
            next_position = position[advancing] + self.sizes[accepted]
            outgoing[position[advancing]], incoming[next_position] = accepted, accepted
            position[advancing], token[advancing] = (
                next_position,
                longest_match[next_position],
            )

            unfinished = np.flatnonzero(position < end)
            start, end, position, token = (
                arr[unfinished] for arr in (start, end, position, token)
            )
            while len(backtracking := np.flatnonzero(token == NONE)):
                prev_token = incoming[position[backtracking]]
                position[backtracking] -= self.sizes[prev_token]
                outgoing[position[backtracking]], token[backtracking] = (
                    NONE,
                    self.shorter[prev_token],
                )
        for word_state in np.column_stack([start, end, position, token]).tolist():
            self._finish(
                word_state, *map(memoryview, (longest_match, incoming, outgoing))
            )
        token_starts = np.flatnonzero(outgoing != NONE)
        return outgoing[token_starts], token_starts.searchsorted(offsets)

    def _finish(
        self,
        word_state: list[int],
        longest_match: memoryview,
        incoming: memoryview,
        outgoing: memoryview,
    ) -> None:
        """Run the remaining steps of `encode` for a single word."""
        start, end, position, token = word_state
        tables = self.sizes, self.targets, self.numbers, self.gaps, self.shorter
        sizes, targets, numbers, gaps, shorter = map(memoryview, tables)
        while position < end:
            state = START_STATE if position == start else targets[incoming[position]]
            if token == NONE:
                prev_token = incoming[position]
                position -= sizes[prev_token]
                outgoing[position], token = NONE, shorter[prev_token]
            elif bisect_right(gaps, state * len(sizes) + numbers[token]) & 1:
                token = shorter[token]
            else:
                outgoing[position] = token
                position += sizes[token]
                incoming[position], token = token, longest_match[position]

    def _longest_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each byte that does not cross a word boundary."""
        matches = np.full(len(data) + 1, NONE, np.int32)
        has_next_byte = np.ones(len(data), bool)
        has_next_byte[offsets[1:] - 1] = False
        start = np.arange(len(data))
        node = np.int32(_ROOT)
        depth = 0
        while len(start):
            byte = data[depth:].take(start)
            node = self.trie.take(
                16 * self.trie.take(16 * node + (byte >> 4)) + (byte & 15)
            )
            active = np.flatnonzero(node != _DEAD)
            start = start.take(active)
            node = node.take(active)
            matches[start] = self.longest.take(node)
            can_extend = has_next_byte[depth:].take(start)
            start = start[can_extend]
            node = node[can_extend]
            depth = depth + 1
        return matches


def compile_merges(vocab: list[bytes], merges: Sequence[MergeRule]) -> TokenAutomaton:
    """Compile `(left, right, merged)` rules into a DFA. `vocab` must include every single byte."""
    alphabet = [
        token for token, token_bytes in enumerate(vocab) if len(token_bytes) == 1
    ]
    if sorted(vocab[token][0] for token in alphabet) != list(range(256)):
        raise ValueError("the vocabulary must have one token for every byte")
    numbers, interval_ends = _number_tokens_preorder(len(vocab), alphabet, merges)

    # During construction, a state is its tuple of excluded bounds, which deduplicates equal states.
    target_states: dict[int, tuple[int, ...]] = dict.fromkeys(alphabet, ())
    for left, right, merged in merges:
        excluded = numbers[right], interval_ends[right]
        interval_ends[left] = numbers[merged]
        left_state = target_states.get(left)
        if (
            left_state is None
            or right not in target_states
            or bisect_right(left_state, numbers[right]) % 2
        ):
            continue
        target_states[merged] = target_states[right]
        target_states[left] = _exclude_interval(left_state, *excluded)

    state_ids = {(): START_STATE}
    targets = np.full(len(vocab), NONE, np.int32)
    for token, bounds in target_states.items():
        targets[token] = state_ids.setdefault(bounds, len(state_ids))
    gaps = [
        np.array(bounds, np.int64) + state * len(vocab)
        for bounds, state in state_ids.items()
    ]
    sizes = np.array(list(map(len, vocab)))
    trie_tables = map(np.array, _build_trie(vocab, list(target_states)))
    return TokenAutomaton(
        sizes, targets, np.array(numbers), np.concatenate(gaps), *trie_tables
    )


def _number_tokens_preorder(
    n_tokens: int, alphabet: list[int], merges: Sequence[MergeRule]
) -> tuple:
    """Number tokens in preorder, with each merge a child of its left token, latest merge first.

    Also returns the exclusive end of each token's subtree interval.
    """
    seen, children = set(alphabet), defaultdict(list)
    for left, right, merged in merges:
        if left not in seen or right not in seen or merged in seen:
            raise ValueError("every merge must make a new token out of earlier ones")
        seen.add(merged)
        children[left].append(merged)

    numbers = [0] * n_tokens
    subtree_sizes = [1] * n_tokens
    stack = list(alphabet)
    for number in range(len(seen)):
        token = stack.pop()
        numbers[token] = number
        stack += children[token]
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
    return numbers, [number + size for number, size in zip(numbers, subtree_sizes)]


def _exclude_interval(bounds: tuple[int, ...], start: int, end: int) -> tuple[int, ...]:
    lo = bisect_left(bounds, start)
    hi = bisect_right(bounds, end)
    start_bound = () if lo % 2 else (start,)
    end_bound = () if hi % 2 else (end,)
    return bounds[:lo] + start_bound + end_bound + bounds[hi:]


def _build_trie(vocab: list[bytes], tokens: list[int]) -> tuple[array, array, array]:
    empty_node = array("i", [_DEAD]) * 16
    trie = empty_node * 2
    longest = array("i", [NONE]) * 2
    shorter = array("i", [NONE]) * len(vocab)
    for token in sorted(tokens, key=vocab.__getitem__):
        node = _ROOT
        for nibble in vocab[token].hex():
            slot = 16 * node + int(nibble, 16)
            if trie[slot] == _DEAD:
                trie[slot] = len(longest)
                trie += empty_node
                longest.append(longest[node])
            node = trie[slot]
        shorter[token], longest[node] = longest[node], token
    return trie, longest, shorter
