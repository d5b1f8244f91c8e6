"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

Construction starts from one state with a self-loop for every base symbol, then applies each merge (u, v): every
transition on u gets a sibling transition on uv, and u is redirected to a copy of its old target state without the
transition on v (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024). Each word
corresponds to exactly one path, whose labels are its tokens.

Two properties keep the tables small. First, all transitions with the same label share a target state. Second, tokens
can be numbered so that each merge removes one contiguous range (v and the tokens that later merges extend it into),
so a state can be stored as a list of excluded ranges.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# Terminates every word in the input and is never part of a token.
WORD_END = 0
NO_TOKEN = -1
# Below this many unfinished words, a vectorized step costs more than processing each word individually.
_SMALL_BATCH_WORDS = 48


class Automaton(NamedTuple):
    """Lookup tables for the BPE tokenization DFA.

    Tables indexed by token ID have a final entry for `NO_TOKEN`, which leads to the start state.

    `letter` maps symbols that share a token to one canonical symbol. The state reached by token s has a transition on
    t unless an odd number of `gaps` are at most `target[s] + number[t]`. `shorter` maps a token to the longest token
    that is a proper prefix of it. The last three tables form a trie of the token strings: a bitmap with one bit per
    node and symbol, the count of set bits before each 64-bit block, and the longest token on the path to each node.
    """

    letter: np.ndarray
    target: np.ndarray
    number: np.ndarray
    gaps: np.ndarray
    length: np.ndarray
    shorter: np.ndarray
    branches: np.ndarray
    branches_before: np.ndarray
    longest: np.ndarray

    @classmethod
    def compile(
        cls, alphabet: Sequence[int], merges: Sequence[tuple[int, int, int]]
    ) -> "Automaton":
        """Build the DFA from a base alphabet and a list of BPE merges.

        `alphabet` holds the token ID of each symbol, starting at symbol 1. `merges` holds (left, right, merged) tuples
        in priority order.

        Raises ValueError unless each merge creates a new token from existing ones, as in a trained merge list.
        """
        vocab_size = 1 + max([*alphabet, *(merged for _, _, merged in merges)])
        token_text = {token: chr(symbol) for symbol, token in enumerate(alphabet, 1)}
        letter = np.array(
            [WORD_END, *(ord(token_text[token]) for token in alphabet)], np.int32
        )
        number, removed_counts = _number_tokens(list(token_text), merges, vocab_size)
        start_state: list[int] = []
        state_after = dict.fromkeys(alphabet, start_state)
        for (left, right, merged), count in zip(merges, removed_counts):
            low, high = number[right], number[right] + count
            # A merge is a no-op if its two tokens can never be adjacent.
            if (
                left in token_text
                and right in token_text
                and bisect_right(state := state_after[left], low) % 2 == 0
            ):
                token_text[merged], state_after[merged] = (
                    token_text[left] + token_text[right],
                    state_after[right],
                )
                low_index = bisect_left(state, low)
                high_index = bisect_right(state, high)
                state_after[left] = (
                    state[:low_index]
                    + [low] * (1 - low_index % 2)
                    + [high] * (1 - high_index % 2)
                    + state[high_index:]
                )

        states = {id(state): state for state in (start_state, *state_after.values())}
        offsets = {key: index * (vocab_size + 1) for index, key in enumerate(states)}
        dtype = np.min_scalar_type(len(states) * (vocab_size + 1))
        gaps = np.concatenate(
            [
                np.array(state, dtype) + dtype.type(offsets[key])
                for key, state in states.items()
            ]
        )
        target = np.zeros(vocab_size + 1, dtype)
        length = np.zeros(vocab_size + 1, np.int32)
        target[list(state_after)] = [
            offsets[id(state)] for state in state_after.values()
        ]
        length[list(token_text)] = [len(text) for text in token_text.values()]
        return cls(
            letter,
            target,
            np.array(number, dtype),
            gaps,
            length,
            *_build_trie(token_text, len(letter), vocab_size),
        )

    def encode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the token ending at each position, or `NO_TOKEN`. Every word must be followed by `WORD_END`.

        Each word takes the longest transition that matches its next symbols and backtracks at a dead end. Only one
        path leads to any position, so no position is visited twice. Each step is vectorized across words.
        """
        longest = self._longest_tokens(self.letter[symbols])
        tokens = np.full(len(symbols), NO_TOKEN, np.int32)
        positions = np.flatnonzero(
            (symbols != WORD_END) & (np.roll(symbols, 1) == WORD_END)
        )
        candidates = longest[positions]
        while len(positions) >= _SMALL_BATCH_WORDS:
            previous = tokens[positions - 1]
            exhausted = candidates == NO_TOKEN
            excluded = (
                np.searchsorted(
                    self.gaps, self.target[previous] + self.number[candidates], "right"
                )
                & 1
            )
            advancing = np.flatnonzero(~exhausted & (excluded == 0))
            backtracking = np.flatnonzero(exhausted)
            positions[advancing] += self.length[candidates[advancing]]
            tokens[positions[advancing] - 1] = candidates[advancing]
            tokens[positions[backtracking] - 1] = NO_TOKEN
            positions[backtracking] -= self.length[previous[backtracking]]
            candidates = self.shorter[np.where(exhausted, previous, candidates)]
            candidates[advancing] = longest[positions[advancing]]
            unfinished = symbols[positions] != WORD_END
            positions = positions[unfinished]
            candidates = candidates[unfinished]
        for position, candidate in zip(positions.tolist(), candidates.tolist()):
            self._finish_word(
                position, candidate, memoryview(longest), memoryview(tokens)
            )
        return tokens

    def _finish_word(
        self, position: int, candidate: int, longest: memoryview, tokens: memoryview
    ) -> None:
        tables = (self.target, self.number, self.gaps, self.length, self.shorter)
        target, number, gaps, length, shorter = map(memoryview, tables)
        while longest[position] != NO_TOKEN:
            previous = tokens[position - 1]
            if candidate == NO_TOKEN:
                tokens[position - 1] = NO_TOKEN
                position = position - length[previous]
                candidate = shorter[previous]
            elif bisect_right(gaps, target[previous] + number[candidate]) & 1:
                candidate = shorter[candidate]
            else:
                position += length[candidate]
                tokens[position - 1], candidate = candidate, longest[position]

    def _longest_tokens(self, symbols: np.ndarray) -> np.ndarray:
        deepest_nodes = np.zeros(len(symbols), np.int32)
        starts = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        depth = 0
        while len(starts):
            bit_indices = nodes * len(self.letter) + symbols[depth:][starts]
            block_indices = bit_indices >> 6
            # Shift this branch's bit into the sign position, leaving the bits of earlier branches below it.
            shifted_bits = self.branches[block_indices] << (63 - (bit_indices & 63))
            active = np.flatnonzero(shifted_bits < 0)
            nodes = self.branches_before[block_indices[active]] + np.bitwise_count(
                shifted_bits[active].view(np.uint64)
            )
            starts, depth = starts[active], depth + 1
            deepest_nodes[starts] = nodes
        return self.longest[deepest_nodes]


def _number_tokens(
    alphabet: Sequence[int], merges: Sequence[tuple[int, int, int]], vocab_size: int
) -> tuple[list, list]:
    """Number tokens in preorder: each comes directly before the tokens that extend it, latest merge first.

    Returns the numbering and the size of the range that each merge removes.
    """
    known_tokens = set(alphabet)
    for left, right, merged in merges:
        if (
            merged in known_tokens
            or left not in known_tokens
            or right not in known_tokens
        ):
            raise ValueError(
                f"the merge into token {merged} doesn't make a new token from earlier ones"
            )
        known_tokens.add(merged)

    subtree_sizes = [1] * vocab_size
    number = [0] * (vocab_size + 1)
    removed_counts = []
    for left, right, merged in reversed(merges):
        number[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        removed_counts.append(subtree_sizes[right])
    for token, offset in zip(
        alphabet, accumulate((subtree_sizes[token] for token in alphabet), initial=0)
    ):
        number[token] = offset
    for left, _, merged in merges:
        number[merged] += number[left]
    return number, removed_counts[::-1]


def _build_trie(
    token_text: dict[int, str], n_symbols: int, vocab_size: int
) -> tuple[np.ndarray, ...]:
    """Build the trie tables. Nodes are numbered breadth-first, so the n-th branch by (node, symbol) leads to node n."""
    token_by_text = {text: token for token, text in token_text.items()}
    prefixes = {text[:end] for text in token_by_text for end in range(1, len(text) + 1)}
    node_by_prefix = {"": 0}
    longest = [NO_TOKEN]
    bit_indices = []
    shorter = np.full(vocab_size + 1, NO_TOKEN, np.int32)
    for node, text in enumerate(sorted(sorted(prefixes), key=len), 1):
        node_by_prefix[text], parent = node, node_by_prefix[text[:-1]]
        bit_indices.append(parent * n_symbols + ord(text[-1]))
        longest.append(token_by_text.get(text, longest[parent]))
        if text in token_by_text:
            shorter[token_by_text[text]] = longest[parent]
    bit_indices = np.array(bit_indices)
    branches = np.zeros(len(longest) * n_symbols // 64 + 1, np.int64)
    np.bitwise_or.at(branches, bit_indices >> 6, 1 << (bit_indices & 63))
    return (
        shorter,
        branches,
        np.searchsorted(bit_indices >> 6, np.arange(len(branches))),
        np.array(longest, np.int32),
    )
