"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

Transitions are labelled with tokens. Construction starts from one state with a self-loop for each
byte and applies the merges in order. Applying ``left right -> merged`` adds a ``merged`` transition
parallel to every ``left right`` path, then redirects the ``left`` transitions to a new copy of
their target state that has no ``right`` transition. Each word then matches exactly one path, whose
labels are the word's tokens.

See Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA" (2024), and Cognetta
and Okazaki, "Tokenization as finite-state transduction" (2024).
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

# As an index, this sentinel selects a per-token array's last entry, which represents a word start.
_NO_TOKEN = -1

# Build the table in column blocks of this width to limit memory: each block needs an intermediate
# row for every merge, not just for every final state.
_STRIP_BYTES = 128


class Automaton(NamedTuple):
    """The DFA transition table and a double-array trie of the transition labels.

    All transitions labelled ``token`` lead to state ``target[token]``. A state has that transition
    unless bit ``column[token]`` is set in its row of ``missing``. Identical rows and columns are
    deduplicated.

    In the trie, ``base[node] + byte`` is a child of ``node`` if its ``parent`` entry is ``node``.
    ``longest`` maps each node to the longest token on the path from the root, and ``shorter`` maps
    each token to the longest token that is a proper prefix of it.
    """

    missing: np.ndarray
    target: np.ndarray
    column: np.ndarray
    length: np.ndarray
    shorter: np.ndarray
    base: np.ndarray
    parent: np.ndarray
    longest: np.ndarray

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty words between ``offsets``; return token ids and per-word offsets.

        The traversal is vectorized across words. Each word tries the longest match first and
        backtracks at a dead end. Only one path matches each prefix, so no position is reached twice
        and the number of steps is linear in the word length.
        """
        longest_match = np.append(self._longest_labels(data, offsets), _NO_TOKEN)
        incoming_token, outgoing_token = np.full((2, len(data) + 1), _NO_TOKEN)
        pos, end = offsets[:-1], offsets[1:]
        token = longest_match[pos]
        while len(pos):
            prev = incoming_token[pos]
            col = self.column[token]
            backtrack = token == _NO_TOKEN
            advance = ~backtrack & (
                self.missing[self.target[prev], col >> 3] >> (col & 7) & 1 == 0
            )
            outgoing_token[pos] = token
            token = np.where(backtrack, prev, token)
            pos = pos + self.length[token] * (advance.view(np.int8) - backtrack)
            incoming_token[pos[advance]] = token[advance]
            token = np.where(advance, longest_match[pos], self.shorter[token])
            # A word's end offset is also the next word's start, which must have no incoming token.
            active = pos < end
            incoming_token[pos[~active]] = _NO_TOKEN
            pos = pos[active]
            end = end[active]
            token = token[active]
        token_starts = np.flatnonzero(outgoing_token != _NO_TOKEN)
        return outgoing_token[token_starts], np.searchsorted(token_starts, offsets)

    def _longest_labels(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        # Stop matches at word boundaries by masking each first byte with a value that has no edge.
        lookahead = np.append(data, 0).astype(np.int16)
        lookahead[offsets] = 256
        deepest_nodes = self.base[0] + data.astype(np.intp)
        starts = np.arange(len(data))
        nodes = deepest_nodes
        depth = 1
        while len(starts):
            children = self.base[nodes] + lookahead[starts + depth]
            matched = np.flatnonzero(self.parent[children] == nodes)
            starts = starts[matched]
            nodes = children[matched]
            depth = depth + 1
            deepest_nodes[starts] = nodes
        return self.longest[deepest_nodes]


def compile_merges(
    vocab: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
) -> Automaton:
    """Build the automaton from a vocabulary containing all 256 bytes and its merges in rank order.

    The ``n``-th applied merge creates state ``n`` and column ``n``, each copied from an earlier
    one, and removes the transition at their intersection. A transition is therefore missing if its
    state and column descend from the same merge.
    """
    labels = {vocab[bytes([byte])]: bytes([byte]) for byte in range(256)}
    target = dict.fromkeys(labels, 0)
    column = dict.fromkeys(labels, 0)
    defined = set(labels)
    state_parent, column_parent = [0], [0]

    def has_transition(state: int, col: int) -> bool:
        while state != col:
            if state > col:
                state = state_parent[state]
            else:
                col = column_parent[col]
        return state == 0

    for first, second in merges:
        left = vocab[first]
        right = vocab[second]
        merged = vocab[first + second]
        if merged in defined or not defined >= {left, right}:
            raise ValueError(
                f"{first} and {second} must be earlier tokens that make a new one"
            )
        defined.add(merged)
        if (
            left in labels
            and right in labels
            and has_transition(target[left], column[right])
        ):
            # This update order also handles self-merges: "aaa" becomes "aa a", not "a aa".
            target[merged] = target[right]
            state_parent.append(target[left])
            column_parent.append(column[right])
            target[left] = column[right] = len(state_parent) - 1
            column[merged] = column[left]
            labels[merged] = first + second
    tokens = range(max(labels) + 2)
    states, targets = np.unique(
        [target.get(token, 0) for token in tokens], return_inverse=True
    )
    col_ids, columns = np.unique(
        [column.get(token, 0) for token in tokens], return_inverse=True
    )
    missing = _build_transition_table(
        states.tolist(), col_ids.tolist(), state_parent, column_parent
    )
    lengths = np.array([len(labels.get(token, b"")) for token in tokens])
    return Automaton(
        missing, targets, columns, lengths, *_build_label_trie(labels, len(tokens))
    )


def _build_transition_table(
    states: list[int],
    col_ids: list[int],
    state_parent: list[int],
    column_parent: list[int],
) -> np.ndarray:
    table = np.zeros((len(states), len(col_ids) // 8 + 1), np.uint8)
    for start in range(0, table.shape[1], _STRIP_BYTES):
        block = table[:, start : start + _STRIP_BYTES]
        missing_bits = [0] * len(column_parent)
        for bit, col in enumerate(col_ids[8 * start : 8 * (start + _STRIP_BYTES)]):
            missing_bits[col] = 1 << bit
        for merge_idx in reversed(range(1, len(missing_bits))):
            missing_bits[column_parent[merge_idx]] |= missing_bits[merge_idx]
        missing_bits[0] = 0
        for merge_idx in range(1, len(missing_bits)):
            missing_bits[merge_idx] |= missing_bits[state_parent[merge_idx]]
        rows = b"".join(
            missing_bits[state].to_bytes(block.shape[1], "little") for state in states
        )
        block[:] = np.frombuffer(rows, np.uint8).reshape(block.shape)
    return table


def _build_label_trie(
    labels: dict[int, bytes], num_tokens: int
) -> tuple[np.ndarray, ...]:
    token_by_label = {label: token for token, label in labels.items()}
    edges_by_prefix = defaultdict(bytes)
    for label in token_by_label:
        for depth, byte in enumerate(label):
            if byte not in edges_by_prefix[label[:depth]]:
                edges_by_prefix[label[:depth]] += bytes([byte])
    num_slots = sum(max(edges) - min(edges) + 1 for edges in edges_by_prefix.values())
    next_free = 256
    base = np.zeros(next_free + num_slots + 257, np.intp)
    parent, longest = np.full((2, len(base)), _NO_TOKEN)
    shorter = np.full(num_tokens, _NO_TOKEN)
    node_by_prefix = {b"": 0}
    for prefix, edges in edges_by_prefix.items():
        node = node_by_prefix[prefix]
        start = next_free - min(edges)
        base[node], next_free = start, start + max(edges) + 1
        for byte in edges:
            label, child = prefix + bytes([byte]), start + byte
            node_by_prefix[label], parent[child] = child, node
            longest[child] = token_by_label.get(label, longest[node])
            if label in token_by_label:
                shorter[token_by_label[label]] = longest[node]
    return shorter, base, parent, longest
