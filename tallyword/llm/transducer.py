"""Byte-pair encoding compiled to a deterministic transducer that counts tokens.

The input alphabet is the 256 byte values plus `BREAK_SYMBOL`, which ends a piece of text. A state
represents the pending bytes whose tokenization may still change, and a transition emits the number
of tokens it finalizes. The state space is finite but too large to enumerate, so transitions are
compiled on first use, like the lazy DFA in a regex engine.
"""

import numpy as np
from tokenizers import Tokenizer

BREAK_SYMBOL = 256
START_STATE = 0

# Each state's transitions are stored in pages of 16 symbols, allocated on demand.
_PAGE_BITS = 4
_PAGE_SIZE = 2**_PAGE_BITS
_PAGES_PER_STATE = BREAK_SYMBOL // _PAGE_SIZE + 1
_UNCOMPILED = -1


def _byte_to_unicode_table() -> list[str]:
    """Map each byte to its byte-level BPE character. Printable non-space bytes are unchanged."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


class Transducer:
    """Lazily compiled transition table for one vocabulary, vectorized across inputs."""

    def __init__(self, tokenizer: Tokenizer):
        self._model = tokenizer.model
        self._letters = _byte_to_unicode_table()
        tokens = tokenizer.get_vocab(with_added_tokens=False)
        self._unfinished = {
            token[:stop] for token in tokens for stop in range(1, len(token))
        }
        self.reset()

    def reset(self) -> None:
        """Clear all compiled transitions."""
        self._pending = [""]
        self._states = {"": START_STATE}
        self._token_ends: dict[str, int] = {}
        # Page 0 is a sentinel for all unallocated pages and is never compiled.
        self._n_pages = 1
        self._pages = np.zeros(_PAGES_PER_STATE, np.int32)
        self._targets = np.full(_PAGE_SIZE, _UNCOMPILED, np.int32)
        self._emitted = np.zeros(_PAGE_SIZE, np.uint16)

    @property
    def n_states(self) -> int:
        """The number of states compiled so far."""
        return len(self._pending)

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of symbols from its own state and return the end states and token counts."""
        token_counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            cells = self._cells(states, symbols)
            targets = self._targets.take(cells)
            misses = np.flatnonzero(targets == _UNCOMPILED)
            if len(misses):
                self._compile(states[misses], symbols[misses])
                cells[misses] = self._cells(states[misses], symbols[misses])
                targets[misses] = self._targets[cells[misses]]
            token_counts += self._emitted.take(cells)
            states = targets
        return states, token_counts

    def _cells(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        pages = self._pages.take(states * _PAGES_PER_STATE + (symbols >> _PAGE_BITS))
        return pages * _PAGE_SIZE + (symbols & (_PAGE_SIZE - 1))

    def _compile(self, states: np.ndarray, symbols: np.ndarray) -> None:
        transitions = set(zip(states.tolist(), symbols.tolist(), strict=True))
        max_cells = (self._n_pages + len(transitions)) * _PAGE_SIZE
        self._pages = _grow_table(
            self._pages, (self.n_states + len(transitions)) * _PAGES_PER_STATE, 0
        )
        self._targets = _grow_table(self._targets, max_cells, _UNCOMPILED)
        self._emitted = _grow_table(self._emitted, max_cells, 0)
        for state, symbol in transitions:
            pending, n_emitted = self._advance(self._pending[state], symbol)
            target = self._states.setdefault(pending, self.n_states)
            if target == self.n_states:
                self._pending.append(pending)
            page = state * _PAGES_PER_STATE + (symbol >> _PAGE_BITS)
            if not self._pages[page]:
                self._pages[page] = self._n_pages
                self._n_pages += 1
            cell = int(self._pages[page]) * _PAGE_SIZE + symbol % _PAGE_SIZE
            self._targets[cell], self._emitted[cell] = target, n_emitted
        self._token_ends.clear()

    def _advance(self, pending: str, symbol: int) -> tuple[str, int]:
        """Consume one symbol and return the new pending text and the number of finalized tokens.

        For any continuation, there is a token boundary either at the end of the pending text or
        where the remaining suffix is a prefix of a longer token. The text before a boundary
        tokenizes the same as it would in isolation, so tokens common to all candidate prefixes
        are final.
        """
        if symbol == BREAK_SYMBOL:
            return "", self._ends(pending).bit_count()
        pending += self._letters[symbol]
        if pending in self._unfinished:
            return pending, 0
        common_ends = self._ends(pending)
        for start in range(1, len(pending)):
            if common_ends and pending[start:] in self._unfinished:
                common_ends &= self._ends(pending[:start])
        return pending[common_ends.bit_length() :], common_ends.bit_count()

    def _ends(self, piece: str) -> int:
        """Return a bitmask marking the last byte of each token in `piece`."""
        if piece not in self._token_ends:
            end_mask = 0
            for token in self._model.tokenize(piece):
                end_mask |= 1 << (end_mask.bit_length() + len(token.value) - 1)
            self._token_ends[piece] = end_mask
        return self._token_ends[piece]


def cumulative_token_counts(transducer: Transducer, chunks: np.ndarray) -> np.ndarray:
    """Return the running token count at the end of each chunk, treating the chunks as one stream.

    The chunks' state maps are composed by a parallel prefix scan: after the step with distance d,
    each chunk's map covers that chunk and the 2d - 1 chunks before it.
    """
    exit_indices, token_counts = _compute_state_maps(transducer, chunks)
    distance = 1
    while distance < len(chunks):
        entry_indices = exit_indices[:-distance]
        prefix_counts = token_counts[:-distance]
        token_counts[distance:] = prefix_counts + np.take_along_axis(
            token_counts[distance:], entry_indices, 1
        )
        exit_indices[distance:] = np.take_along_axis(
            exit_indices[distance:], entry_indices, 1
        )
        distance *= 2
    return token_counts[:, 0]


def _compute_state_maps(
    transducer: Transducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exit index and token count for each chunk and each candidate entry state.

    Every chunk is first run from the start state, then from its predecessor's exit state, until no
    chunk gets a new entry state. This usually takes two passes. Column k corresponds to the entry
    state of pass k, and an exit index is the column of the matching entry state in the next chunk.
    """
    n_chunks = len(chunks)
    entry_states = [np.full(n_chunks + 1, START_STATE, np.int32)]
    exit_indices = []
    token_counts = []
    active = np.arange(n_chunks)
    while len(active):
        exit_states, counts = transducer.run(entry_states[-1][active], chunks[active])
        matches = np.array(
            [column[active + 1] == exit_states for column in entry_states]
        )
        is_new = ~matches.any(axis=0) & (active + 1 < n_chunks)
        exit_indices.append(np.zeros(n_chunks, np.int32))
        exit_indices[-1][active] = np.where(
            is_new, len(entry_states), matches.argmax(axis=0)
        )
        token_counts.append(np.zeros(n_chunks, np.int64))
        token_counts[-1][active] = counts
        active = active[is_new] + 1
        entry_states.append(np.full(n_chunks + 1, _UNCOMPILED, np.int32))
        entry_states[-1][active] = exit_states[is_new]
    return np.stack(exit_indices, axis=1), np.stack(token_counts, axis=1)


def _grow_table(table: np.ndarray, min_size: int, fill_value: int) -> np.ndarray:
    if len(table) >= min_size:
        return table
    return np.pad(
        table, (0, min_size + min_size // 2 - len(table)), constant_values=fill_value
    )
