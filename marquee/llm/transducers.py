"""State machines for byte-level BPE: encoding bytes to tokens and decoding tokens to text."""

from collections.abc import Mapping, Sequence
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from marquee.llm.blocks import flatten_bytes
from marquee.llm.subwords import pack_ids

_END_SYMBOL = 256
_N_SYMBOLS = 257
_NO_MERGE = 1 << 32


class MergeTransducer:
    """A lazily built deterministic transducer that applies BPE merges to map bytes to token IDs.

    The current token may start at any offset where the remaining bytes are a prefix of a vocabulary
    entry. No merge crosses a token boundary, so each candidate offset determines all preceding
    tokens. The candidates are the paths of a nondeterministic transducer. Determinization emits the
    tokens common to all paths and keeps the pending bytes as the state. The required lookahead
    depends only on the vocabulary (Berglund and van der Merwe, 2023), so input of any length is
    encoded in a single pass.

    Arcs are computed on first use and cached. The cache is cleared when it reaches ``max_arcs``.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 400_000):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )
        self._ranks = ranks
        self._starts = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._max_arcs = max_arcs
        self._arcs: dict[int, tuple[int, bytes]] = {}
        self._forget()

    @property
    def lookahead(self) -> int:
        """The maximum number of pending bytes in any state built so far."""
        return max(len(pending) for pending, _ in self._states)

    def encode(self, piece: bytes) -> bytes:
        """Encode one match of the split pattern as little-endian 32-bit token IDs."""
        arcs, state, output = self._arcs, 0, []
        for symbol in (*piece, _END_SYMBOL):
            state, emitted = arcs.get(state + symbol) or self._add_arc(state, symbol)
            output.append(emitted)
        return b"".join(output)

    def _forget(self) -> None:
        # Each state holds the pending bytes and whether they cover the whole piece read so far.
        self._states: list[tuple[bytes, bool]] = []
        self._numbers: dict[tuple[bytes, bool], int] = {}
        self._merged: dict[bytes, tuple[bytes, ...]] = {}
        self._arcs.clear()
        self._number(b"", True)

    def _number(self, pending: bytes, is_whole_piece: bool) -> int:
        """Get or assign a state ID, a multiple of ``_N_SYMBOLS`` so ID + symbol is a unique arc key."""
        state = (pending, is_whole_piece)
        if state not in self._numbers:
            self._numbers[state] = len(self._states) * _N_SYMBOLS
            self._states.append(state)
        return self._numbers[state]

    def _add_arc(self, state: int, symbol: int) -> tuple[int, bytes]:
        pending, is_whole_piece = self._states[state // _N_SYMBOLS]
        if len(self._arcs) >= self._max_arcs:
            self._forget()
            state = self._number(pending, is_whole_piece)
        if symbol == _END_SYMBOL:
            # A piece found in the vocabulary is emitted as one token, even if no merges produce it.
            tokens = (
                (pending,)
                if is_whole_piece and pending in self._ranks
                else self._merge(pending)
            )
            next_state = 0
        else:
            pending += bytes([symbol])
            candidate_starts = (
                i for i in range(len(pending)) if pending[i:] in self._starts
            )
            tokens = commonprefix(
                [self._merge(pending[:start]) for start in candidate_starts]
            )
            remainder = pending[sum(map(len, tokens)) :]
            next_state = self._number(
                remainder, is_whole_piece and pending in self._starts
            )
        emitted = pack_ids([self._ranks[token] for token in tokens])
        arc = self._arcs[state + symbol] = (next_state, emitted)
        return arc

    def _merge(self, data: bytes) -> tuple[bytes, ...]:
        """Tokenize a short byte string, merging the lowest-ranked pair first (leftmost on ties)."""
        if data not in self._merged:
            parts = [data[i : i + 1] for i in range(len(data))]
            while len(parts) > 1:
                ranks = [self._ranks.get(a + b, _NO_MERGE) for a, b in pairwise(parts)]
                if (min_rank := min(ranks)) == _NO_MERGE:
                    break
                index = ranks.index(min_rank)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self._merged[data] = tuple(parts)
        return self._merged[data]


# Valid continuation byte ranges for each UTF-8 lead byte, as defined by the Unicode standard.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_CONTINUATIONS_BY_LEAD_BYTE = {
    **dict.fromkeys(range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    **dict.fromkeys(range(0xE1, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    **dict.fromkeys(
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    0xE0: (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    0xED: (range(0x80, 0xA0), _CONTINUATION_BYTES),
    0xF0: (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    0xF4: (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}
_MAX_INCOMPLETE_BYTES = 3
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class StreamDecoder:
    """Incrementally decodes token IDs to text, buffering characters that span multiple tokens.

    Invalid UTF-8 and out-of-vocabulary IDs are replaced with U+FFFD.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens = [_REPLACEMENT_BYTES] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.large_binary())
        self._unfinished = b""

    def feed(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode ``ids`` and return the completed characters, buffering any incomplete suffix."""
        ids = np.asarray(ids, np.int64)
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        data = self._unfinished + flatten_bytes(tokens)[0].tobytes()
        complete_length = len(data) - _incomplete_suffix_length(data)
        self._unfinished = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer, replacing any truncated character with U+FFFD, and reset the decoder."""
        remainder, self._unfinished = self._unfinished, b""
        return remainder.decode(errors="replace")


def _incomplete_suffix_length(data: bytes) -> int:
    """Return the number of trailing bytes that form a valid but incomplete UTF-8 sequence.

    The state holds the ranges of the expected continuation bytes. Every lead byte resets it, so
    only the last few bytes need to be scanned.
    """
    expected_ranges, length = (), 0
    for byte in data[-_MAX_INCOMPLETE_BYTES:]:
        if expected_ranges and byte in expected_ranges[0]:
            expected_ranges = expected_ranges[1:]
            length = length + 1
        else:
            expected_ranges = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
            length = 1
    return length if expected_ranges else 0
