"""A static range asymmetric numeral system (rANS) coder for blocks of token ids.

The tokens of a block are distributed round-robin across interleaved coders (lanes), which advance in lockstep
and share one stream of 32-bit words. A checkpoint stores the lane states and the stream offset, so the
segment of tokens that follows it can be decoded and verified independently.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

PRECISION_BITS = 20
MAX_LANES = 2048
STEPS_PER_CHECKPOINT = 512
# States stay in [2**32, 2**64); renormalization reads or writes one word at a time.
_STATE_LOWER_BOUND = 1 << 32


class Checkpoint(NamedTuple):
    """The decoder state at the start of a segment of ``n_tokens`` tokens, and the segment's expected CRC-32."""

    n_tokens: int
    first_word: int
    states: bytes
    checksum: int


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to frequencies that sum to ``2**PRECISION_BITS``, giving every observed token at least 1."""
    seen = counts > 0
    if seen.sum() > 1 << PRECISION_BITS:
        raise ValueError(
            f"A frequency table holds at most {1 << PRECISION_BITS} tokens"
        )
    frequencies = seen + (
        counts / max(counts.sum(), 1) * ((1 << PRECISION_BITS) - seen.sum())
    ).astype(np.int64)
    frequencies[counts.argmax()] += (1 << PRECISION_BITS) - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes any number of independent blocks with one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        if frequencies.sum() != 1 << PRECISION_BITS:
            raise ValueError("The frequency table is damaged")
        self._widths = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._widths) - self._widths
        self._token_at = np.repeat(
            np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies))),
            frequencies,
        )

    def encode(self, tokens: np.ndarray) -> tuple[list[Checkpoint], bytes]:
        """Encode one block into checkpoints and a word stream. Encoding runs in reverse so that decoding runs forwards."""
        n_lanes = int(np.clip(len(tokens) // STEPS_PER_CHECKPOINT, 1, MAX_LANES))
        segment_size = n_lanes * STEPS_PER_CHECKPOINT
        states = np.full(n_lanes, _STATE_LOWER_BOUND, np.uint64)
        chunks, n_words, snapshots = [], 0, []
        for offset in reversed(range(0, len(tokens), n_lanes)):
            symbols = tokens[offset : offset + n_lanes].astype(np.intp)
            active_states = states[: len(symbols)]
            frequencies = self._widths[symbols]
            overflow_lanes = np.flatnonzero(
                active_states >> (64 - PRECISION_BITS) >= frequencies
            )
            overflow_states = active_states[overflow_lanes]
            chunks.append(overflow_states.astype("<u4").tobytes())
            n_words += len(overflow_lanes)
            active_states[overflow_lanes] = overflow_states >> 32
            active_states += (
                active_states // frequencies * ((1 << PRECISION_BITS) - frequencies)
                + self._starts[symbols]
            )
            if offset % segment_size == 0:
                snapshots.append(
                    (
                        tokens[offset : offset + segment_size],
                        n_words,
                        states.astype("<u8").tobytes(),
                    )
                )
        checkpoints = [
            Checkpoint(
                len(segment), n_words - words_after, state_bytes, _checksum(segment)
            )
            for segment, words_after, state_bytes in snapshots
        ]
        return checkpoints[::-1], b"".join(reversed(chunks))

    def decode(self, checkpoint: Checkpoint, stream: bytes) -> np.ndarray:
        """Decode the segment that starts at ``checkpoint``. Raise ``ValueError`` if the data is corrupt."""
        words = np.frombuffer(stream, "<u4")[checkpoint.first_word :]
        states = np.frombuffer(checkpoint.states, "<u8").astype(np.uint64)
        tokens = np.empty(checkpoint.n_tokens, "<u4")
        for offset in range(0, len(tokens), len(states)):
            active_states = states[: len(tokens) - offset]
            slots = active_states & ((1 << PRECISION_BITS) - 1)
            symbols = tokens[offset : offset + len(active_states)] = self._token_at[
                slots.view(np.int64)
            ].astype(np.intp)
            active_states[:] = (
                self._widths[symbols] * (active_states >> PRECISION_BITS)
                + slots
                - self._starts[symbols]
            )
            underflow_lanes = np.flatnonzero(active_states < _STATE_LOWER_BOUND)
            if len(underflow_lanes) > len(words):
                raise ValueError("A block of tokens is damaged: its stream ends early")
            active_states[underflow_lanes] = (
                active_states[underflow_lanes] << 32 | words[: len(underflow_lanes)]
            )
            words = words[len(underflow_lanes) :]
        if _checksum(tokens) != checkpoint.checksum:
            raise ValueError("A block of tokens is damaged: its checksum differs")
        return tokens

    def decode_range(
        self, checkpoints: Sequence[Checkpoint], stream: bytes, start: int, end: int
    ) -> np.ndarray:
        """Return tokens ``[start, end)`` of a block, decoding only the segments that overlap the range."""
        parts, offset = [np.empty(0, "<u4")], 0
        for checkpoint in checkpoints:
            if offset < end and start < offset + checkpoint.n_tokens:
                parts.append(
                    self.decode(checkpoint, stream)[
                        max(start - offset, 0) : end - offset
                    ]
                )
            offset += checkpoint.n_tokens
        return np.concatenate(parts)


def _checksum(tokens: np.ndarray) -> int:
    return zlib.crc32(tokens.astype("<u4", copy=False))
