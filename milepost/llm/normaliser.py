"""SentencePiece text normalisation that tracks the source offset of every output character."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

SPACE_MARK = "\u2581"
_SPACE = ord(" ")


class AlignedText(NamedTuple):
    """Normalised UTF-8 text with the source byte offset of each character, plus a final end offset."""

    text: bytes
    origins: np.ndarray


class CharacterMap:
    """A model's precompiled normalisation rules: a double-array trie over bytes and a pool of replacements."""

    def __init__(self, charsmap: bytes) -> None:
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4 : 4 + trie_size], "<u4").astype(np.int64)
        # Unpack each unit's bit fields according to the darts-clone format.
        self._label = units & 0x800000FF
        self._is_end = units & 0x100 > 0
        self._value = units & 0x7FFFFFFF
        self._children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 0x200) >> 6)
        )
        self._pool = charsmap[4 + trie_size :]

    def longest_rules(
        self, source: bytes, starts: np.ndarray
    ) -> dict[int, tuple[int, bytes]]:
        """Map each start offset where a rule matches to the ``(length, replacement)`` of its longest match.

        The trie is traversed from all start offsets at once, one byte per step.
        """
        if not len(self._label):
            return {}
        # 0xFF never occurs in UTF-8, so it acts as a sentinel that stops every traversal at the end of the text.
        data = np.frombuffer(source + b"\xff", np.uint8)
        nodes = np.zeros(len(starts), np.int64)
        length = 0
        matches = {}
        while len(starts):
            labels = data[starts + length]
            nodes = self._children[nodes] ^ labels
            has_transition = self._label[nodes] == labels
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            length = length + 1
            is_terminal = self._is_end[nodes]
            for start, pool_offset in zip(
                starts[is_terminal].tolist(),
                self._value[self._children[nodes[is_terminal]]].tolist(),
            ):
                matches[start] = (
                    length,
                    self._pool[pool_offset : self._pool.index(0, pool_offset)],
                )
        return matches


class Normaliser:
    """Applies the longest matching rule at each position, followed by the model's whitespace settings.

    ``user_symbols`` are the model's user-defined symbols, which are exempt from the rules. Spaces remain
    single space characters here; the segmenter replaces them with the whitespace marker used in pieces.
    """

    def __init__(
        self, spec, user_symbols: Sequence[str] = (), space_is_suffix: bool = False
    ) -> None:
        self._rules = CharacterMap(spec.precompiled_charsmap)
        self._spec = spec
        self._space_is_suffix = space_is_suffix
        longest_first = sorted(
            (symbol.encode() for symbol in user_symbols), key=len, reverse=True
        )
        self._verbatim = (
            re.compile(b"(?=(%s))" % b"|".join(map(re.escape, longest_first)))
            if user_symbols
            else None
        )

    def __call__(self, source: bytes) -> AlignedText:
        starts = np.flatnonzero(np.frombuffer(source + b"\0", np.int8) >= -0x40).astype(
            np.int32
        )
        rewrites = self._rules.longest_rules(source, starts[:-1])
        if self._verbatim:
            rewrites |= {
                match.start(): (len(match[1]), match[1])
                for match in self._verbatim.finditer(source)
            }
        text, offsets = (
            _apply_rewrites(source, starts, rewrites) if rewrites else (source, starts)
        )
        content_start = 0
        if self._spec.remove_extra_whitespaces:
            while (
                rewrite := rewrites.get(
                    content_start, (1, source[content_start : content_start + 1])
                )
            )[1] == b" ":
                content_start += rewrite[0]
            text, offsets = _remove_extra_spaces(
                text, offsets, self._spec.escape_whitespaces
            )
        if (
            self._spec.add_dummy_prefix
            and self._space_is_suffix
            and content_start < len(source)
        ):
            return AlignedText(text + b" ", np.concatenate([offsets, offsets[-1:]]))
        # Input that the rules delete entirely still gets the dummy prefix, unless extra whitespace is removed.
        if self._spec.add_dummy_prefix and (
            text if self._spec.remove_extra_whitespaces else source
        ):
            return AlignedText(
                b" " + text, np.concatenate([[content_start], offsets], dtype=np.int32)
            )
        return AlignedText(text, offsets)


def _apply_rewrites(
    source: bytes, starts: np.ndarray, rewrites: dict[int, tuple[int, bytes]]
) -> AlignedText:
    """Apply rewrites from left to right, aligning every replacement character to the start offset of its match."""
    char_counts = np.zeros(len(source) + 1, np.int64)
    char_counts[starts] = 1
    parts, cursor = [], 0
    for start in sorted(rewrites):
        if start >= cursor:
            length, replacement = rewrites[start]
            parts += [source[cursor:start], replacement]
            cursor = start + length
            char_counts[start:cursor] = 0
            char_counts[start] = len(replacement.decode())
    return AlignedText(
        b"".join([*parts, source[cursor:]]), np.repeat(starts, char_counts[starts])
    )


def _remove_extra_spaces(
    text: bytes, offsets: np.ndarray, escape_whitespaces: bool
) -> AlignedText:
    """Strip leading and trailing spaces, and collapse repeated spaces except within a single replacement."""
    code_points = np.frombuffer(text.decode().encode("utf-32-le"), "<u4")
    is_space = code_points == _SPACE
    positions = np.arange(len(code_points))
    replacement_start = np.maximum.accumulate(
        np.where(np.diff(offsets[:-1], prepend=-1) > 0, positions, 0)
    )
    run_start = np.maximum.accumulate(np.where(is_space, 0, positions + 1))
    keep_mask = ~(is_space & ((run_start < replacement_start) | (run_start == 0)))
    cleaned = (
        code_points[keep_mask]
        .tobytes()
        .decode("utf-32-le")
        .rstrip(" " + SPACE_MARK * escape_whitespaces)
    )
    return AlignedText(
        cleaned.encode(), offsets[np.append(keep_mask, True)][: len(cleaned) + 1]
    )
