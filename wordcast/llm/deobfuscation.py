"""Normalize leetspeak, letter spacing and elongated words with noisy-channel decoding.

Each input character can be kept, replaced by a letter it resembles, or deleted. These candidates
form a lattice. The Viterbi algorithm finds the path that minimizes the sum of the channel cost (how
unlikely the obfuscation is) and the character-model cost (how unlikely the decoded word is).

All paths converge to one state after a word boundary or four unambiguous characters. The spans
between these points are independent, so all spans in a slice are decoded together, one character
per vectorized step. Spans are never split, regardless of length.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordcast.llm.batches import list_array, iter_text_slices
from wordcast.llm.character_model import (
    ORDER,
    CharacterModel,
    to_code_points,
    advance_contexts,
    encode_symbols,
)
from wordcast.llm.words import TokenizedTexts

# Maps each lookalike character to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "€": "e",
}
# Characters inserted between the letters of a word, including invisible ones.
SEPARATORS = " .,-_*/~\u00ad\u200b\u200c\u200d"
# Within a word, up to three consecutive mask characters can each represent any vowel.
MASK, VOWELS, _LONGEST_MASK = "*", "aeiou", 3

# Channel costs in nats.
_HOMOGLYPH_COST = 2.0
_MASK_COST = 3.0
_SEPARATOR_COST = 0.5
_DOUBLING_COST = 4.0
_ELONGATION_COST = 0.5
_INNER_BREAK_COST = 4.0

_EPSILON_SYMBOL = -1
_END_OF_TEXT = ord("\n")
_MIN_SPACED_LETTERS = 3
_OBFUSCATION_PATTERN = (
    f"[{re.escape(''.join(HOMOGLYPHS))}]|[{SEPARATORS.replace('-', '')}-]\\pL"
)
_SINGLE_CHARACTER_PATTERN = r"^[\"'(]?.[.,;:!?\"')]*$"


def deobfuscate(texts: pa.Array, model: CharacterModel) -> pa.Array:
    """Return the most likely deobfuscated form of each text, lowercased and single-spaced."""
    segments = _split_segments(texts)
    encoded = segments.strings().dictionary_encode()
    slices = iter_text_slices(pc.utf8_lower(encoded.dictionary))
    decoded = pa.concat_arrays(
        [
            texts[:0],
            *(_deobfuscate_segments(text_slice, model) for text_slice in slices),
        ]
    )
    return pc.binary_join(
        list_array(segments.offsets, decoded.take(encoded.indices)), " "
    )


def _split_segments(texts: pa.Array) -> TokenizedTexts:
    """Split on whitespace, keeping each run of space-separated single characters as one segment."""
    words = TokenizedTexts.of(texts)
    data = np.frombuffer(words.data, np.uint8)
    encoded = words.strings().dictionary_encode()
    dictionary_mask = pc.match_substring_regex(
        encoded.dictionary, _SINGLE_CHARACTER_PATTERN
    )
    is_single_char = dictionary_mask.to_numpy(zero_copy_only=False)[
        encoded.indices.to_numpy()
    ]
    merge_idx = np.flatnonzero(is_single_char[1:] & is_single_char[:-1]) + 1
    gap_start = words.ends[merge_idx - 1]
    gap_end = words.starts[merge_idx] - 1
    merge_idx = merge_idx[
        (gap_end - gap_start < 2) & (data[gap_start] == 32) & (data[gap_end] == 32)
    ]
    run_ids = np.cumsum(np.diff(merge_idx, prepend=-1) > 1)
    is_start = np.ones(len(words) + 1, bool)
    is_start[merge_idx[np.bincount(run_ids)[run_ids] >= _MIN_SPACED_LETTERS - 1]] = (
        False
    )
    start_idx = np.flatnonzero(is_start[:-1])
    offsets = np.searchsorted(start_idx, words.offsets)
    return TokenizedTexts(
        words.data, words.starts[start_idx], words.ends[is_start[1:]], offsets
    )


def _deobfuscate_segments(segments: pa.Array, model: CharacterModel) -> pa.Array:
    """Decode ambiguous segments that contain a letter, leaving the others unchanged."""
    code_points = to_code_points(segments)
    is_ambiguous = pc.match_substring_regex(segments, _OBFUSCATION_PATTERN).to_numpy(
        zero_copy_only=False
    )
    repeat_idx = np.flatnonzero(code_points[1:] == code_points[:-1])
    repeat_idx = repeat_idx[encode_symbols(code_points[repeat_idx]) > 0]
    is_ambiguous[
        np.searchsorted(np.flatnonzero(code_points == _END_OF_TEXT), repeat_idx)
    ] = True
    has_letter = pc.match_substring_regex(segments.filter(is_ambiguous), r"\pL")
    is_ambiguous[is_ambiguous] = has_letter.to_numpy(zero_copy_only=False)
    if not is_ambiguous.any():
        return segments
    path = decode_best_paths(
        *lattice(to_code_points(segments.filter(is_ambiguous))), model
    )
    decoded = (
        path[path != _EPSILON_SYMBOL].tobytes().decode("utf-32-le").split("\n")[:-1]
    )
    return pc.replace_with_mask(segments, is_ambiguous, pa.array(decoded, pa.string()))


def lattice(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's candidates and their channel costs, infinite for unused slots.

    Column 0 keeps the character, column 1 deletes it (epsilon), and the rest substitute a letter.
    """
    candidates = np.zeros((len(code_points), 2 + len(VOWELS)), "<i4")
    costs = np.full(candidates.shape, np.inf, np.float32)
    candidates[:, 0], candidates[:, 1] = code_points, _EPSILON_SYMBOL

    is_letter = encode_symbols(code_points) > 0
    segment_ids = np.cumsum(code_points == _END_OF_TEXT) - (code_points == _END_OF_TEXT)
    word_char_cumsum = np.cumsum(is_letter | _is_in_charset(code_points, "0123456789@"))
    cumsum_at_end = word_char_cumsum[code_points == _END_OF_TEXT]
    has_prior_word_char = (
        np.append(0, word_char_cumsum[:-1]) > np.append(0, cumsum_at_end)[segment_ids]
    )
    is_interior = has_prior_word_char & (word_char_cumsum < cumsum_at_end[segment_ids])
    costs[:, 0] = _INNER_BREAK_COST * (is_interior & ~is_letter)

    is_repeat = np.append(False, code_points[1:] == code_points[:-1])
    run_ids = np.cumsum(~is_repeat)
    run_length = np.bincount(run_ids)[run_ids]
    is_collapsible = is_repeat & (is_letter | is_interior)
    repeat_cost = np.where(run_length > 2, _ELONGATION_COST, _DOUBLING_COST)
    costs[is_collapsible, 1] = repeat_cost[is_collapsible]
    costs[
        (code_points == 32) | is_interior & _is_in_charset(code_points, SEPARATORS), 1
    ] = _SEPARATOR_COST

    def add_substitutions(mask: np.ndarray, letters: str, cost: float) -> None:
        positions = np.flatnonzero(mask)
        candidates[positions, 2 : 2 + len(letters)] = [*map(ord, letters)]
        costs[positions, 2 : 2 + len(letters)] = cost

    is_trailing_exclamation = (code_points == ord("!")) & (
        word_char_cumsum == cumsum_at_end[segment_ids]
    )
    for character, letters in HOMOGLYPHS.items():
        add_substitutions(
            (code_points == ord(character)) & ~is_trailing_exclamation,
            letters,
            _HOMOGLYPH_COST,
        )
    add_substitutions(
        (code_points == ord(MASK)) & is_interior & (run_length <= _LONGEST_MASK),
        VOWELS,
        _MASK_COST,
    )
    return candidates, costs


def decode_best_paths(
    candidates: np.ndarray, costs: np.ndarray, model: CharacterModel
) -> np.ndarray:
    """Return each character's candidate on the minimum-cost (Viterbi) path through its segment."""
    is_valid = np.isfinite(costs)
    symbols = np.zeros(candidates.shape, np.int16)
    symbols[is_valid] = encode_symbols(np.maximum(candidates[is_valid], 0))
    pos, context, is_converged = _find_ambiguous_spans(
        is_valid.sum(axis=1) > 1, symbols[:, 0]
    )

    # The trellis stores (position, candidate column, backpointer) for each surviving state.
    path_cost = np.zeros(len(pos))
    state = np.full(len(pos), -1)
    trellis = array("i")
    while len(pos):
        row, column = np.nonzero(is_valid[pos])
        pos = pos[row]
        context = context[row]
        state = state[row]
        path_cost = path_cost[row] + costs[pos, column]
        emit_idx = np.flatnonzero(candidates[pos, column] != _EPSILON_SYMBOL)
        context[emit_idx], model_cost = model.advance(
            context[emit_idx], symbols[pos, column][emit_idx]
        )
        path_cost[emit_idx] += model_cost

        order = np.lexsort((path_cost, context, pos))
        curr_idx, prev_idx = order[1:], order[:-1]
        is_new_state = (pos[curr_idx] != pos[prev_idx]) | (
            context[curr_idx] != context[prev_idx]
        )
        best_idx = np.concatenate([order[:1], curr_idx[is_new_state]])
        state_offset = len(trellis) // 3
        trellis.frombytes(
            np.array([pos, column, state], np.int32).T[best_idx].tobytes()
        )
        active_idx = np.flatnonzero(~is_converged[pos[best_idx]])
        best_idx = best_idx[active_idx]
        state = state_offset + active_idx
        pos = pos[best_idx] + 1
        context = context[best_idx]
        path_cost = path_cost[best_idx]

    positions, columns, backpointers = np.array(trellis).reshape(-1, 3).T
    path = candidates[:, 0].copy()
    state = np.flatnonzero(is_converged[positions])
    while len(state):
        path[positions[state]] = candidates[positions[state], columns[state]]
        state = backpointers[state][backpointers[state] >= 0]
    return path


def _find_ambiguous_spans(
    is_ambiguous: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the span starts, their initial contexts, and a mask of where all paths converge."""
    index = np.arange(len(symbols))
    last_ambiguous = np.maximum.accumulate(np.where(is_ambiguous, index, -ORDER))
    last_boundary = np.maximum.accumulate(
        np.where(~is_ambiguous & (symbols == 0), index, -1)
    )
    is_converged = (index - last_ambiguous >= ORDER - 1) | (
        last_boundary > last_ambiguous
    )
    starts = np.flatnonzero(is_ambiguous & np.append(True, is_converged[:-1]))
    context = np.zeros(len(starts), np.int64)
    for lag in range(ORDER - 1, 0, -1):
        context = advance_contexts(
            context, symbols.take(starts - lag, mode="clip") * (starts >= lag)
        )
    return starts, context, is_converged


def _is_in_charset(code_points: np.ndarray, charset: str) -> np.ndarray:
    return np.isin(code_points, [*map(ord, charset)])
