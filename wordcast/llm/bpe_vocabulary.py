"""A byte-level BPE vocabulary with an end-of-word suffix and trie-based batch encoding.

Removing the last token of an encoding gives the encoding of the remaining prefix, so each prefix
only needs to store its last token. This is the unique token that is a suffix of the prefix and is
compatible with the preceding token, meaning that no merge would cross the boundary between them.
A depth-first traversal of the word trie computes it once per shared prefix.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from tokenizers import Tokenizer

# Byte-level vocabularies map these bytes to themselves, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_CODE_POINT = {byte: 0x100 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)}
# Added to the code point of a word's last byte to give it a distinct end-of-word symbol.
_WORD_END_OFFSET = 0x200
# Lowercased words never start with a capital, so this prefix identifies special tokens.
_SPECIAL_TOKEN_MARKER = "S"

# The normalization and pre-tokenization this module implements, in `tokenizer.json` format.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_find_words = regex.compile(_WORD_PATTERN).findall
# Below this code point, text is already NFC and all Unicode versions agree on case and category.
_FIRST_UNSTABLE_CHAR = "\u0250"
_PAIR_CACHE_SIZE = 1 << 18


class BpeVocabulary:
    """The content of a `tokenizer.json` of lower-casing byte-level BPE with a word-end suffix.

    Internally a token is its rank: single symbols first, then one token for each merge in order.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model = _validate_model_spec(spec)
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_patterns = sorted(
            map(regex.escape, self._special), key=len, reverse=True
        )
        self._split_special = regex.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split
        empty_vocab_spec = {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._unicode_rules = Tokenizer.from_str(json.dumps(spec | empty_vocab_spec))

        names = {
            token_id: name
            for name, token_id in (model["vocab"] | self._special).items()
        }
        self.names = pa.array(
            [names.get(token_id) for token_id in range(max(names) + 1)], pa.string()
        )
        self._build_tokens(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self._can_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def split(self, chunk: str) -> list[str]:
        """Split a chunk with no ASCII whitespace into normalized words and marked special tokens."""
        if chunk.isalpha() and max(chunk) < "\u0100":
            return [chunk.lower()]
        words: list[str] = []
        for part in self._split_special(chunk):
            if part in self._special:
                words.append(_SPECIAL_TOKEN_MARKER + part)
            elif max(part, default="") < _FIRST_UNSTABLE_CHAR:
                words += _find_words(part.lower())
            else:
                # Unicode tables differ between versions, so defer to the `tokenizers` library.
                normalized = self._unicode_rules.normalizer.normalize_str(part)
                pre_tokens = self._unicode_rules.pre_tokenizer.pre_tokenize_str(
                    normalized
                )
                words += (normalized[start:end] for _, (start, end) in pre_tokens)
        return words

    def encode_words(self, words: Iterable[str]) -> Iterator[bytes]:
        """Yield packed 32-bit token ids for each of the sorted, distinct words from `split`.

        Sorted order is the trie's depth-first order, and a word branches off at its longest common
        prefix with the previous word. The trie is therefore implicit: `path` holds the node states
        from the root to the current node.
        """
        get_candidates = self._tokens_ending.get
        can_follow = self._can_follow
        # Each state is (last token, earliest start of a partial token match, last token's start).
        path, prev_symbols = [(-1, 0, 0)], ""
        for word in words:
            if word[0] == _SPECIAL_TOKEN_MARKER:
                yield self._special[word[1:]].to_bytes(4, "little")
                continue
            symbols, depth = _word_to_symbols(word), 0
            for symbol, prev_symbol in zip(symbols, prev_symbols, strict=False):
                if symbol != prev_symbol:
                    break
                depth += 1
            del path[depth + 1 :]
            match_start = path[depth][1]
            for end in range(depth + 1, len(symbols) + 1):
                while (candidates := get_candidates(symbols[match_start:end])) is None:
                    match_start += 1
                for token, length in candidates:
                    if length == end or can_follow(path[end - length][0], token):
                        break
                path.append((token, match_start, end - length))
            prev_symbols = symbols
            yield self._read_back(path)

    def _read_back(self, path: list[tuple[int, int, int]]) -> bytes:
        ids, end = array("I"), len(path) - 1
        while end:
            token, _, end = path[end]
            ids.append(self._ids[token])
        ids.reverse()
        return ids.tobytes()

    def _build_tokens(self, vocab: dict[str, int], merges: list, suffix: str) -> None:
        alphabet = [chr(_BYTE_TO_CODE_POINT.get(byte, byte)) for byte in range(256)]
        names = alphabet + [char + suffix for char in alphabet]
        symbols = alphabet + [chr(ord(char) + _WORD_END_OFFSET) for char in alphabet]
        ranks = {name: rank for rank, name in enumerate(names)}
        self._parts: list[tuple[int, int] | None] = [None] * len(names)
        self._merged: dict[tuple[int, int], int] = {}
        reachable = set(range(len(names)))
        for merge in merges:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left + right in ranks or left not in ranks or right not in ranks:
                raise ValueError("each merge must make a new token of two earlier ones")
            pair, rank = (ranks[left], ranks[right]), len(names)
            if reachable.issuperset(pair) and self._stay_apart(*pair):
                reachable.add(rank)
            ranks[left + right] = self._merged[pair] = rank
            self._parts.append(pair)
            names.append(left + right)
            symbols.append(symbols[pair[0]] + symbols[pair[1]])
        self._ids = [vocab[name] for name in names]
        tokens = {symbols[rank]: (rank, len(symbols[rank])) for rank in reachable}
        prefixes = {text[: i + 1] for text in tokens for i in range(len(text))}
        self._tokens_ending = {
            prefix: tuple(
                tokens[prefix[i:]] for i in range(len(prefix)) if prefix[i:] in tokens
            )
            for prefix in prefixes
        }

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated symbols of two tokens encode to those same two tokens.

        Merges are undone in reverse rank order. At each step, the pair at the boundary must not
        have a merge that takes priority over the one just undone; ties go to the leftmost pair.
        """
        rank_limit = len(self._parts)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if self._parts[max(left, right)] is None:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


def _word_to_symbols(word: str) -> str:
    if not (word.isascii() and word.isprintable()):
        word = word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
    return word[:-1] + chr(ord(word[-1]) + _WORD_END_OFFSET)


def _validate_model_spec(spec: dict) -> dict:
    model = spec["model"]
    pre_tokenizers = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    token_flags = ("single_word", "lstrip", "rstrip", "normalized")
    is_supported = (
        model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in pre_tokenizers] == ["Split", "ByteLevel"]
        and pre_tokenizers[0]["pattern"] == {"Regex": _WORD_PATTERN}
        and not (
            pre_tokenizers[1]["add_prefix_space"] or pre_tokenizers[1]["use_regex"]
        )
        and spec["decoder"] is None
        and not any(
            token[flag] for token in spec["added_tokens"] for flag in token_flags
        )
        and all(
            regex.fullmatch(r"\W\S*", token["content"])
            for token in spec["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "not a lower-casing byte-level BPE tokenizer with a word-end suffix"
        )
    return model
