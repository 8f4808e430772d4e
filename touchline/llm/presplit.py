"""Vectorized pre-tokenization: split batches of texts into words for BPE encoding.

Implements the rules of the two common tokenizer families as array operations. Letter and number
categories and lowercase mappings vary between Unicode versions, so each character is looked up in
the `tokenizers` library on first use and cached.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from touchline.llm.hashing import code_points

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORDS_WITHOUT_SPACES = "|".join([*_CONTRACTIONS, r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"])
_WHITESPACE_NORMALISER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

_UNSEEN, _BOUNDARY, _SPACE, _LETTER, _NUMBER, _OTHER = range(6)
_PATTERNS = {_SPACE: r"\s", _LETTER: r"\p{L}", _NUMBER: r"\p{N}"}

# The only character that lowercases to two characters.
_DOTTED_I = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"


@dataclass(frozen=True)
class Rules:
    """Pre-tokenization rules. A word is a contraction or a run of letters, numbers or symbols.

    With `keeps_spaces`, a word includes one leading space and other whitespace forms separate
    words. Otherwise, whitespace is dropped and each digit is a separate word.
    """

    keeps_spaces: bool
    composes: bool
    lowers: bool

    @classmethod
    def of(cls, definition: dict) -> "Rules":
        """Parse the rules from a tokenizer definition. Raise `ValueError` if unsupported."""
        normalizer_steps = _get_steps(definition["normalizer"], "normalizers")
        match _get_steps(definition["pre_tokenizer"], "pretokenizers"):
            case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
                "use_regex", True
            ):
                keeps_spaces, supported = True, [{"type": "NFC"}, {"type": "Lowercase"}]
            case [
                {
                    "type": "Split",
                    "behavior": "Removed",
                    "invert": True,
                    "pattern": pattern,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ] if pattern == {"Regex": _WORDS_WITHOUT_SPACES}:
                keeps_spaces = False
                supported = [
                    {"type": "NFC"},
                    _WHITESPACE_NORMALISER,
                    {"type": "Lowercase"},
                ]
            case _:
                raise ValueError("this pre-tokenizer is not supported")
        if normalizer_steps != [step for step in supported if step in normalizer_steps]:
            raise ValueError("this normalizer is not supported")
        return cls(
            keeps_spaces,
            supported[0] in normalizer_steps,
            supported[-1] in normalizer_steps,
        )


def _get_steps(stage: dict | None, key: str) -> list[dict]:
    return stage.get(key, [stage]) if stage else []


class PreTokenizer:
    """Applies `Rules` within one task."""

    def __init__(self, rules: Rules):
        self.rules = rules
        self.kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self.folded = np.arange(0x110000, dtype=np.uint32)
        self.erasers = {
            kind: normalizers.Replace(Regex(pattern), "")
            for kind, pattern in _PATTERNS.items()
        }

    def words(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return all words as UTF-8 and the offsets delimiting each text's words."""
        texts = [self._prepared(text) for text in texts]
        codes = code_points("\0".join(["", *texts, ""]))
        self._learn(codes)
        codes, kinds = self.folded.take(codes), self.kinds.take(codes)
        boundaries = np.cumsum([0, *(len(text) + 1 for text in texts)])
        kinds[boundaries] = _BOUNDARY

        keep_mask = kinds >= (_SPACE if self.rules.keeps_spaces else _LETTER)
        is_start = self._word_starts(codes, kinds) & keep_mask
        data = np.frombuffer(
            codes[keep_mask].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        is_start_byte = np.append(data & 0xC0 != 0x80, True)
        is_start_byte[is_start_byte.copy()] = np.append(is_start[keep_mask], True)
        byte_offsets = np.flatnonzero(is_start_byte)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)
        return words, np.searchsorted(np.flatnonzero(is_start), boundaries)

    def _prepared(self, text: str) -> str:
        if self.rules.composes and not unicodedata.is_normalized("NFC", text):
            text = normalizers.NFC().normalize_str(text)
        return text.replace(_DOTTED_I, _DOTTED_I.lower()) if self.rules.lowers else text

    def _learn(self, codes: np.ndarray) -> None:
        fold_case = normalizers.Lowercase().normalize_str if self.rules.lowers else str
        for code in np.unique(codes[self.kinds.take(codes) == _UNSEEN]).tolist():
            char = fold_case(chr(code))
            kinds = [
                kind
                for kind in self.erasers
                if not self.erasers[kind].normalize_str(char)
            ]
            self.folded[code], self.kinds[code] = ord(char), (
                kinds[0] if kinds else _OTHER
            )

    def _word_starts(self, codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        is_start = np.append(True, kinds[1:] != kinds[:-1])
        if self.rules.keeps_spaces:
            last_spaces = np.flatnonzero((kinds[:-1] == _SPACE) & (kinds[1:] > _SPACE))
            is_start[last_spaces] = True
            is_start[last_spaces[codes[last_spaces] == ord(" ")] + 1] = False
        else:
            is_start |= kinds == _NUMBER
        apostrophes = np.flatnonzero(is_start & (codes == ord("'")))
        for contraction in _CONTRACTIONS:
            lookahead = codes.take(
                apostrophes[:, None] + np.arange(len(contraction)), mode="clip"
            )
            matches = apostrophes[(lookahead == code_points(contraction)).all(axis=1)]
            is_start[matches + 1], is_start[matches + len(contraction)] = False, True
        return is_start
