"""BPE encoding and decoding backed by a tokenization automaton.

The automaton is compiled once from a tokenizer file and serialised with the tasks; its size depends
only on the vocabulary. No shuffle is required.
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.llm.automaton import TokenAutomaton
from touchline.llm.batches import slice_by_size, strings, to_utf8_buffer
from touchline.llm.presplit import Rules, PreTokenizer

# Larger than for other operators, because each distinct word is tokenized once per batch.
_MAX_BATCH_BYTES = 1 << 21
_MAX_BATCH_TOKENS = 1 << 18


class Tokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix, exposed as column functions.

    Token ids match the `tokenizers` library with special token insertion, truncation and padding
    disabled. Special tokens that appear in the input text are encoded as their ids. Tokenizer files
    that use unsupported features are rejected.
    """

    def __init__(self, config: dict):
        model = config["model"]
        added = config["added_tokens"]
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model.get("type", "BPE") != "BPE" or any(map(model.get, unsupported)):
            raise ValueError("only plain BPE models are supported")
        if any(
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip")
        ):
            raise ValueError(
                "added tokens that depend on their surroundings are not supported"
            )

        vocab = model["vocab"]
        self.specials = {token["content"]: token["id"] for token in added}
        id_to_token = {
            token_id: token for token, token_id in (vocab | self.specials).items()
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.automaton = TokenAutomaton(max(id_to_token) + 1, merges)

        byte_decoder = _build_byte_decoder()
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = sorted(byte_decoder, key=byte_decoder.get)
        self.symbols = np.array([vocab[char] for char in alphabet], np.int32)
        self.last_symbols = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )
        self.rules = Rules.of(config)
        self.labels, self.separator = _build_decode_table(
            id_to_token, config["decoder"]
        )

    @classmethod
    def from_file(cls, filename: str, directory: str | None = None) -> "Tokenizer":
        """Load a `tokenizers` JSON file from `directory`, which defaults to `$TOKENIZER_DIR`."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
        return cls(json.loads(path.read_text(encoding="utf-8")))

    def encode(self, text: Column | str) -> Column:
        """Encode text as an `array<int>` of token ids. Null text produces an empty array."""

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self.encode_batches(batches)

        return encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to a string, including special tokens.

        If the tokenizer file has no decoder, the raw token strings are joined with spaces.
        Null and unknown ids are skipped, and a null array produces an empty string.
        """
        decode_table = self.labels
        separator = self.separator

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for row_slice in slice_by_size(
                    pc.list_value_length(id_lists), _MAX_BATCH_TOKENS
                ):
                    yield _decode_token_ids(
                        id_lists[row_slice], decode_table, separator
                    )

        return decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single UDF, returning a struct of `ids` and `decoded`."""

        @F.arrow_udf("ids array<int>, decoded string")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in self.encode_batches(batches):
                yield pa.StructArray.from_arrays(
                    [ids, self.decode_lists(ids)], ["ids", "decoded"]
                )

        return round_trip(text)

    def encode_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Encode batches of text as token id lists in size-limited chunks. Runs on executors."""
        pre_tokenizer = PreTokenizer(self.rules)
        for texts in batches:
            for row_slice in slice_by_size(pc.binary_length(texts), _MAX_BATCH_BYTES):
                yield self.encode_texts(strings(texts[row_slice]), pre_tokenizer)

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string. Runs on executors."""
        return _decode_token_ids(id_lists, self.labels, self.separator)

    def encode_texts(self, texts: list[str], pre_tokenizer: PreTokenizer) -> pa.Array:
        """Encode a single batch, returning one list of token ids per text."""
        pattern = "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))
        splits = [
            re.split(f"({pattern})", text) if pattern else [text] for text in texts
        ]
        words, word_offsets = pre_tokenizer.words(
            [part for split in splits for part in split[::2]]
        )

        words = words.dictionary_encode()
        data, offsets = to_utf8_buffer(words.dictionary)
        symbols = self.symbols[data]
        symbols[offsets[1:] - 1] = self.last_symbols[data[offsets[1:] - 1]]
        tokens, bounds = self.automaton.paths(symbols, offsets)
        encoded = pa.ListArray.from_arrays(np.int32(bounds), np.int32(tokens)).take(
            words.indices
        )

        # Reinsert special tokens: one precedes every plain-text part except the first of each text.
        part_starts = encoded.offsets.to_numpy()[word_offsets]
        first_parts = np.cumsum([0, *(len(split[::2]) for split in splits)])
        special_ids = [
            self.specials[special] for split in splits for special in split[1::2]
        ]
        ids = np.insert(
            encoded.values.to_numpy(), np.delete(part_starts, first_parts), special_ids
        )
        text_starts = (
            part_starts[first_parts] + first_parts - np.arange(len(first_parts))
        )
        return pa.ListArray.from_arrays(np.int32(text_starts), ids)


def _build_byte_decoder() -> dict[str, int]:
    """Map characters to bytes. Visible Latin-1 maps to itself; other bytes use U+0100 onwards."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


def _build_decode_table(
    tokens: dict[int, str], decoder: dict | None
) -> tuple[pa.Array, bytes]:
    """Return the id-to-bytes lookup table and the separator used to join decoded tokens."""
    if decoder is None:
        table = {token_id: token.encode() for token_id, token in tokens.items()}
        separator = b" "
    elif decoder["type"] == "ByteLevel":
        byte_decoder = _build_byte_decoder()
        table = {}
        separator = b""
        for token_id, token in tokens.items():
            in_alphabet = all(char in byte_decoder for char in token)
            table[token_id] = (
                bytes(map(byte_decoder.get, token)) if in_alphabet else token.encode()
            )
    else:
        raise ValueError(f"a {decoder['type']} decoder is not supported")
    return pa.array(map(table.get, range(max(tokens) + 1)), pa.binary()), separator


def _decode_token_ids(
    id_lists: pa.Array, decode_table: pa.Array, separator: bytes
) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = decode_table.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(decode_table)))
    )
    offsets = np.cumsum([0, *pc.list_value_length(id_lists).fill_null(0).to_pylist()])
    null_indices = np.flatnonzero(token_bytes.is_null().to_numpy(zero_copy_only=False))
    offsets = (offsets - np.searchsorted(null_indices, offsets)).astype(np.int32)
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes.drop_null()), separator
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )
