"""A batched byte-level BPE tokenizer for vocabularies in the `tokenizer.json` format."""

from __future__ import annotations

import json
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from meteolake.llm.documents import as_bytes
from meteolake.llm.merges import MergeTable
from meteolake.llm.words import lengths_to_offsets

# Letters that are unchanged by normalization and lowercase identically in every Unicode version.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PROBE_TEXT = "It's  É4 2024,\n\nHello. wor-ld!\n\tá (x) 'll  ok \n"
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def _byte_alphabet() -> list[str]:
    """Map each byte to itself if printable, otherwise to the next code point after Latin-1."""
    spare_code_points = iter(range(256, 512))
    return [
        chr(b if chr(b).isprintable() and b != 32 else next(spare_code_points))
        for b in range(256)
    ]


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _concat_list_groups(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate `lists[bounds[i]:bounds[i + 1]]` into a single list for each `i`."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)


class Tokenizer:
    """Encode and decode using a tokenizer file, without adding tokens, padding or truncating.

    Texts are split into chunks at guaranteed word boundaries, and each distinct chunk in a batch is
    pre-tokenized and merged only once. The `tokenizers` package is used only to apply the file's
    Unicode rules to chunks that are not plain Latin words.
    """

    def __init__(self, path: str):
        source = Path(path).read_text(encoding="utf-8")
        spec = json.loads(source)
        hf_tokenizer = tokenizers.Tokenizer.from_str(source)
        model = spec["model"]
        decoder = (spec["decoder"] or {}).get("type")
        if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_OPTIONS)):
            raise ValueError(f"{path} is not a plain BPE model")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"{path} has the unsupported decoder {decoder}")
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self.special_ids, key=len, reverse=True))
        )
        self._specials = re.compile(f"({special_pattern or '(?!)'})")

        vocab = model["vocab"] | self.special_ids
        alphabet = _byte_alphabet()
        suffix = model["end_of_word_suffix"] or ""
        self.size = max(vocab.values()) + 1
        self._to_bytes = {
            ord(character): byte for byte, character in enumerate(alphabet)
        }
        self._byte_ids = np.array(
            [vocab[character] for character in alphabet], np.int32
        )
        self._last_ids = np.array(
            [vocab[character + suffix] for character in alphabet], np.int32
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            *np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]).T
        )

        token_bytes = [b""] * self.size
        for token, token_id in vocab.items():
            is_literal = decoder is None or token in self.special_ids
            token_bytes[token_id] = (
                token.encode() if is_literal else self._bytes_of(token)
            )
        self._spellings = pa.array(token_bytes)
        self._joiner = b"" if decoder else b" "

        [sample] = self._split(" A")
        self._keeps_space = sample.startswith(b" ")
        self._keeps_case = sample.endswith(b"A")
        words = (
            self._words(self._chunks(pa.array([_PROBE_TEXT]))[0]).flatten().to_pylist()
        )
        if words != self._split(_PROBE_TEXT):
            raise ValueError(f"{path} does not end words at spaces and punctuation")

    def _bytes_of(self, token: str) -> bytes:
        return token.translate(self._to_bytes).encode("latin-1")

    def _split(self, text: str) -> list[bytes]:
        """Normalize and pre-tokenize using the file's rules. Each special token is its own word."""
        words = []
        for segment in self._specials.split(text):
            if segment in self.special_ids:
                words.append(segment.encode())
                continue
            if self._normalizer is not None:
                segment = self._normalizer.normalize_str(segment)
            words += [
                self._bytes_of(word)
                for word, _ in self._splitter.pre_tokenize_str(segment)
            ]
        return words

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the chunks of all texts and the index of each text's first chunk.

        Splits occur before a space or around a newline that precedes a word, and between an ASCII
        letter and punctuation. Special tokens stay intact, along with any preceding whitespace.
        """
        raw = as_bytes(texts)
        special_bytes = "".join(self.special_ids).encode()
        data = np.frombuffer(b"".join(raw), np.uint8)
        starts = lengths_to_offsets(list(map(len, raw)))
        special_lead_bytes = b"".join(token.encode()[:1] for token in self.special_ids)
        starts_word = ~_byte_mask(
            bytes(range(33)) + _WHITESPACE_LEAD_BYTES + special_lead_bytes
        )
        is_punct = _byte_mask(
            string.punctuation.encode().translate(None, special_bytes)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[starts] = True
        positions = np.flatnonzero(data[:-1] < ord("A"))
        byte = data[positions]
        word_follows = starts_word[data[positions + 1]] & ~is_boundary[positions + 1]
        newlines = positions[(byte == ord("\n")) & word_follows]
        is_boundary[positions[(byte == ord(" ")) & word_follows]] = is_boundary[
            newlines
        ] = is_boundary[newlines + 1] = True
        punct_idx = positions[is_punct[byte]]
        is_boundary[
            punct_idx[_byte_mask(string.ascii_letters.encode())[data[punct_idx - 1]]]
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = map(pa.py_buffer, (boundaries.astype(np.int32), data))
        return pa.StringArray.from_buffers(
            len(boundaries) - 1, *buffers
        ), np.searchsorted(boundaries, starts)

    def _words(self, chunks: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain = chunks.filter(is_plain)
        plain = plain if self._keeps_space else pc.ascii_ltrim(plain, " ")
        plain = plain if self._keeps_case else pc.utf8_lower(plain)
        fallback_chunks = (
            chunk.decode(errors="replace")
            for chunk in as_bytes(chunks.filter(~is_plain))
        )
        word_lists = [
            pa.ListArray.from_arrays(
                np.arange(len(plain) + 1), plain.cast(pa.binary())
            ),
            pa.array(map(self._split, fallback_chunks), pa.list_(pa.binary())),
        ]
        indices = (
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )
        return pa.concat_arrays(word_lists).take(indices)

    def _tokens(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Special tokens enter the merge step as one-symbol words."""
        special_tokens = pa.array(
            [token.encode() for token in self.special_ids], pa.binary()
        )
        special_idx = pc.index_in(words, special_tokens).fill_null(-1).to_numpy()
        words = pc.if_else(special_idx < 0, words, b" ")
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        data = np.frombuffer(words.buffers()[2], np.uint8)[: offsets[-1]]
        last_idx = offsets[1:] - 1
        ids = self._byte_ids[data]
        ids[last_idx] = self._last_ids[data[last_idx]]
        ids[last_idx[special_idx >= 0]] = np.array(list(self.special_ids.values()))[
            special_idx[special_idx >= 0]
        ]
        return self._merges.apply(ids, offsets)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks, chunk_offsets = self._chunks(texts)
        distinct = chunks.dictionary_encode()
        words = self._words(distinct.dictionary)
        chunk_tokens = _concat_list_groups(self._tokens(words.values), words.offsets)
        return _concat_list_groups(chunk_tokens.take(distinct.indices), chunk_offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode token ids to text. If the file has no decoder, join token strings with spaces."""
        tokens = pa.ListArray.from_arrays(
            lengths_to_offsets(ids.value_lengths().to_numpy()),
            self._spellings.take(ids.flatten()),
        )
        texts = pc.binary_join(tokens, self._joiner).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())
