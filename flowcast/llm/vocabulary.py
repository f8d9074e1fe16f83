"""Tokenize text on executors using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from pathlib import Path
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from flowcast.llm.arrays import flatten_bytes

# Target size of each text batch passed to an encoder.
BATCH_BYTES = 4 << 20

_MAX_CACHE_BYTES = 96 << 20
_CHUNKS_PER_CALL = 32
# The letters of the Latin, Greek and Cyrillic scripts.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PROBE_TEXT = "It's  a Test,\n\n of\t12 (three) 'mots' été - x \n y.z,w\nend.  "


class Vocabulary(NamedTuple):
    """A broadcast tokenizer, the end-of-document token id, and a NumPy dtype wide enough for any token id."""

    shared: Broadcast
    end_id: int
    id_type: str

    def encoder(self) -> Encoder:
        """Return this process's encoder. It is stored on the broadcast value so a worker's tasks share its cache."""
        state = self.shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"], self.end_id, self.id_type)
        return state["encoder"]


def load_vocabulary(
    spark: SparkSession, name: str, folder: str | None = None, end_id: int = 0
) -> Vocabulary:
    """Load and broadcast the file ``name`` from ``folder`` (default ``$TOKENIZER_DIR``). Executors need no copy."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    definition = Path(folder, name).read_text(encoding="utf-8")
    max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    broadcast = spark.sparkContext.broadcast({"definition": definition})
    return Vocabulary(broadcast, end_id, "<u2" if max_id < 2**16 else "<u4")


class Encoder:
    """Tokenizer wrapper that caches token ids per distinct word, with the same output as tokenizing whole texts.

    Texts are split into chunks before a space or newline that ends a word, and between a letter and a period or comma.
    Byte-level and word-level tokenizers never merge across these boundaries. If a probe text or the added tokens show
    that chunking would change the output, the encoder falls back to tokenizing whole texts.

    Most cache misses are a space followed by letters. Normalising and pre-tokenizing these is slower than encoding
    them, so a per-character translation table is built once and such words go directly to the tokenizer's model.
    """

    def __init__(self, definition: str, end_id: int, id_type: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._end_id, self._id_type = end_id, id_type
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._can_cut()
        self._spelling = self._learn_spelling() if self._by_word else {}
        letters = "".join(map(chr, self._spelling)).strip()
        self._plain_word = re.compile(f" [{letters}]+" if letters else "(?!)")
        self._known = self._ask(pa.array([], pa.large_string()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of UTF-8 ``texts``, with the end token after each, and their offsets."""
        chunks, text_offsets = _split_into_chunks(texts, self._by_word)
        dict_encoded = chunks.dictionary_encode()
        data, byte_offsets = flatten_bytes(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        ids = data.view(self._id_type)
        offsets = byte_offsets[text_offsets] // ids.itemsize
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids as bytes, calling the tokenizer only for cache misses."""
        indices = pc.index_in(self._known["chunk"], distinct_chunks)
        cached_ids = self._known["ids"].filter(indices.is_valid())
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_chunks)), hit_indices)
        encoded = self._ask(distinct_chunks.take(miss_indices))
        self._known = (
            pa.concat_tables([self._known, encoded])
            if self._known.nbytes < _MAX_CACHE_BYTES
            else encoded
        )
        order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return pa.concat_arrays([*cached_ids.chunks, *encoded["ids"].chunks]).take(
            order
        )

    def _ask(self, chunks: pa.Array) -> pa.Table:
        texts = chunks.to_numpy(zero_copy_only=False).tolist()
        ids = array("I")
        offsets = array("q", [0])
        is_plain = list(map(bool, map(self._plain_word.fullmatch, texts)))
        fallback_ids = self._ask_in_full(
            [text for text, plain in zip(texts, is_plain) if not plain]
        )
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        for text, plain in zip(texts, is_plain):
            ids.fromlist(
                [token.id for token in tokenize(text.translate(char_map))]
                if plain
                else next(fallback_ids)
            )
            offsets.append(len(ids))
        ids = np.array(ids, self._id_type)
        buffers = [
            None,
            pa.py_buffer(np.array(offsets) * ids.itemsize),
            pa.py_buffer(ids),
        ]
        return pa.table(
            {
                "chunk": chunks,
                "ids": pa.Array.from_buffers(pa.large_binary(), len(texts), buffers),
            }
        )

    def _ask_in_full(self, texts: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(texts), _CHUNKS_PER_CALL):
            batch = texts[start : start + _CHUNKS_PER_CALL]
            yield from (
                encoded.ids
                for encoded in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )

    def _learn_spelling(self) -> dict[int, str]:
        """Map the leading space and each letter to its pre-tokenized form, omitting context-dependent letters."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.content.strip().isalpha() or token.content == " "
            for token in added_tokens
        ):
            return {}
        prefix = "".join(self._words(" a"))
        char_map = {
            ord(letter): "".join(self._words(f" a{letter}")).removeprefix(prefix)
            for letter in _LETTERS
        }
        char_map[ord(" ")] = prefix.removesuffix("a")

        def matches_tokenizer(word: str) -> bool:
            return self._words(word) == [word.translate(char_map)]

        safe_chars = " " + "".join(
            letter
            for letter in _LETTERS
            if matches_tokenizer(f" {letter}{letter}a{letter}")
        )
        pairs = "".join(
            first + second for first in ascii_letters for second in ascii_letters
        )
        return (
            {code: char_map[code] for code in map(ord, safe_chars)}
            if matches_tokenizer(safe_chars + pairs)
            else {}
        )

    def _can_cut(self) -> bool:
        def split_text(text: str) -> list[str]:
            return _split_into_chunks(pa.array([text]), by_word=True)[0].to_pylist()

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.rstrip
            or token.single_word
            or len(split_text(f"  {token.content}")) > 1
            for token in added_tokens
        ):
            return False
        return [
            word for chunk in split_text(_PROBE_TEXT) for word in self._words(chunk)
        ] == self._words(_PROBE_TEXT)

    def _words(self, text: str) -> list[str]:
        """Normalise and pre-tokenize a text into the pieces that the tokenizer's model encodes separately."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def _split_into_chunks(texts: pa.Array, by_word: bool) -> tuple[pa.Array, np.ndarray]:
    """Return the non-empty chunks of all texts, and each text's offset into the chunk array."""
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if by_word:
        # Neither printable ASCII nor the two-byte characters from U+00C0 onwards are whitespace.
        lead_byte = data[:-2]
        prev_byte = data[1:-1]
        next_byte = data[2:]
        after_word = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
            (lead_byte > 0xC2) & (lead_byte < 0xE0)
        )
        after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
        is_boundary[2:-1] = after_word & (
            (next_byte == ord(" ")) | (next_byte == ord("\n"))
        )
        is_boundary[2:-1] |= after_letter & (
            (next_byte == ord(".")) | (next_byte == ord(","))
        )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(boundaries, offsets)
