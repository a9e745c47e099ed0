"""Batch encoding of texts into token ids and character spans, using a ``tokenizers`` vocabulary file."""

import json
import os
import string
from collections.abc import Callable
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from fleetlake.llm.tasks import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    broadcast_cached_factory,
    translate_bytes,
)

# Operators emit token ids as binary values of this dtype, which ``numpy.frombuffer`` can read directly.
ID_TYPE = np.dtype("<u4")

# Size limit of each worker's cache of encoded words. Entries are never evicted.
_WORD_CACHE_BYTES = 20 << 20
_WORDS_IN_A_ROW = 128

# Byte class flags. A ``_SOLID`` byte cannot start whitespace, which excludes these four UTF-8 lead bytes.
_SPACE, _SOLID, _LETTER, _MARK = 1, 2, 4, 8
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def vocabulary_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Generic tokenizer wrapper that adds no special tokens and disables padding and truncation."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        ids_per_text = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(
            chain.from_iterable(ids_per_text), ID_TYPE
        ), sizes_to_offsets(list(map(len, ids_per_text)))

    def ids_with_end(
        self, texts: pa.Array, eos_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``ids``, but append ``eos_id`` to each text."""
        ids, offsets = self.ids(texts)
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end as code point offsets into the concatenated texts."""
        token_offsets = (
            self.tokenizer.encode(text, add_special_tokens=False).offsets
            for text in texts.to_pylist()
        )
        text_offsets = sizes_to_offsets(pc.utf8_length(texts))
        spans = np.concatenate(
            [
                np.array(pairs, np.int64).reshape(-1, 2) + base
                for pairs, base in zip(token_offsets, text_offsets)
            ]
        )
        return spans[:, 0], spans[:, 1]


class ByteLevelEncoder(Encoder):
    """Byte-level BPE encoder that tokenizes each distinct word once and matches the output of ``Encoder``.

    The pre-tokenizer regex always ends a token before the space or newline that precedes a word, and
    between a letter and a punctuation mark, so texts can safely be split at those boundaries.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in self.tokenizer.get_added_tokens_decoder().items()
        }
        sizes = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        sizes |= {token_id: len(token) for token_id, token in added_tokens.items()}
        self._token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)],
            dtype=np.int32,
        )
        self._roles = _classify_bytes(list(added_tokens.values()))
        self._known = pa.record_batch(
            dict.fromkeys(["word", "ids"], pa.array([], pa.binary()))
        )

    @staticmethod
    def suits(definition: dict) -> bool:
        """Return whether the tokenizer is guaranteed to have a token boundary wherever this class splits."""
        pre_tokenizer = definition["pre_tokenizer"] or {}
        model = definition["model"]
        return (
            definition["normalizer"] is None
            and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                model.get(option)
                for option in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            )
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or token["single_word"]
                or {" ", "\n"} & set(token["content"])
                for token in definition["added_tokens"]
            )
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        word_offsets = self._word_bounds(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._encoded(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        byte_offsets = sizes_to_offsets(self._token_bytes.take(self.ids(texts)[0]))
        cumulative_chars = np.cumsum(
            flatten_bytes(texts)[0] & 0xC0 != 0x80, dtype=np.int32
        )
        return cumulative_chars.take(byte_offsets[:-1]) - 1, cumulative_chars.take(
            byte_offsets[1:] - 1
        )

    def _word_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        flags = translate_bytes(data, self._roles)
        before, after = flags[:-1], flags[1:]
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[:-2] = (before == _SPACE) & (after & _SOLID > 0)
        # A trailing space in one text is not a prefix of the next text's first word.
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= (before & _LETTER > 0) & (after & _MARK > 0)
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encoded(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word as a binary value, tokenizing only cache misses."""
        cache_indices = pc.index_in(words, self._known["word"])
        new_words = words.filter(cache_indices.is_null())
        new_entries = pa.record_batch(
            {"word": new_words, "ids": self._tokenized(new_words)}
        )
        encoded = pc.replace_with_mask(
            self._known["ids"].take(cache_indices),
            cache_indices.is_null(),
            new_entries["ids"],
        )
        if self._known.nbytes + new_entries.nbytes <= _WORD_CACHE_BYTES:
            self._known = pa.concat_batches([self._known, new_entries])
        return encoded

    def _tokenized(self, words: pa.Array) -> pa.Array:
        """Like ``_encoded``, but uncached. Space-prefixed words are concatenated and tokenized in batches."""
        data, offsets = flatten_bytes(words)
        flags = translate_bytes(data, self._roles)
        sizes = np.diff(offsets)
        non_solid_counts = np.add.reduceat(
            flags & _SOLID == 0, offsets[:-1], dtype=np.int64
        )
        is_standalone = (
            (flags[offsets[:-1]] != _SPACE) | (non_solid_counts > 1) | (sizes < 2)
        )
        order = np.argsort(is_standalone, stable=True)
        batchable, standalone = np.split(
            words.take(order).to_numpy(zero_copy_only=False),
            [np.count_nonzero(~is_standalone)],
        )
        texts = chain(map(b"".join, batched(batchable, _WORDS_IN_A_ROW)), standalone)
        encodings = (
            self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[
                0
            ]
            for text in texts
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        id_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes.take(ids)),
            sizes_to_offsets(sizes[order]),
        )
        return to_binary_array(ids, id_offsets).take(np.argsort(order))


def _classify_bytes(added_tokens: list[bytes]) -> bytes:
    """Map each byte value to its flags, so that no split falls inside an added token or at the space before it."""
    bytes_by_flag = {
        _SPACE: set(b" \n"),
        _SOLID: {*range(0x21, 0x7F), *range(0x80, 0xF5)}
        - {*_UNICODE_SPACE_LEAD_BYTES}
        - {token[0] for token in added_tokens},
        _LETTER: set(string.ascii_letters.encode()),
        _MARK: set(string.punctuation.encode()) - set(b"".join(added_tokens)),
    }
    return bytes(
        sum(flag for flag, values in bytes_by_flag.items() if value in values)
        for value in range(256)
    )


def encoder_for(definition: str) -> Encoder:
    """Return the fastest encoder that supports the given vocabulary file contents."""
    return (
        ByteLevelEncoder if ByteLevelEncoder.suits(json.loads(definition)) else Encoder
    )(definition)


def broadcast_encoder(spark: SparkSession, vocab_path: str) -> Callable[[], Encoder]:
    """Read a vocabulary file on the driver and broadcast it, so executors need no local copy."""
    return broadcast_cached_factory(
        spark, encoder_for, Path(vocab_path).read_text(encoding="utf-8")
    )
