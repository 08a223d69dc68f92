"""Encode texts as token ids using a pretrained tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyline.llm.support.ragged import RaggedArray
from tallyline.llm.support.words import hash_byte_ranges

_MEMORY_BYTES = 48 << 20
# Latin-1 letters, none of which combines with an adjacent character.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PROBE = "It's  a probe,\n\n with 12 345 café words.\t \nAnd an end. "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


@dataclass(frozen=True)
class TokenizerConfig:
    """Tokenization settings: encode with the tokenizer at ``path``, adding no special tokens, then append ``end_id``.

    Set ``by_word`` if the tokenizer always splits at the whitespace or punctuation after a word, as byte-level
    and word-level BPE do. Each distinct word is then encoded once, which gives the same ids several times faster.
    With ``plain_specials``, special token strings in the input are encoded as ordinary text.
    """

    path: str
    end_id: int
    by_word: bool = False
    plain_specials: bool = False

    def encoder(self, spark: SparkSession) -> Encoder:
        """Read the tokenizer definition on the driver and broadcast it to the executors."""
        return Encoder(
            self,
            spark.sparkContext.broadcast(Path(self.path).read_text(encoding="utf-8")),
        )


@dataclass(frozen=True)
class Encoder:
    """A tokenizer config and its broadcast definition, for use on executors."""

    tokenization: TokenizerConfig
    definition: Broadcast[str]

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as uint32 token ids, without truncation. A null or empty text yields only ``end_id``."""
        tokenizer = _load_tokenizer(self.definition.value, self.tokenization)
        texts = texts.fill_null("")
        ids = (
            tokenizer.by_word(texts)
            if self.tokenization.by_word
            else tokenizer.whole(texts)
        )
        return RaggedArray.from_sizes(
            np.insert(ids.values, ids.offsets[1:], self.tokenization.end_id),
            ids.sizes + 1,
        )


class _WordCache:
    """A cache of word encodings in flat arrays. Words are looked up by hash and verified by comparing bytes."""

    def __init__(self) -> None:
        self._words = self._encodings = pa.array([b""])
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._rows = np.zeros(1, np.int32)

    def recall(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the encodings of distinct ``words``, passing only cache misses to ``encode``."""
        self._make_room()
        data = RaggedArray.from_binary(words, np.uint8)
        hashes = hash_byte_ranges(data.values, data.offsets[:-1], data.sizes)
        order = np.argsort(hashes)
        hashes, words = hashes[order], words.take(order)
        positions = np.searchsorted(self._hashes, hashes)
        rows = self._rows[positions]

        misses = np.flatnonzero(
            pc.not_equal(self._words.take(rows), words).to_numpy(zero_copy_only=False)
        )
        rows[misses] = len(self._words) + np.arange(len(misses))
        self._encodings = pa.concat_arrays(
            [self._encodings, encode(words.take(misses))]
        )
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._rows = np.insert(self._rows, positions[misses], rows[misses])
        return self._encodings.take(rows[np.argsort(order)])

    def _make_room(self) -> None:
        """Evict the newer half of the cache until it fits the size limit, since frequent words tend to appear early."""
        while self._words.nbytes + self._encodings.nbytes > _MEMORY_BYTES:
            count = len(self._words) // 2
            keep_mask = self._rows < count
            self._hashes, self._rows = self._hashes[keep_mask], self._rows[keep_mask]
            self._words, self._encodings = self._words[:count], self._encodings[:count]


class _LoadedTokenizer:
    """A tokenizer and its word cache, reused for the lifetime of the Python worker."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._memory = _WordCache()
        self._spellings = _spellings(tokenizer)

    def whole(self, texts: pa.Array) -> RaggedArray:
        return RaggedArray.from_binary(self._encode(texts), np.uint32)

    def by_word(self, texts: pa.Array) -> RaggedArray:
        data = RaggedArray.from_binary(texts, np.uint8)
        boundaries = _find_word_boundaries(data)
        words = RaggedArray(data.values, boundaries).to_binary().dictionary_encode()
        encodings = self._memory.recall(words.dictionary, self._encode_words)
        ids = RaggedArray.from_binary(encodings.take(words.indices), np.uint32)
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, data.offsets)]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, with a fast path for simple ones (a space followed by Latin-1 letters).

        Simple words need no splitting, so they are translated per character and passed directly to the model.
        """
        if not self._spellings:
            return self._encode(words)
        words = words.cast(pa.string())
        tokenize = self._tokenizer.model.tokenize
        is_simple = pc.match_substring_regex(words, f"^ [{_LETTERS}]+$")
        simple_words = words.filter(is_simple).to_numpy(zero_copy_only=False)
        tokenized = (tokenize(word.translate(self._spellings)) for word in simple_words)
        ids = [
            array("I", [token.id for token in tokens]).tobytes() for tokens in tokenized
        ]
        encodings = pa.concat_arrays(
            [
                self._encode(words.filter(pc.invert(is_simple))),
                pa.array(ids, pa.binary()),
            ]
        )
        return encodings.take(np.argsort(pc.sort_indices(is_simple).to_numpy()))

    def _encode(self, texts: pa.Array) -> pa.Array:
        strings = texts.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array(
            [array("I", encoding.ids).tobytes() for encoding in encodings], pa.binary()
        )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str, tokenization: TokenizerConfig) -> _LoadedTokenizer:
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    base_tokenizer = Tokenizer.from_str(definition)
    base_tokenizer.no_truncation()
    base_tokenizer.no_padding()
    base_tokenizer.encode_special_tokens = tokenization.plain_specials
    tokenizer = _LoadedTokenizer(base_tokenizer)
    probe = pa.array([_PROBE])
    if tokenization.by_word and not np.array_equal(
        tokenizer.by_word(probe).values, tokenizer.whole(probe).values
    ):
        raise ValueError(
            f"The tokenizer in {tokenization.path} cannot be applied word by word."
        )
    return tokenizer


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from a leading space and each of ``_LETTERS`` to its pre-tokenized form.

    Return an empty table if a per-character mapping cannot reproduce the tokenizer's preprocessing.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not tokenizer.pre_tokenizer or any(
        token.content.strip().isalpha() for token in added_tokens
    ):
        return {}
    char_map = {ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTERS}
    char_map[ord(" ")] = "".join(pre_tokenize(" a")).removesuffix(char_map[ord("a")])
    probe_word = f" {_LETTERS}{_LETTERS[::-1]}"
    return (
        char_map if pre_tokenize(probe_word) == [probe_word.translate(char_map)] else {}
    )


def _find_word_boundaries(texts: RaggedArray) -> np.ndarray:
    """Return the byte offsets of text boundaries and definite word ends. Ambiguous positions are not split.

    A word ends at a space or line feed after printable ASCII or a character from U+00C0 to U+07FF, none of which
    is whitespace, and at a comma or period after a letter from a to z.
    """
    data = texts.values
    before, after = data[:-1], data[1:]
    is_non_space = (data > 0x20) & (data < 0x7F)
    is_non_space[1:] |= (before >= 0xC3) & (before <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space[:-1] & ((after == ord(" ")) | (after == ord("\n")))
    is_boundary[1:-1] |= (
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((after == ord(",")) | (after == ord(".")))
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
