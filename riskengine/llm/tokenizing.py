"""Encode whole documents as token ids using a `tokenizers` vocabulary file."""

import os
import re
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskengine.executors import ship_package
from riskengine.llm.texts import slices_by_size

VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

SLICE_BYTES = 4 << 20
MEMO_BYTES = 64 << 20

_LATIN = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x100)])
    if letter.isalpha()
)
_LOWER_LATIN = re.compile(f"[{_LATIN.lower()}]+")
_CLOSING_PUNCTUATION = ".,;:!?"
_ID_LISTS = pa.list_(pa.uint32())


class EncodedDocuments(NamedTuple):
    """A batch of documents with concatenated token ids. Document i is `ids[offsets[i]:offsets[i + 1]]`."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def prepare_for_encoding(docs: DataFrame) -> DataFrame:
    """Select the input columns for `Encoder.encode`. Null text becomes empty, and invalid UTF-8 becomes U+FFFD."""
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    return docs.select(F.col("doc_id").cast("bigint"), text.alias("text"))


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between each pair of consecutive offsets into one binary value of little-endian uint32."""
    buffers = [(4 * offsets).astype(np.int32), ids.astype("<u4", copy=False)]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


class Encoder:
    """Encodes texts without adding the vocabulary's special tokens, and appends `end_id` to each.

    `path` defaults to `VOCABULARY_FILE` in the directory set by TOKENIZER_DIR. The file is read on
    the driver, so executors do not need a copy.

    Two fast paths are enabled if the tokenizer passes the corresponding check. If it discards
    whitespace, a word's token ids are independent of its context, and each worker caches up to
    `MEMO_BYTES` of them. If it also lowercases Latin words and splits off trailing punctuation,
    variants of a word share one cache entry and are passed directly to the tokenizer's model.
    """

    def __init__(self, path: str | None = None, end_id: int = EOS_TOKEN_ID):
        vocab_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
        )
        self._tokenizer = Tokenizer.from_file(str(vocab_path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.end_id = end_id
        self.greatest_id = max(end_id, *self._tokenizer.get_vocab().values())
        self._by_word = _ignores_whitespace(self._tokenizer)
        self._alphabet = (
            _get_latin_letter_tokens(self._tokenizer) if self._by_word else None
        )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _ID_LISTS)

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the encoder. Each worker's copy keeps its word cache across tasks."""
        ship_package(spark)
        return spark.sparkContext.broadcast(self)

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedDocuments]:
        for batch in batches:
            for rows in slices_by_size(batch["text"], SLICE_BYTES):
                texts = batch["text"][rows].cast(pa.string())
                id_lists = (
                    _encode_by_word(texts, self._simplified)
                    if self._by_word
                    else self._tokenized(texts)
                )
                offsets = id_lists.offsets.to_numpy()
                ids_with_eos = np.insert(
                    id_lists.values.to_numpy(), offsets[1:], self.end_id
                )
                yield EncodedDocuments(
                    batch["doc_id"][rows],
                    ids_with_eos,
                    offsets + np.arange(len(offsets)),
                )
                # Workers outlive the job and would otherwise hold on to its peak memory indefinitely.
                pa.default_memory_pool().release_unused()

    def _simplified(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, normalizing `Word,` to `word` and `,` where supported."""
        if not self._alphabet:
            return self._recalled(words)
        stripped = pc.ascii_rtrim(words, _CLOSING_PUNCTUATION)
        normalized = pc.binary_join_element_wise(
            pc.utf8_lower(stripped), pc.utf8_ltrim(words, _LATIN), " "
        )
        is_latin = pc.match_substring_regex(stripped, f"^[{_LATIN}]+$")
        return _encode_by_word(pc.if_else(is_latin, normalized, words), self._recalled)

    def _recalled(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, tokenizing only the cache misses."""
        word_idx = pc.index_in(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            word_idx.is_valid()
        ).to_numpy()
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._word_ids = pa.concat_arrays([self._word_ids, self._tokenized(misses)])
        ids = self._word_ids.take(cache_idx)
        # Frequent words tend to be cached first, so evict the newer half.
        while self._words.nbytes + self._word_ids.nbytes > MEMO_BYTES:
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        return ids

    def _tokenized(self, texts: pa.Array) -> pa.ListArray:
        tokenizer = self._tokenizer
        model = self._tokenizer.model
        alphabet = self._alphabet
        ids, offsets = array("I"), [0]
        for text in texts.to_numpy(zero_copy_only=False):
            if alphabet and _LOWER_LATIN.fullmatch(text):
                ids.extend(
                    [token.id for token in model.tokenize(text.translate(alphabet))]
                )
            else:
                ids.extend(_encode_text(tokenizer, text))
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, np.array(ids, np.uint32))


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _encode_by_word(
    texts: pa.Array, encode_distinct: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.values.dictionary_encode()
    ids = encode_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


def _get_added_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Check that all ASCII whitespace only separates words and does not otherwise affect the token ids."""
    words = ["It's", "so,", "42", "...", "Über", "'s", "漢字", "the", "the"]
    expected_ids = [
        token_id for word in words for token_id in _encode_text(tokenizer, word)
    ]
    return all(
        token.split() == [token] for token in _get_added_tokens(tokenizer)
    ) and all(
        _encode_text(tokenizer, sep + sep.join(words) + sep) == expected_ids
        for sep in (*" \t\n\v\f\r", "  ", " \n ")
    )


def _get_latin_letter_tokens(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Return a translation table from lowercase Latin letters to their pre-tokenized form.

    Returns None unless the tokenizer treats `Word,` as `word` followed by `,`.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = tokenizer.normalizer.normalize_str(text)
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    no_token_conflicts = all(
        token.strip(_LATIN + _CLOSING_PUNCTUATION)
        for token in _get_added_tokens(tokenizer)
    )
    if not (no_token_conflicts and tokenizer.normalizer and tokenizer.pre_tokenizer):
        return None
    alphabet = {ord(letter): "".join(pre_tokenize(letter)) for letter in _LATIN.lower()}
    word = _LATIN.lower().translate(alphabet)
    is_split = all(
        pre_tokenize(_LATIN + end) == [word, *pre_tokenize(end)]
        for end in ("", *_CLOSING_PUNCTUATION, _CLOSING_PUNCTUATION)
    )
    return alphabet if is_split else None
