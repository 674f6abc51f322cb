"""Encode text as token ids, stored as little-endian unsigned 32-bit integers."""

import json
import os
import struct
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer

ID_BYTES = 4

EncodeFn = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# The normalizers and pre-tokenizers of a lowercasing, word-level tokenizer. With these, no token
# crosses whitespace or the boundary from a letter to a punctuation mark.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# A plain word is Latin-1 letters followed by punctuation that starts no contraction or added token.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PUNCTUATION = '!"#$%&()*+,-./:;?'

_MAX_BATCH_BYTES = 1 << 21
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_MAX_CACHE_BYTES = 1 << 25
_MAX_CACHE_CHUNKS = 256


def default_tokenizer_path() -> str:
    """Return the path of the word-level vocabulary file under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Return `doc_id`, the `keep` columns and `ids`: the full tokenized text plus `end_id`."""
    texts = docs.select(col("doc_id").cast("long"), *keep, encodable_text())
    encode = make_document_encoder(docs.sparkSession, tokenizer_path, end_id, keep)
    return texts.mapInArrow(encode, texts.drop("text").schema.add("ids", "binary"))


def encodable_text() -> Column:
    """Return the `text` column, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def make_document_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int, keep: Sequence[str] = ()
) -> EncodeFn:
    """Build a function that maps batches of `doc_id` and `encodable_text` to `doc_id` and `ids`.

    The vocabulary file is broadcast, so executors need no local copy. Python workers reuse
    broadcast values across tasks, so the encoder stored there and its warm cache are reused too.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = broadcast.value
        if "encoder" not in state:
            state["encoder"] = make_text_encoder(state["definition"])
        for batch in batches:
            for chunk in _split_batch(batch):
                ids = _concat(
                    state["encoder"](chunk["text"].cast(pa.string())),
                    _pack_ids([end_id]),
                )
                pa.default_memory_pool().release_unused()
                yield chunk.select(["doc_id", *keep]).append_column("ids", ids)

    return encode


def make_text_encoder(
    tokenizer_json: str, memo_bytes: int = _MAX_CACHE_BYTES
) -> Callable[[pa.StringArray], pa.BinaryArray]:
    """Build a text encoder, using a much faster per-word cache when that gives identical ids."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _is_word_level(json.loads(tokenizer_json)):
        return _WordCache(tokenizer, memo_bytes).encode
    return lambda texts: pa.array(
        [_encode(tokenizer, t) for t in texts.to_pylist()], pa.binary()
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    chunk_ids = (
        np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // _MAX_BATCH_BYTES
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _concat(first: pa.BinaryArray, second: pa.BinaryArray | bytes) -> pa.BinaryArray:
    return pc.binary_join_element_wise(first, second, b"")


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _is_word_level(config: dict) -> bool:
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(
            token.startswith("<") and token.strip("<|>").isalpha()
            for token in added_tokens
        )
    )


class _WordCache:
    """Cache of recent words' token ids in an Arrow table; a dict takes several times the memory."""

    def __init__(self, tokenizer: Tokenizer, max_bytes: int) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._known = _CACHE_SCHEMA.empty_table()
        self._max_bytes = max_bytes
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._symbols = {
            ord(letter): pre_tokenize(letter.lower())[0][0] for letter in _LETTERS
        }

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Encode texts, looking up each distinct word once.

        A plain word's lowercased letters and trailing punctuation are looked up separately.
        """
        split = pc.ascii_split_whitespace(texts)
        encoded = split.flatten().dictionary_encode()
        words = encoded.dictionary
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        is_plain = pc.equal(pc.ascii_rtrim(suffixes, _PUNCTUATION), "")
        prefixes = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        )
        piece_ids = self._look_up(
            pa.concat_arrays([prefixes, pc.if_else(is_plain, suffixes, "")])
        )
        ids = _concat(piece_ids[: len(words)], piece_ids[len(words) :])
        return pc.binary_join(
            pa.ListArray.from_arrays(split.offsets, ids.take(encoded.indices)), b""
        )

    def _look_up(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return each word's token ids, tokenizing and caching any misses.

        The cache is scanned for the requested words, so it needs no hash table of its own.
        """
        encoded = words.dictionary_encode()
        indices = pc.index_in(self._known["word"], encoded.dictionary)
        cached = self._known["ids"].filter(indices.is_valid())
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(encoded.dictionary)), hits)
        ids = pa.concat_arrays(
            [*cached.chunks, self._learn(encoded.dictionary.take(misses))]
        )
        return ids.take(np.argsort(np.concatenate([hits, misses]))).take(
            encoded.indices
        )

    def _learn(self, words: pa.StringArray) -> pa.BinaryArray:
        ids = pa.array(
            list(map(self._ids_of, words.to_numpy(zero_copy_only=False))), pa.binary()
        )
        cache = pa.concat_tables(
            [self._known, pa.table([words, ids], schema=_CACHE_SCHEMA)]
        )
        if cache.get_total_buffer_size() > self._max_bytes:
            cache = _CACHE_SCHEMA.empty_table()
        self._known = (
            cache.combine_chunks()
            if cache["ids"].num_chunks > _MAX_CACHE_CHUNKS
            else cache
        )
        return ids

    def _ids_of(self, word: str) -> bytes:
        if word.strip(_LETTERS):
            return _encode(self._tokenizer, word)
        # There is nothing to normalize or split, so pass the word directly to the model.
        return _pack_ids(
            [t.id for t in self._model.tokenize(word.translate(self._symbols))]
        )
