"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from foresift.llm.texts import (
    Batches,
    Texts,
    build_byte_mask,
    sizes_to_offsets,
    offsets_to_group_ids,
    use_small_arrow_batches,
    to_utf8_bytes,
)
from foresift.operators.columns import named
from foresift.session import BATCH_BYTES

TOKEN_ID_DTYPE = np.dtype("<u4")
# Byte-level pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
# Long whitespace runs are matched in fixed-size blocks to avoid overflowing the regex stack.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)"
    r"|(?:\s{128}(?=\s\s))*\s+(?!\S)|\s"
)
# Control characters, space, and the UTF-8 lead bytes of other Unicode whitespace.
WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
CHUNK_FIELDS = "start bigint, length bigint, doc_tokens bigint, ids binary"


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@dataclass(frozen=True)
class WholeTextEncoder:
    """Encodes whole texts with the ``tokenizers`` library. Supports any tokenizer definition."""

    definition: str

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them."""
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        ids = [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
        return np.concatenate(ids), sizes_to_offsets(list(map(len, ids)))


@dataclass(frozen=True)
class WordEncoder:
    """Fast path for plain byte-level BPE: same ids as ``WholeTextEncoder``, several times faster.

    Tokens never cross the word boundary at a leading space, so each distinct word is encoded only
    once. Token ids follow merge order, so ``tiktoken`` can use them as its merge ranks.
    """

    ranks: dict[bytes, int]
    specials: dict[str, int]

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        vocab_kwargs = {"mergeable_ranks": self.ranks, "special_tokens": self.specials}
        return tiktoken.Encoding(
            "byte-level", pat_str=BYTE_LEVEL_SPLIT_PATTERN, **vocab_kwargs
        )

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        vocab = self.ranks | {
            token.encode(): token_id for token, token_id in self.specials.items()
        }
        return np.bincount(list(vocab.values()), list(map(len, vocab))).astype(np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them."""
        batch = Texts.of(pa.array(texts, pa.large_string()))
        is_boundary = self._word_starts(batch)
        is_boundary[batch.offsets] = True
        word_bounds = np.flatnonzero(is_boundary)
        words, word_indices = Texts(batch.data, word_bounds).distinct()
        ids = Texts.of(self._encode_words(words).to_arrow().take(word_indices))
        return (
            ids.data.view(TOKEN_ID_DTYPE),
            ids.offsets[np.searchsorted(word_bounds, batch.offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _word_starts(self, texts: Texts) -> np.ndarray:
        special_lead_bytes = b"".join(token.encode()[:1] for token in self.specials)
        can_start_word = ~build_byte_mask(WHITESPACE_LEAD_BYTES + special_lead_bytes)
        is_start = np.zeros(len(texts.data) + 1, bool)
        is_start[:-2] = (texts.data[:-1] == ord(" ")) & can_start_word[texts.data[1:]]
        is_start[texts.offsets - 1] = False
        return is_start

    def _encode_words(self, words: Texts) -> Texts:
        """Encode words in bulk, then split the ids back into words using token byte lengths."""
        breaks = words.offsets[~self._word_starts(words)[words.offsets]]
        segments = Texts(words.data, np.append(0, breaks)).decoded()
        encoded = [
            self._encoding.encode_to_numpy(segment, allowed_special="all")
            for segment in segments
        ]
        ids = np.concatenate(encoded, dtype=TOKEN_ID_DTYPE)
        bounds = np.searchsorted(
            sizes_to_offsets(self._token_sizes[ids]), words.offsets
        )
        return Texts(ids.view(np.uint8), bounds * TOKEN_ID_DTYPE.itemsize)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    merge_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), 0)
        for pair in model["merges"]
    ]
    unsupported_options = [
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or " " in token["content"]
            for token in config["added_tokens"]
        ),
    ]
    return merge_ids == sorted(set(merge_ids)) and not any(unsupported_options)


def load_encoder(path: str) -> WordEncoder | WholeTextEncoder:
    """Load an encoder from a ``tokenizers`` JSON definition."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    if not _is_plain_byte_level(config):
        return WholeTextEncoder(definition)
    # The vocabulary represents unprintable bytes as code points starting at 256.
    unprintable = [
        value for value in range(256) if value == 32 or not chr(value).isprintable()
    ]
    codepoint_to_byte = dict(enumerate(unprintable, 256))
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): token_id
        for token, token_id in config["model"]["vocab"].items()
        if token not in special_tokens
    }
    return WordEncoder(ranks, special_tokens)


def tokenize_and_chunk(
    docs_df: DataFrame,
    tokenizer: str | None = None,
    max_length: int = 1024,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into chunks of at most ``max_length`` ids.

    Each chunk has its document's ``key`` and ``doc_tokens``, its own ``start`` and ``length``, and
    its ``ids`` as little-endian 32-bit integers. ``tokenizer`` is the path of a ``tokenizers`` JSON
    file, which only needs to exist on the driver.

    A null or empty text yields one chunk containing only ``end_id``. Every row is encoded,
    including rows with null or duplicate keys. Other columns are ignored.
    """
    encoder = load_encoder(tokenizer or default_tokenizer_path())

    def split_into_chunks(
        keys: pa.Array, ids: np.ndarray, bounds: np.ndarray
    ) -> pa.RecordBatch:
        ids = np.insert(ids, bounds[1:], end_id)
        doc_sizes = np.diff(bounds) + 1
        chunk_bounds = sizes_to_offsets(-(-doc_sizes // max_length))
        doc_indices = offsets_to_group_ids(chunk_bounds)
        starts = (np.arange(len(doc_indices)) - chunk_bounds[doc_indices]) * max_length
        lengths = np.minimum(doc_sizes[doc_indices] - starts, max_length)
        chunks = Texts(
            ids.view(np.uint8), sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
        )
        return pa.record_batch(
            {
                "key": keys.take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_sizes[doc_indices],
                "ids": chunks.to_arrow().cast(pa.binary()),
            }
        )

    def tokenize(batches: Batches) -> Batches:
        for batch in batches:
            row_offset = 0
            for texts in Texts.of(batch["text"]).chunks(BATCH_BYTES):
                yield split_into_chunks(
                    batch["key"].slice(row_offset, len(texts)),
                    *encoder.encode(texts.decoded())
                )
                row_offset += len(texts)

    use_small_arrow_batches(docs_df.sparkSession)
    input_df = docs_df.select(
        named(key).alias("key"), to_utf8_bytes(text).alias("text")
    )
    schema = StructType([input_df.schema["key"], *StructType.fromDDL(CHUNK_FIELDS)])
    return input_df.mapInArrow(tokenize, schema).withColumnRenamed("key", key)
