"""Encode batches of text as token ids using a ``tokenizers`` definition file."""

from __future__ import annotations

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelrank.llm.words import text_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_WORDS_PER_TEXT = 200
_TEXTS_PER_CALL = 64
# UTF-8 lead bytes that never start a whitespace character.
_VISIBLE_LEAD_BYTES = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer definition on the driver. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a tokenizer file or set TOKENIZER_DIR")
        path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return Path(path).read_text(encoding="utf-8")


class Encoder:
    """Batch encoder that produces the same ids as tokenising each full text without adding special tokens.

    Byte-level tokenizers never merge tokens across the space before a word. For these, texts are split at
    that boundary and each distinct word is tokenised once per batch, which is several times faster.
    """

    def __init__(self, definition: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self._by_word = (
            pre_tokenizer.items()
            >= {
                "type": "ByteLevel",
                "use_regex": True,
                "add_prefix_space": False,
            }.items()
            and not config["normalizer"]
            and not any(
                config["model"].get(name)
                for name in ("continuing_subword_prefix", "end_of_word_suffix")
            )
            and not any(
                token["lstrip"] or token["rstrip"] or " " in token["content"]
                for token in added_tokens
            )
        )
        self._starts_word = np.isin(np.arange(256), _VISIBLE_LEAD_BYTES)
        self._starts_word[[token["content"].encode()[0] for token in added_tokens]] = (
            False
        )
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token["id"]: len(token["content"].encode()) for token in added_tokens
        }
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per text. Null texts have no tokens."""
        if not self._by_word:
            encoded = self._encode_each(texts.fill_null("").to_pylist())
            return encoded.flatten().to_numpy(), np.diff(encoded.offsets)

        data, offsets = text_bytes(texts)
        raw = np.frombuffer(data, np.uint8)
        is_word_start = np.zeros(len(raw) + 1, bool)
        is_word_start[: len(raw[1:])] = (raw[:-1] == ord(" ")) & self._starts_word[
            raw[1:]
        ]
        is_word_start[offsets[offsets > 0] - 1] = False
        is_boundary = is_word_start.copy()
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        codes = segments.indices.to_numpy()

        # A text's first segment may have no leading space to delimit it, so it is tokenised separately.
        is_word = np.ones(len(segments.dictionary), bool)
        is_word[codes[~is_word_start[boundaries[:-1]]]] = False
        leading_ids = self._encode_each(
            segments.dictionary.filter(~is_word).to_pylist()
        )
        token_lookup = pa.concat_arrays(
            [leading_ids, self._encode_words(segments.dictionary.filter(is_word))]
        )
        lookup_idx = (
            np.where(
                is_word, len(leading_ids) + np.cumsum(is_word), np.cumsum(~is_word)
            )
            - 1
        )
        encoded = token_lookup.take(lookup_idx[codes])
        return encoded.flatten().to_numpy(), np.diff(
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )

    def _encode_each(self, texts: list[str]) -> pa.LargeListArray:
        ids, counts = [np.empty(0, np.uint32)], [0]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            counts += map(len, id_lists)
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
        return pa.LargeListArray.from_arrays(np.cumsum(counts), np.concatenate(ids))

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Tokenise words in concatenated chunks, then split the ids per word using token byte lengths."""
        if not len(words):
            return self._encode_each([])
        data, offsets = text_bytes(words)
        chunk_offsets = np.append(offsets[:-1:_WORDS_PER_TEXT], offsets[-1])
        chunks = pa.Array.from_buffers(
            pa.large_string(),
            len(chunk_offsets) - 1,
            [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)],
        )
        ids = pc.list_flatten(self._encode_each(chunks.to_pylist()))
        token_ends = np.cumsum(self._token_bytes[ids.to_numpy()])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, offsets, side="right"), ids
        )
