"""Batch encoding of texts to token ids."""

from __future__ import annotations

import functools
import itertools
import json
import os
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tabrisk.llm.batches import to_binary_array, flatten_strings, lengths_to_offsets

_WORDS_PER_CALL = 512


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary under the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Pass a tokenizer file, or set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@functools.lru_cache(maxsize=1)
def load_encoder(definition: str) -> TokenEncoder:
    """Build an encoder from the contents of a tokenizer file, cached per Python worker."""
    return TokenEncoder(definition)


class TokenEncoder:
    """Batch encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding.

    A plain byte-level BPE never merges across a space that starts a word, or between a letter and a following period
    or comma. For such tokenizers, texts are split at those boundaries and each distinct segment in a batch is encoded
    once, which is several times faster. Other tokenizers encode each text whole.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core, so the library's own threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._can_cut = _is_plain_byte_level(config)
        self._token_bytes = np.zeros(self._tokenizer.get_vocab_size(), np.int32)
        for token, token_id in self._tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(token)
        # Split points, indexed by byte pair. A word cannot start with whitespace, the UTF-8 lead byte of a
        # whitespace character, or a special token.
        self._is_cut = np.zeros((256, 256), bool)
        self._is_cut[ord(" "), 0x21:] = True
        self._is_cut[ord(" "), [0xC2, 0xE1, 0xE2, 0xE3]] = False
        self._is_cut[np.ix_(list(string.ascii_letters.encode()), list(b".,"))] = True
        for added_token in config["added_tokens"]:
            self._token_bytes[added_token["id"]] = len(added_token["content"].encode())
            self._is_cut[ord(" "), added_token["content"].encode()[0]] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        return next(self.encode_slices([texts]))

    def encode_slices(
        self, slices: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the token ids and offsets for each slice of a batch.

        Segments are deduplicated across slices, but only one slice's ids are materialised at a time.
        """
        if not self._can_cut:
            for texts in slices:
                ids_per_text = [self._ids(text) for text in texts.to_pylist()]
                yield np.concatenate(ids_per_text), lengths_to_offsets(
                    [len(ids) for ids in ids_per_text]
                )
            return
        segments, offsets_per_slice = zip(*map(self._cut, slices))
        dict_chunks = pa.chunked_array(segments).dictionary_encode().chunks
        ids_per_segment = self._encode_parts(
            dict_chunks[-1].dictionary if dict_chunks else segments[0]
        )
        dict_indices = pa.chunked_array(
            [chunk.indices for chunk in dict_chunks], pa.int32()
        )
        for start, text_offsets in zip(
            lengths_to_offsets(list(map(len, segments))), offsets_per_slice
        ):
            ids = ids_per_segment.take(
                dict_indices.slice(start, text_offsets[-1]).combine_chunks()
            )
            yield ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(
                np.int64
            )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into segments; return the flattened segments and each text's offset into them."""
        data, offsets = flatten_strings(texts)
        byte_pairs = np.ndarray((max(len(data) - 1, 0),), ">u2", data, strides=(1,))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(byte_pairs)] = self._is_cut.ravel()[byte_pairs]
        before_punctuation = np.flatnonzero(
            is_boundary & np.append(data != ord(" "), False)
        )
        is_boundary[before_punctuation] = False
        is_boundary[before_punctuation + 1] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )

    def _encode_parts(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of each segment.

        A word is encoded in the same call as the preceding segment, since the tokenizer splits there anyway.
        """
        data, offsets = flatten_strings(segments)
        starts = offsets[:-1]
        joins_previous = (data[starts] == ord(" ")) & self._is_cut[
            ord(" "), data.take(starts + 1, mode="clip")
        ]
        joins_previous[np.diff(offsets) == 1] = joins_previous[::_WORDS_PER_CALL] = (
            False
        )
        call_ranges = itertools.pairwise([*starts[~joins_previous].tolist(), len(data)])
        ids_per_call = [
            self._ids(str(data[start:end], "utf-8")) for start, end in call_ranges
        ]
        ids = np.concatenate([np.zeros(0, np.uint32), *ids_per_call])
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" .,")
            for token in added_tokens
        )
    )
