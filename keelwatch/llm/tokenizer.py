"""A caching wrapper around a byte-level BPE tokenizer from ``tokenizers`` that encodes each distinct word only once.

Byte-level BPE pre-tokenizes text with a fixed regex and never merges across the resulting boundaries. This module
splits texts into pieces at guaranteed boundaries, encodes only the uncached pieces with the library, and reassembles
the token ids. The output is identical to encoding whole texts, in a fraction of the time.
"""

import json
import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"
CACHE_BYTES = 96 * 2**20

_PIECES_PER_CALL = 128
_OTHER, _SPACE, _MARK, _ALPHANUMERIC, _NON_ASCII = range(5)
_BYTE_CLASSES = np.full(256, _NON_ASCII, np.uint8)
_BYTE_CLASSES[:128] = [
    (
        _SPACE
        if char in " \n"
        else (
            _ALPHANUMERIC if char.isalnum() else _MARK if char.isprintable() else _OTHER
        )
    )
    for char in map(chr, range(128))
]


class ByteLevelTokenizer:
    """A tokenizer built from a JSON ``definition``, with a size-bounded cache of encoded pieces.

    With ``specials_as_text``, special token strings are encoded as plain text; otherwise they map to their special ids.
    """

    def __init__(self, definition: str, specials_as_text: bool = False):
        settings = json.loads(definition)
        _check_splittable(settings)
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._library.encode_special_tokens = specials_as_text
        added_tokens = {
            token["id"]: token["content"].encode() for token in settings["added_tokens"]
        }
        byte_lengths = {
            token_id: len(token)
            for token, token_id in settings["model"]["vocab"].items()
        }
        byte_lengths |= {
            token_id: len(content) for token_id, content in added_tokens.items()
        }
        self.size = max(byte_lengths) + 1
        self._widths = np.zeros(self.size, np.int64)
        self._widths[list(byte_lengths)] = list(byte_lengths.values())
        # Never split before a character that occurs in an added token, so that added tokens stay intact.
        self._kinds_after = _BYTE_CLASSES.copy()
        self._kinds_after[list(b"".join(added_tokens.values()))] = _OTHER
        self._pieces: list[pa.Array] = []
        self._ids: list[pa.Array] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null UTF-8 texts. Return the concatenated ids and their offsets: each start, then the last end."""
        data, offsets = _bytes_and_offsets(texts)
        is_boundary = self._safe_cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = _binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int64)

    def decode(self, ids: Iterable[int]) -> str:
        """Decode token ids to text, including special tokens."""
        return self._library.decode(list(ids), skip_special_tokens=False)

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split offsets: non-whitespace to whitespace, or alphanumeric to punctuation."""
        prev_class = _translate_bytes(data[:-1], _BYTE_CLASSES)
        next_class = _translate_bytes(data[1:], self._kinds_after)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (next_class == _SPACE) & (prev_class >= _MARK) | (
            next_class == _MARK
        ) & (prev_class == _ALPHANUMERIC)
        # Don't split after possible non-ASCII whitespace: two bytes starting with C2, or three starting with E1 to E3.
        is_boundary[2:] &= data[:-1] != 0xC2
        is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        return is_boundary

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids for an array of distinct pieces, using the cache where possible."""
        matches = pc.index_in(
            pa.chunked_array(self._pieces, pa.binary()), value_set=pieces
        )
        hit_indices = matches.drop_null().to_numpy()
        cached_ids = pa.chunked_array(self._ids, pa.list_(pa.int32())).filter(
            matches.is_valid()
        )
        miss_indices = np.delete(np.arange(len(pieces)), hit_indices)
        new_pieces = pieces.take(miss_indices)
        new_ids = self._encode_pieces(new_pieces)
        self._remember(new_pieces, new_ids)
        order = np.empty(len(pieces), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(len(pieces))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)

    def _remember(self, pieces: pa.Array, ids: pa.Array) -> None:
        if sum(chunk.nbytes for chunk in self._pieces + self._ids) > CACHE_BYTES:
            self._pieces, self._ids = [], []
        if len(pieces):
            self._pieces.append(pieces)
            self._ids.append(ids)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces in batches concatenated at safe boundaries, then split the ids using token byte lengths."""
        data, offsets = _bytes_and_offsets(pieces)
        is_batch_boundary = ~self._safe_cuts(data)[offsets]
        is_batch_boundary[::_PIECES_PER_CALL] = True
        batch_texts = (
            _binary_array(data, offsets[is_batch_boundary])
            .cast(pa.string())
            .to_pylist()
        )
        encodings = (
            self._library.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in batch_texts
        )
        ids = np.array(
            [token_id for encoding in encodings for token_id in encoding.ids], np.int32
        )
        token_offsets = np.searchsorted(np.cumsum(self._widths[ids]), offsets, "right")
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)


def broadcast_tokenizer(
    spark: SparkSession, path: str | None = None, *, specials_as_text: bool = False
) -> Callable[[], ByteLevelTokenizer]:
    """Broadcast a tokenizer file and return a function that gets the current Python worker's tokenizer.

    The file is read on the driver and defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_FILE}"
        )
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    ).read_text(encoding="utf-8")
    _check_splittable(json.loads(definition))
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_worker_tokenizer() -> ByteLevelTokenizer:
        # Workers reuse broadcast values across tasks, so storing the tokenizer here preserves it and its cache.
        state = broadcast_state.value
        if "tokenizer" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["tokenizer"] = ByteLevelTokenizer(
                state["definition"], specials_as_text
            )
        return state["tokenizer"]

    return get_worker_tokenizer


def _check_splittable(settings: dict) -> None:
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    is_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    has_contextual_tokens = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in settings["added_tokens"]
    )
    if (
        not is_byte_level_regex
        or pre_tokenizer["add_prefix_space"]
        or settings.get("normalizer")
        or has_contextual_tokens
    ):
        raise ValueError(
            "The tokenizer must be byte-level, and neither normalise texts nor add or strip spaces"
        )


def _translate_bytes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table.tobytes()), np.uint8)


def _bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
