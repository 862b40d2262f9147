"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Config of a lowercasing BPE tokenizer that drops whitespace. With these settings, encoding a text
# is equivalent to encoding each word separately and concatenating the ids.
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
_WORD_MODEL = {
    "type": "BPE",
    "dropout": None,
    "continuing_subword_prefix": None,
    "end_of_word_suffix": "</w>",
    "ignore_merges": False,
}
# Latin-1 letters, then ASCII punctuation that can start neither a contraction nor a special token.
_PLAIN_WORD_PATTERN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[!-&(-/:;?]*)$"
_MAX_PLAIN_WORD_BYTES = 48


class Encoder:
    """Encodes texts as token ids, packed as little-endian integers of ``id_bytes`` bytes each.

    The tokenizer file is loaded on construction and serialized with the encoder. A relative
    ``file`` is resolved against ``folder``, which defaults to ``$TOKENIZER_DIR``.
    """

    def __init__(self, file: str, folder: str | None = None) -> None:
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_bytes = 2 if self._tokenizer.get_vocab_size() <= 2**16 else 4
        self._id_type = f"<u{self.id_bytes}"
        config = json.loads(path.read_bytes())
        self._merges = (
            _BpeMerges(config["model"]) if _supports_per_word_encoding(config) else None
        )

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Return each text's packed token ids, appending ``end_id`` but no other special tokens."""
        texts = texts.cast(pa.string())
        ids = self._word_by_word(texts) if self._merges else self._in_full(texts)
        return pc.binary_join_element_wise(
            ids, np.array(end_id, self._id_type).tobytes(), b""
        )

    def _in_full(self, texts: pa.Array) -> pa.Array:
        decoded = (
            text.as_py().decode(errors="replace") for text in texts.cast(pa.binary())
        )
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in decoded
        )
        return pa.array(
            (np.array(e.ids, self._id_type).tobytes() for e in encodings), pa.binary()
        )

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        """Encode each distinct word once, using vectorized BPE for the letters of plain words."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        parts = pc.extract_regex(words.dictionary, _PLAIN_WORD_PATTERN)
        is_short = pc.less_equal(
            pc.binary_length(words.dictionary), _MAX_PLAIN_WORD_BYTES
        )
        is_plain = pc.and_(parts.is_valid(), is_short)
        stems = pc.utf8_lower(
            pc.if_else(is_plain, parts.field("letters"), "")
        ).dictionary_encode()
        remainders = pc.if_else(
            is_plain, parts.field("rest"), words.dictionary
        ).dictionary_encode()

        offsets, ids = self._merges.apply(*_unpack_binary_array(stems.dictionary, "u1"))
        stem_ids = _pack_binary_array(offsets, ids.astype(self._id_type)).take(
            stems.indices
        )
        remainder_ids = self._in_full(remainders.dictionary).take(remainders.indices)
        word_ids = pc.binary_join_element_wise(stem_ids, remainder_ids, b"").take(
            words.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, word_ids), b""
        )


def widen_token_ids(packed: pa.Array) -> pa.Array:
    """Convert packed 16-bit token ids to packed 32-bit token ids."""
    offsets, ids = _unpack_binary_array(packed, "<u2")
    return _pack_binary_array(offsets, ids.astype("<u4"))


class _BpeMerges:
    """Vectorized BPE merges, several times faster than encoding one word at a time."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs]
        )
        self._merged = np.array([vocab[left + right] for left, right in pairs])
        self._inner = np.array([vocab[char] for char in _byte_alphabet()])
        self._final = np.array([vocab[char + word_suffix] for char in _byte_alphabet()])

    def apply(
        self, offsets: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode word bytes delimited by ``offsets`` and return ``(token offsets, token ids)``.

        Words with the same symbol count form the rows of a matrix. Each step merges the best-ranked
        pair in every row, then batches those rows with the words that are one symbol shorter.
        """
        lengths = np.diff(offsets)
        symbols = self._inner[data]
        is_token = np.zeros(len(data), bool)
        last_indices = offsets[1:][lengths > 0] - 1
        symbols[last_indices] = self._final[data[last_indices]]

        starts, rows = offsets[:0], symbols[:0]
        for width in range(lengths.max(initial=0), 0, -1):
            columns = np.arange(width)
            new_starts = offsets[:-1][lengths == width]
            starts = np.concatenate([starts, new_starts])
            rows = np.concatenate(
                [rows, symbols[new_starts[:, None] + columns].ravel()]
            )
            # Pairs missing from the merge list get rank -1, which sorts last when read as unsigned.
            ranks = self._ranks.get_indexer(rows << 32 | np.roll(rows, -1)).reshape(
                -1, width
            )
            ranks[:, -1] = -1
            best = ranks.view(np.uintp).argmin(axis=1) + width * np.arange(len(starts))
            is_done = ranks.ravel()[best] < 0

            positions = starts[is_done, None] + columns
            symbols[positions], is_token[positions] = (
                rows.reshape(-1, width)[is_done],
                True,
            )
            starts = starts[~is_done]
            best = best[~is_done]
            keep_mask = np.repeat(~is_done, width)
            rows[best], keep_mask[best + 1] = self._merged[ranks.ravel()[best]], False
            rows = rows[keep_mask]
        return np.append(0, np.cumsum(is_token))[offsets], symbols[is_token]


def _unpack_binary_array(array: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into element offsets and a flat array of ``dtype`` values."""
    _, offset_buffer, data = (array := array.cast(pa.binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(array) + 1, 4 * array.offset)
    values = np.frombuffer((data or b"")[offsets[0] : offsets[-1]], dtype)
    return (offsets - offsets[0]) // values.itemsize, values


def _pack_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _supports_per_word_encoding(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and config["model"].items() >= _WORD_MODEL.items()
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )


def _byte_alphabet() -> str:
    """Return the byte-level BPE alphabet, remapping non-visible bytes to code points from 256."""
    placeholders = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return "".join(
        c if c.isprintable() and c != " " else next(placeholders) for c in characters
    )
