"""Token ids of whole texts, computed once per distinct word and piece.

Byte-level BPE cuts a text into pieces by a published pattern and merges bytes
only within a piece.  Texts repeat most of their words, so those of many texts
are numbered together, and only distinct ones are cut into pieces.  Pieces that
were merged before are looked up.  Tokenizers of other kinds get whole texts.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

ID = np.dtype("<u4")

#: Ends each of many words in one string: the byte 0xFF, which no text has in UTF-8, once decoded.
END = "\udcff"
#: Stands for ``END`` among ids.
MARK = np.uint32(0xFFFFFFFF)
#: The pattern that byte-level BPE tokenizers of this family cut texts by, with every ``END`` a piece.
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^\p{{White_Space}}\p{{L}}\p{{N}}{END}]+|{END}"
    rf"|\p{{White_Space}}+(?![^\p{{White_Space}}{END}])|\p{{White_Space}}+"
)

#: First bytes of white space in UTF-8, and of some other characters.
SPACES = np.isin(np.arange(256), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3])
#: Bytes of text that are encoded together; more would save little and take more memory.
PORTION = 1 << 22

_ENCODERS: dict[str, TokenEncoder] = {}


def read_tokenizer(path: str) -> str:
    """The tokenizer file as text, to be sent to the tasks."""
    return Path(path).read_text(encoding="utf-8")


def largest_id(definition: str) -> int:
    """The largest id of a tokenizer's vocabulary."""
    return max(Tokenizer.from_str(definition).get_vocab().values())


def _letters() -> list[str]:
    """The printable letter that stands for each byte: its own, or the next free one from U+0100."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(free)) for b in range(256)]


def _content(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each begins and the last ends."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _array(kind: pa.DataType, data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The opposite of ``_content``."""
    return pa.Array.from_buffers(kind, len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])


def portions(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``PORTION`` bytes of text in ``column``, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        number = np.cumsum(sizes, dtype=np.int64) // PORTION
        cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(sizes)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)


class TokenEncoder:
    """Encodes texts to 32-bit ids.

    A piece never reaches back over a space that another character follows, so
    texts are cut into words there.  The last ``max_kept`` merged pieces are
    kept, and up to as many before them.  Pieces longer than ``max_length``
    characters are not kept.
    """

    def __init__(self, definition: str, max_kept: int = 400_000, max_length: int = 48):
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._max_kept, self._max_length = max_kept, max_length
        self._pieces: dict[str, bytes] = {END: MARK.tobytes()}
        self._older: dict[str, bytes] = {}
        self._letter = dict(enumerate(_letters()))
        spec = json.loads(definition)
        cutter = spec.get("pre_tokenizer") or {}
        self._special = [t["content"] for t in spec.get("added_tokens", ())]
        self._by_piece = (
            spec.get("normalizer") is None
            and cutter.get("type") == "ByteLevel"
            and not cutter.get("add_prefix_space")
            and cutter.get("use_regex", True)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where those of each text end; null counts as empty."""
        texts.validate(full=True)  # a byte that UTF-8 does not allow could pass for the end of a word
        words, ends = self._words(pc.fill_null(texts.cast(pa.large_string()), ""))
        numbered = words.dictionary_encode()
        _, offsets, data = self._ids(numbered.dictionary).take(numbered.indices).buffers()
        return np.frombuffer(data or b"", ID), np.frombuffer(offsets, np.int64)[ends] // ID.itemsize

    def _whole(self, texts: pa.Array) -> np.ndarray:
        """Which texts the tokenizer has to see whole."""
        found = np.full(len(texts), not self._by_piece)
        for special in self._special:
            found |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        return found

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts, and how many there are up to the end of each text."""
        data, bounds = _content(texts)
        starts = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        starts[spaces[~SPACES[data[spaces + 1]]]] = True
        starts[bounds[1:] - 1] = False  # what follows the last character is another text
        for k in np.flatnonzero(self._whole(texts)):
            starts[bounds[k] : bounds[k + 1]] = False
        starts[bounds] = True
        at = np.flatnonzero(starts)
        return _array(pa.large_string(), data, at), np.searchsorted(at, bounds[1:])

    def _ids(self, words: pa.Array) -> pa.Array:
        """The ids of each word."""
        whole = self._whole(words)
        data, bounds = _content(pc.if_else(whole, "", words))
        pieces = PIECES.findall(np.insert(data, bounds[1:], 0xFF).tobytes().decode(errors="surrogateescape"))
        known = self._pieces
        ids = np.frombuffer(b"".join([known.get(p) or self._merge(p) for p in pieces]), ID)
        ends = np.flatnonzero(ids == MARK)
        merged = _array(pa.large_binary(), ids[ids != MARK], np.r_[0, ends - np.arange(len(ends))] * ID.itemsize)
        encoded = [self._tokenizer.encode(w, add_special_tokens=False).ids for w in words.filter(whole).to_pylist()]
        return pc.replace_with_mask(merged, whole, pa.array([array("I", i).tobytes() for i in encoded], pa.large_binary()))

    def _merge(self, piece: str) -> bytes:
        if not (ids := self._older.get(piece)):
            plain = piece.isascii() and piece.isprintable()
            letters = piece.replace(" ", self._letter[32]) if plain else piece.encode().decode("latin-1").translate(self._letter)
            ids = array("I", [t.id for t in self._model.tokenize(letters)]).tobytes()
        if len(piece) <= self._max_length:
            if len(self._pieces) > self._max_kept:
                self._older = dict(self._pieces)
                self._pieces.clear()
                self._pieces[END] = MARK.tobytes()
            self._pieces[piece] = ids
        return ids


def encoder(definition: str) -> TokenEncoder:
    """One encoder per Python worker and tokenizer, so its cache serves many tasks."""
    key = sha256(definition.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = TokenEncoder(definition)
    return _ENCODERS[key]
