"""Token ids of texts by a public tokenizer file, remembered word by word.

Neither kind of tokenizer used here, byte-level or word-end pairs, builds a token
across white space that follows other characters. A text is therefore cut before its
spaces and line feeds. Arrow lists the distinct pieces of several texts at once, and a
Python worker tokenizes only those that it does not remember.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_WORD = re.compile(f"[{_LETTERS}]+")
#: Stands before a piece that follows its predecessor without a space.
_JOINED = "\0"
#: Marks between a word and a space, which no tokenizer here joins to the word.
_MARKS = f"([{_LETTERS}])([,.;:!?)]+)( |$)"
#: Texts with white space in a row or beyond space and line feed, or with the character above.
_UNUSUAL = (
    "[ \n][ \n]|["
    + "".join(map(chr, [0, 9, 11, 12, 13, *range(0x1C, 0x20), 0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200C)]))
    + "".join(map(chr, [0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF]))
    + "]"
)
#: Characters of the texts whose pieces are listed at once.
_CHUNK = 1 << 22
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [b for b in range(256) if b not in _SHOWN]
#: The character that stands for each byte in these vocabularies: itself if it shows, else one from 256 on.
_BYTE_CHARS = {b: chr(b) for b in _SHOWN} | {b: chr(256 + i) for i, b in enumerate(_HIDDEN)}


def tokenizer_path(name: str) -> str:
    """The file's path in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextIds:
    """Ids of texts, four little-endian bytes each.

    Remembers the ids of about ``limit`` pieces. When there are more, it keeps those that
    the texts at hand hold.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.limit = limit
        self.pieces = pa.array([], pa.large_string())
        self.ids = np.empty(0, "<u4")
        self.lengths = np.empty(0, np.int64)
        self.folds = self.whole("A") == self.whole("a")
        self.space = _BYTE_CHARS[32] if self.whole(" a") != self.whole("a") else ""
        #: Whether words can go to the vocabulary's merges directly; other files are tokenized piece by piece.
        self.direct = all(
            self._word(word, self.space) == self.whole(" " + word) for word in ("Straße", "élan", "Tokenizers", "a")
        )

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str, space: str) -> bytes:
        word = word.lower() if self.folds else word
        if not word.isascii():
            word = "".join(map(_BYTE_CHARS.__getitem__, word.encode()))
        return array("I", [token.id for token in self.model.tokenize(space + word)]).tobytes()

    def _piece(self, piece: str) -> bytes:
        """Ids of a piece: one that starts with a line feed stands for itself, others follow a space unless joined."""
        space, piece = ("", piece[1:]) if piece[:1] == _JOINED else (" ", piece)
        if self.direct and _WORD.fullmatch(piece):
            return self._word(piece, space and self.space)
        return self.whole(piece if piece[:1] == "\n" else space + piece)

    def _places(self, wanted: pa.Array) -> np.ndarray:
        """Where the ids of distinct pieces are remembered, after tokenizing the new ones."""
        found = pc.index_in(wanted, value_set=self.pieces)
        new = wanted.filter(found.is_null())
        if len(self.pieces) and len(self.pieces) + len(new) > self.limit:
            used = np.zeros(len(self.pieces), bool)
            used[found.drop_null().to_numpy()] = True
            self.pieces = self.pieces.filter(pa.array(used))
            self.ids = self.ids[np.repeat(used, self.lengths)]
            self.lengths = self.lengths[used]
            found = pc.index_in(wanted, value_set=self.pieces)
        places = found.fill_null(-1).to_numpy().astype(np.int64)
        places[places < 0] = np.arange(len(self.pieces), len(self.pieces) + len(new))
        ids = [self._piece(piece) for piece in new.to_numpy(zero_copy_only=False)]
        self.pieces = pa.concat_arrays([self.pieces, new])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), "<u4")])
        self.lengths = np.concatenate([self.lengths, np.fromiter(map(len, ids), np.int64, len(ids)) // 4])
        return places

    def encode(self, text: str) -> bytes:
        return next(self.encode_all([text]))

    def encode_all(self, values: list[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        sizes = np.cumsum([len(text) for text in values], dtype=np.int64) // _CHUNK
        for own in np.split(np.arange(len(values)), np.flatnonzero(np.diff(sizes)) + 1):
            part = [values[i] for i in own]
            unusual = pc.match_substring_regex(pa.array(part, pa.large_string()), _UNUSUAL).to_pylist()
            plain = self._split([text for text, odd in zip(part, unusual, strict=True) if not odd])
            for text, odd in zip(part, unusual, strict=True):
                yield self.whole(text) if odd else next(plain)

    def _split(self, values: list[str]) -> Iterator[bytes]:
        """Ids of texts whose white space is single spaces and line feeds, looked up once for each distinct piece."""
        if not values:
            return
        spaced = pa.array([_JOINED + text.replace("\n", " \n") for text in values], pa.large_string())
        spaced = pc.replace_substring_regex(spaced, _MARKS, rf"\1 {_JOINED}\2\3")
        lists = pc.split_pattern(spaced, " ")
        named = lists.values.dictionary_encode()
        places = self._places(named.dictionary)[named.indices.to_numpy()]
        counts = self.lengths[places]
        ends = np.append(0, np.cumsum(counts))
        starts = (np.cumsum(self.lengths) - self.lengths)[places]
        data = self.ids[np.repeat(starts - ends[:-1], counts) + np.arange(ends[-1])].tobytes()
        cuts = (4 * ends[lists.offsets.to_numpy()]).tolist()
        for start, end in zip(cuts, cuts[1:]):
            yield data[start:end]


@lru_cache(maxsize=2)
def text_ids(path: str) -> TextIds:
    """The tokenizer of this Python worker, with the pieces its earlier tasks have seen."""
    return TextIds(path)
