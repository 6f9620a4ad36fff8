"""Token ids of whole texts, by byte-level BPE with a cache of words.

Byte-level BPE never merges over the start of a word that follows a single
space or line break, so a text's ids are those of its words, one after another.
Each process keeps the ids of the words it has seen, which is several times
faster than encoding the texts, and gives the same ids. Spark reuses its Python
processes for other work, so the words are let go once no text has come for a while.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import threading
import time
from collections.abc import Callable

from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"
#: Most words that a process remembers (about 200 bytes each).
MOST_WORDS = 1_000_000
#: Seconds without texts after which it forgets them.
IDLE = 3.0
#: Only in texts without such runs and ends does every white-space character stand alone between words.
_RUN = re.compile(r"\s\s|\s\Z")
_LONE = re.compile(r"(?<=\S) (?=\S)")
#: Latin letters and then ASCII punctuation: the tokenizer's pattern cuts such a word between the two.
_SIMPLE = re.compile(r"(\n?)([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([!-/:-@\[-`{-~]*)")

#: Byte-level BPE shows each byte that isn't a visible Latin-1 character as the next character from U+0100 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or b >= 161 and b != 173)]
_SHOWN = {b: chr(256 + i) for i, b in enumerate(_HIDDEN)}


class _Words(dict):
    """Ids by word; a word that isn't here comes from the words before, or is encoded."""

    def __init__(self, encode: Callable[[str], bytes], before: dict[str, bytes]):
        super().__init__()
        self.encode, self.before = encode, before

    def __missing__(self, word: str) -> bytes:
        ids = self.before.get(word)
        if ids is None:
            ids = self.encode(word)
        self[word] = ids
        return ids


class Encoder:
    """Encodes texts with one tokenizer file; strings of special tokens in a text are ordinary text."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.line_break = self.plain("\n")
        self.words = _Words(self._learn, {})
        self.marks = {"": b""}
        self.used, self.watch = 0.0, None

    def _forget_when_idle(self, after: float = IDLE) -> None:
        self.watch = threading.Timer(after, self._check_idle)
        self.watch.daemon = True
        self.watch.start()

    def _check_idle(self) -> None:
        left = self.used + IDLE - time.monotonic()
        if left > 0:
            self._forget_when_idle(left)
        else:
            self.watch, self.words = None, _Words(self._learn, {})

    def plain(self, text: str) -> bytes:
        """Ids straight from the tokenizer."""
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _learn(self, word: str) -> bytes:
        """The ids of a word after a space, or of one that begins with a line break."""
        simple = _SIMPLE.fullmatch(word)
        if not simple:
            return self.plain(word if word[:1] == "\n" else " " + word)
        line, letters, marks = simple.groups()
        if marks:
            if marks not in self.marks:
                self.marks[marks] = self.plain(marks)
            return self.words[line + letters] + self.marks[marks]
        shown = letters if letters.isascii() else letters.encode().decode("latin-1").translate(_SHOWN)
        ids = _packed([t.id for t in self.model.tokenize(shown if line else "\u0120" + shown)])
        return self.line_break + ids if line else ids

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; a null text has none."""
        self.used = time.monotonic()
        if self.watch is None:
            self._forget_when_idle()
        out = []
        for text in texts:
            if not text:
                out.append(b"")
                continue
            if len(self.words) > MOST_WORDS // 2:  # words in use move on to the new half, others go with the old one
                self.words.before = {}
                self.words = _Words(self._learn, self.words)
            parts = _LONE.split(text) if _RUN.search(text) else text.replace("\n", " \n").split(" ")
            parts[0] = self.plain(parts[0])
            parts[1:] = map(self.words.__getitem__, parts[1:])
            out.append(b"".join(parts))
        return out


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=2)
def encoder(path: str | None = None) -> Encoder:
    """This process's encoder for a tokenizer file, by default the byte-level one in TOKENIZER_DIR."""
    return Encoder(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
