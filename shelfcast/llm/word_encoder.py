"""Token ids of whole texts, with each distinct word encoded once per worker.

The word tokenizer drops white space and never joins characters across it, so
the ids of a text are the ids of its words in turn.
"""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from shelfcast.llm.common import worker_table

#: The id 1 ends every document.
END = (1).to_bytes(4, "little")
#: Words that one worker remembers; beyond this it forgets all but the first half, where the frequent ones are.
MOST_WORDS = 300_000
TRAILING = b".,!?;"
#: Scripts before this character (Latin, Greek, Cyrillic) have words of plain letters.
AFTER_CYRILLIC = "\u0530"


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder(dict):
    """Maps a word (UTF-8) to its ids as little-endian 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        self.letters = byte_letters()

    def _plain_ids(self, word: str) -> bytes:
        """Ids of a normalised word that has only letters."""
        return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(word)])

    def _ends_in_letter(self, word: bytes) -> bool:
        """Whether a word still ends in a letter or number once it is normalised; some letters turn into two characters."""
        text = word.decode("utf-8", "replace")
        return (text if word.isascii() else self.normalizer.normalize_str(text))[-1:].isalnum()

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(TRAILING)
        if core and core != word and self._ends_in_letter(core):  # marks after a letter are words of their own
            ids = self[core.lower() if core.isalpha() else core] + self[word[len(core):]]
        elif word.isalpha():  # plain letters need neither normalising nor splitting
            ids = self._plain_ids(word.lower().decode())
        else:
            text = word.decode("utf-8", "replace")
            plain = "" if word.isascii() else self.normalizer.normalize_str(text)
            if plain.isalpha() and max(plain) < AFTER_CYRILLIC:
                ids = self._plain_ids(plain.encode().decode("latin-1").translate(self.letters))
            else:
                ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a whole text with the end id; a null text counts as empty."""
        if len(self) > MOST_WORDS:
            for word in list(self)[MOST_WORDS // 2 :]:
                del self[word]
        return b"".join(map(self.__getitem__, (text or b"").split())) + END


def word_encoder(path: str) -> WordEncoder:
    return worker_table(WordEncoder, path)
