"""Token ids of texts from a public tokenizer file of the ``tokenizers`` library.

Files are named by path, or by name below the folder that the environment
variable TOKENIZER_DIR gives on every machine.
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core

WORD_VOCABULARY = "word_bpe_49k.json"


@lru_cache(maxsize=2)
def tokenizer(path: str):
    """The tokenizer of a file, loaded once per Python process."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ.get("TOKENIZER_DIR", ""), path))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder(dict):
    """Encodes texts word by word, and remembers the words that come again.

    For tokenizers that lower-case, drop white space and never join letters
    with other characters, as that of :data:`WORD_VOCABULARY`: the ids of a text
    are then those of its words in order, and those of a word the ids of its
    letters followed by those of a last punctuation mark.  Ids are kept as
    little-endian unsigned 32-bit numbers.

    Most distinct words of a large corpus occur once.  A word is remembered
    when it is met for the second time, so that those take no memory.
    """

    #: Words to remember, and the longest one that is worth it.
    ROOM, LONGEST = 500_000, 40
    #: Places (a power of two) that tell by a word's hash whether it was met before.
    PLACES = 1 << 22

    def __init__(self, path: str) -> None:
        from tokenizers.pre_tokenizers import ByteLevel

        self.encode, self.split = tokenizer(path).encode, tokenizer(path).model.tokenize
        letters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {ord(c): letters(c)[0][0] for c in map(chr, range(128, 256)) if c.isalpha()}
        self.older: dict[str, bytes] = {}
        self.met = bytearray(self.PLACES)

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._encoded(word)
            place = hash(word) & (self.PLACES - 1)
            if not self.met[place]:
                self.met[place] = 1
                return ids
        if len(word) <= self.LONGEST:
            if len(self) >= self.ROOM // 2:  # words not met again since the last time are forgotten
                self.older.clear()
                self.older.update(self)
                self.clear()
                self.met = bytearray(self.PLACES)
            self[word] = ids
        return ids

    def _encoded(self, word: str) -> bytes:
        if word and max(word) < "\u0100":  # in this range letters have one form and one lower case
            if word.isalpha():
                if (lower := word.lower()) != word:
                    return self[lower]
                return _packed([t.id for t in self.split(word if word.isascii() else word.translate(self.letters))])
            if word[-1] in ".,;:!?" and word[:-1].isalpha():
                return self[word[:-1]] + self[word[-1]]
        return _packed(self.encode(word, add_special_tokens=False).ids)

    def ids(self, text: str | None) -> bytes:
        """The token ids of a text; a missing one has none."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))

    def batch_ids(self, texts: pa.Array) -> pa.Array:
        """The token ids of each text, as :meth:`ids` gives them, looking up every distinct word of the batch once.

        Punctuation is first set apart from the letter before it, which changes
        no token and leaves fewer distinct words.
        """
        apart = pc.replace_substring_regex(pc.fill_null(texts, ""), "([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?])", r"\1 \2")
        words = pc.split_pattern(pc.replace_substring(apart, "\n", " "), " ")
        del apart  # a batch is held in several forms: none longer than needed
        offsets, words = words.offsets, words.values.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self.__getitem__, distinct)), pa.large_binary()).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, ids), pa.scalar(b"", pa.large_binary()))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)
