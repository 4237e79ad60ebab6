"""Token ids of whole texts, encoded word by word with a cache.

Byte-level BPE never merges across a single space between two visible
characters, so a text's ids are the ids of its space-separated words in turn.
Words repeat, so most are looked up instead of encoded.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Words whose ids one Python worker remembers; later new words are encoded each time.
CACHE_WORDS = 1_000_000
WORDS_PER_CALL = 4_000


def default_tokenizer() -> str:
    """Path of the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _joinable(word: str) -> bool:
    return bool(word) and not word[0].isspace() and not word[-1].isspace()


class WordEncoder:
    """Encodes texts exactly as the tokenizer does, as little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.starts_word = np.zeros(self.vocabulary, bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.starts_word[number] = token.startswith("Ġ")  # how the vocabulary spells a space
        self.known: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word as it stands after a space."""
        lines = [words[i:i + WORDS_PER_CALL] for i in range(0, len(words), WORDS_PER_CALL)]
        out: dict[str, bytes] = {}
        for line in lines:
            ids = np.frombuffer(self._whole([" " + " ".join(line)])[0], "<u4")
            cuts = (np.flatnonzero(self.starts_word[ids]) * 4).tolist() + [4 * len(ids)]
            raw = ids.tobytes()
            out.update(zip(line, [raw[a:b] for a, b in zip(cuts, cuts[1:])], strict=True))
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        known = self.known
        split = [t.split(" ") for t in texts]
        new = {w for words in split for w in words[1:] if w not in known}
        odd = {w for w in new if not _joinable(w)}
        fresh = self._words(list(new - odd)) if len(new) > len(odd) else {}
        known.update(fresh)
        whole = [i for i, words in enumerate(split)
                 if len(words) == 1 or not _joinable(words[0]) or (odd and not odd.isdisjoint(words[1:]))]
        heads = [words[0] for words in split]
        for i in whole:
            heads[i] = texts[i]
            split[i] = [""]
        out = self._whole(heads)
        for i, words in enumerate(split):
            if len(words) > 1:
                out[i] += b"".join([known[w] for w in words[1:]])
        if len(known) > CACHE_WORDS:
            for w in fresh:
                del known[w]
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per file and Python worker, kept from task to task."""
    return WordEncoder(path)
