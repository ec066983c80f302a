"""Token ids of whole texts by a tokenizer file, encoding every chunk once."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Sequence

import numpy as np

#: Runs without a blank, for tokenizers that drop white space.
WORDS = r"[^\t-\r ]+"
#: The same with one space before them, and the blanks between, for those that keep it.
SPACED_WORDS = r" ?[^\t-\r ]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
#: Characters that often follow a word.
TRAILING = ".,;:!?"
#: Chunks that a worker remembers before it starts afresh, and their longest length.
MAX_CHUNKS = 400_000
MAX_CHARACTERS = 40


def _keeps_letters(normalizer: dict) -> bool:
    """Whether a tokenizer's normalisation can only change white space, capitals
    and characters outside ASCII."""
    if normalizer["type"] == "Sequence":
        return all(map(_keeps_letters, normalizer["normalizers"]))
    spaces = normalizer.get("pattern") == {"Regex": r"\s+"} and normalizer.get("content") == " "
    return normalizer["type"] in ("NFC", "Lowercase") or normalizer["type"] == "Replace" and spaces


class ChunkEncoder(dict):
    """Ids of chunks as little-endian 32-bit numbers. A tokenizer that splits
    texts at blanks gives a text the ids of its chunks, one after the other, and
    most chunks of a corpus have been met before."""

    def __init__(self, path: str, pattern: str, special_as_text: bool = False):
        super().__init__()
        # Spark runs a task on every core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        self.pattern, self.find = pattern, re.compile(pattern).findall
        # Then texts are folded before they are split, and fewer chunks differ.
        self.ignores_case = '"type":"Lowercase"' in self.tokenizer.to_str()
        #: The same without its normalisation, if that leaves a to z alone.
        self.plain = self.tokenizer
        if self.tokenizer.normalizer and _keeps_letters(json.loads(self.tokenizer.to_str())["normalizer"]):
            self.plain = Tokenizer(self.tokenizer.model)
            self.plain.pre_tokenizer = self.tokenizer.pre_tokenizer
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        #: Whether an id ends a word, if the tokenizer tells and drops white space.
        self.ends_word = None
        if suffix and pattern == WORDS:
            vocabulary = self.tokenizer.get_vocab()
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.ends_word[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True

    def chunks(self, text: str) -> list[str]:
        # Python also splits at separators of files, groups, records and units.
        if self.pattern == WORDS and text.isascii() and not any(separator in text for separator in "\x1c\x1d\x1e\x1f"):
            return text.split()
        return self.find(text)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        if self.ignores_case:
            texts = [text.lower() if text.isascii() and "<|" not in text else text for text in texts]
        split = [self.chunks(text) for text in texts]
        new = set().union(*split).difference(self) if split else set()
        # Known words with points and commas behind them, which tokenizers part from
        # letters and digits, need no encoding. So words and endings come first.
        parts = [(chunk, word, chunk[len(word) :]) for chunk in new if (word := chunk.rstrip(TRAILING)) != chunk and word[-1:].isalnum()]
        made = {chunk for chunk, _, _ in parts}
        needed = {word for _, word, _ in parts}.union([rest for _, _, rest in parts]).difference(self) | (new - made)
        self._learn(list(needed))
        for chunk, word, rest in parts:
            self[chunk] = self[word] + self[rest]
        out = [b"".join(map(self.__getitem__, chunks)) for chunks in split]
        if len(self) > MAX_CHUNKS:
            self.clear()
        else:
            for chunk in [chunk for some in (needed, made) for chunk in some if len(chunk) > MAX_CHARACTERS]:
                del self[chunk]
        return out

    def _learn(self, new: list[str]) -> None:
        if self.ends_word is not None:
            kinds: tuple[list[str], ...] = [], [], []
            for chunk in new:
                kinds[0 if not chunk.isalpha() else 2 if chunk.isascii() and chunk.islower() else 1].append(chunk)
            new, words, plain = kinds
            new += self._learn_words(words, self.tokenizer) + self._learn_words(plain, self.plain)
        for start in range(0, len(new), 10_000):
            some = new[start : start + 10_000]
            for chunk, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self[chunk] = array("I", found.ids).tobytes()

    def _learn_words(self, words: list[str], tokenizer) -> list[str]:
        """Encodes words of letters as one text, which is parted where words end.
        Returns those that are still to be learnt: all, if the tokenizer parts some word."""
        ids = np.array(tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype=np.uint32)
        ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        if len(ends) != len(words):
            return words
        data = ids.tobytes()
        self.update(zip(words, [data[a:b] for a, b in zip([0, *ends], ends)]))
        return []


#: The encoder in use, kept while a worker lives.
_encoders: dict[tuple, ChunkEncoder] = {}


def chunk_encoder(path: str, pattern: str, special_as_text: bool = False) -> ChunkEncoder:
    key = path, pattern, special_as_text
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = ChunkEncoder(*key)
    return _encoders[key]


def blocks(texts: Sequence[str | None], characters: int = 2_000_000):
    """Ranges of rows that hold about so many characters, or one longer text."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= characters:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
