"""Token ids of whole text columns, by a vocabulary file of the ``tokenizers`` library.

Byte-level vocabularies cut a text before every space that starts a word, so a
word's ids do not depend on its neighbours.  Each distinct word is therefore
encoded once and then looked up, which gives the library's own ids in a
fraction of its time.  Other vocabularies, texts whose runs of white space
hold inner spaces and texts that spell out a special token are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
#: Distinct words that one Python worker remembers before it drops the rarest half.
REMEMBERED_WORDS = 600_000

_SPACE_AFTER_SPACE = ("  ", "\n ", "\t ", "\r ", "\v ", "\f ")
_INNER_SPACE = re.compile(r"\s \s|\s $")
_ODD_SPACE = re.compile(r"[^\S\t-\r ] ")


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder named by ``$TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in
    ascending order for the characters from U+0100.
    """
    letters = {b: chr(b) for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174}
    others = [b for b in range(256) if b not in letters]
    return letters | {b: chr(256 + k) for k, b in enumerate(others)}


class _WordNumbers(dict):
    """Numbers words in order of appearance and lists the new ones."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


class TextEncoder:
    """Encodes lists of texts into one array of ids."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self._tokenizer.to_str())
        split = settings.get("pre_tokenizer") or {}
        self._by_word = (
            settings.get("normalizer") is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and settings["model"]["type"] == "BPE"
        )
        self._special = [token["content"] for token in settings.get("added_tokens") or []]
        self._letters = _byte_letters()
        self._space = self._letters[ord(" ")]
        self._punctuation = {p: self._whole([p])[0] for p in ".,"}
        self._line_end = self._whole(["\n"])[0]
        self._numbers = _WordNumbers()
        self._uses = np.zeros(0, dtype=np.int64)
        self._ids = array("I")
        self._ends = array("q", [0])

    def _forget_rare_words(self) -> None:
        """Keep the most used half of the words that fit."""
        kept = np.sort(np.argsort(-self._uses, kind="stable")[: REMEMBERED_WORDS // 2])
        words, old_ids, old_ends = list(self._numbers), self._ids, self._ends
        self._numbers = _WordNumbers()
        self._numbers.update((words[k], number) for number, k in enumerate(kept))
        self._uses = self._uses[kept] // 2
        found = [old_ids[old_ends[k] : old_ends[k + 1]] for k in kept]
        self._ids = array("I", chain.from_iterable(found))
        self._ends = array("q", accumulate(map(len, found), initial=0))

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _part_ids(self, part: str, lead: str) -> list[int] | None:
        """The ids of letters with at most one full stop or comma after them, None for other parts."""
        end = self._punctuation.get(part[-1:])
        stem = part[:-1] if end else part
        if not stem.isalpha():
            return None
        if stem.isascii():
            stem = lead + stem
        elif max(stem) < "԰":
            stem = lead + stem.encode().decode("latin-1").translate(self._letters)
        else:
            return None
        ids = [token.id for token in self._tokenizer.model.tokenize(stem)]
        return ids + end if end else ids

    def _word_ids(self, word: str) -> list[int] | None:
        if "\n" not in word:
            return self._part_ids(word, self._space)
        first, *lines = word.split("\n")
        ids = self._part_ids(first, self._space)
        for line in lines:
            more = self._part_ids(line, "")
            if ids is None or more is None:
                return None
            ids += self._line_end + more
        return ids

    def _learn(self) -> None:
        new, self._numbers.new = self._numbers.new, []
        found = [self._word_ids(word) for word in new]
        others = [k for k, ids in enumerate(found) if ids is None]
        for k, ids in zip(others, self._whole([" " + new[k] for k in others])):
            found[k] = ids
        self._ids.extend(chain.from_iterable(found))
        self._ends.extend(accumulate(map(len, found), initial=self._ends.pop()))

    def _needs_whole(self, text: str) -> bool:
        if not self._by_word or any(token in text for token in self._special):
            return True
        doubled = any(pair in text for pair in _SPACE_AFTER_SPACE) or text.endswith(" ")
        if not doubled and not text.isascii():
            doubled = _ODD_SPACE.search(text) is not None
        return doubled and _INNER_SPACE.search(text) is not None

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and the number of ids of each text."""
        whole = [self._needs_whole(text) for text in texts]
        words: list[str] = []
        pieces = np.zeros(len(texts), dtype=np.int64)
        heads = []
        for k, text in enumerate(texts):
            if whole[k] or not text:
                heads.append(text)
                continue
            head, *rest = text.split(" ")
            heads.append(head)
            words += rest
            pieces[k] = len(rest)
        numbers = np.fromiter(map(self._numbers.__getitem__, words), dtype=np.int64, count=len(words))
        self._learn()
        uses = np.bincount(numbers, minlength=len(self._numbers))
        uses[: len(self._uses)] += self._uses
        self._uses = uses
        ends = np.frombuffer(self._ends, dtype=np.int64)
        known = np.frombuffer(self._ids, dtype=np.uint32)
        sizes = (ends[1:] - ends[:-1])[numbers] if len(words) else np.zeros(0, np.int64)
        total = int(sizes.sum())
        steps = np.arange(total) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        rest_ids = known[np.repeat(ends[numbers], sizes) + steps] if total else np.zeros(0, np.uint32)
        del ends, known
        if len(self._numbers) > REMEMBERED_WORDS:
            self._forget_rare_words()

        word_ends = np.concatenate([[0], np.cumsum(sizes)])
        rest_ends = word_ends[np.cumsum(pieces)] if len(texts) else np.zeros(0, np.int64)
        parts, counts, done = [], np.zeros(len(texts), dtype=np.int64), 0
        for k, ids in enumerate(self._whole(heads)):
            end = int(rest_ends[k])
            parts += [np.array(ids, dtype=np.uint32), rest_ids[done:end]]
            counts[k] = len(ids) + end - done
            done = end
        return (np.concatenate(parts) if parts else np.zeros(0, np.uint32)), counts


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The process's encoder for a vocabulary file, kept between tasks."""
    return TextEncoder(path)
