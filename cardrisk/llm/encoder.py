"""Tokenizer ids of many texts, with each distinct word encoded once per Python worker."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import chain, compress, count, repeat
from string import ascii_letters, ascii_lowercase

import numpy as np
from tokenizers import Tokenizer

CACHED_WORDS = 800_000
NEW = -2

# Letters that stay single characters in every normal form of a text without combining marks.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſΑ-ΡΣ-ώЀ-џ"
SPACES = r"\t-\r"
MARKS = r"!-&(-/:-@\[-`{-~"  # no apostrophe: what it belongs to depends on what follows
# Runs of letters, of digits, of marks or of spaces; from the first doubtful character on, the word's rest.
# The first part of a word has the space before it.
PARTS = re.compile(
    rf" ?(?:(?:[{LETTERS}]++|[0-9]++|[{MARKS}]++(?!')|(?>[{SPACES}]+(?!\S))|[{SPACES}](?=\S))(?![^{LETTERS}0-9{MARKS}{SPACES}' ])|[^ ]+)"
)
WORD = re.compile(f"[{LETTERS}]+ ?")
# Marks between a letter or digit and a space or the text's end.
CLOSING_MARKS = re.compile(rf"[{MARKS}](?<=[{LETTERS}0-9].)[{MARKS}]*+(?![^{SPACES} ])")
ALPHABET = "".join(re.findall(f"[{LETTERS}]", "".join(map(chr, range(0x460)))))


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The tokenizer file's content; the folder defaults to the variable ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordEncoder(dict):
    """Encodes texts word by word, for tokenizers that never join what stands before a space with what follows.

    Maps each word to its place in ``ids``.  A word stands for itself with the
    space before it; with a space behind it, for the first word of a text or a
    later part of a word.  If the tokenizer keeps letters, digits and marks
    apart, a new word is put together from such parts.  If it ignores spaces too,
    closing marks are words of their own, and lines end words like spaces.
    """

    def __init__(self, content: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(content)
        self.model = self.tokenizer.model
        self.spaces_matter = self._encode("a  a") != self._encode("a a")
        self.case_matters = self._encode("A") != self._encode("a")
        added = [re.escape(token.content.lower()) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)")
        self.parts_stay_apart = all(end - begin == 1 for _, (begin, end) in self._pieces("a1.b\n.1a"))
        self.only_parts_count = self.parts_stay_apart and self._encode("a .\na") == self._encode("a.a")
        self.spelling = self._spelling()
        self.clear()

    def clear(self) -> None:
        """Forget all words."""
        super().clear()
        self.ids, self.begins, self.met_again = array("I"), array("q", [0]), np.empty(0, bool)

    def _forget(self) -> None:
        """Keep only the words that texts of later slices held again."""
        kept, lengths = self.met_again, np.diff(np.array(self.begins, np.int64))
        places = np.fromiter(self.values(), np.int64, len(self))
        stay = (places >= 0) & kept[places]
        words = list(compress(self, stay.tolist()))
        super().clear()
        self.update(zip(words, (np.cumsum(kept) - 1)[places[stay]].tolist()))
        self.ids = array("I", np.array(self.ids, np.uint32)[np.repeat(kept, lengths)].tobytes())
        self.begins = array("q", np.concatenate(([0], np.cumsum(lengths[kept]))).tobytes())
        self.met_again = np.zeros(len(self.begins) - 1, bool)

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _pieces(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        """What the model is given for ``text``, and where it stood in the normalised text."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return splitter.pre_tokenize_str(text) if splitter else [(text, (0, len(text)))]

    def _spelling(self) -> dict[int, str] | None:
        """How the model spells letters, and a space before them; None if that is not the same in every word."""
        spelling = {ord(letter): "".join(piece for piece, _ in self._pieces(letter)) for letter in ALPHABET}
        spelling[ord(" ")] = self._pieces(" a")[0][0].removesuffix(spelling[ord("a")])
        same = all([piece for piece, _ in self._pieces(text)] == [text.translate(spelling)] for text in (ALPHABET, " " + ALPHABET))
        return spelling if same else None

    def __missing__(self, word: str) -> int:
        first = word[-1:] == " "
        if self.spaces_matter and not first and (not word or word[0].isspace()):
            self[word] = -1  # part of a run of spaces, which only the whole text can tell
            return -1
        lower = word.lower()
        # An added token is told by its case even where that of words doesn't matter.
        if not self.case_matters and word != lower and word.isascii() and not self.added.search(lower):
            place = self[word] = self[lower]
            return place
        self.ids.extend(self._encode(word[:-1] if first else " " + word))
        self.begins.append(len(self.ids))
        place = self[word] = len(self.begins) - 2
        return place

    def _learn(self, words: list[str]) -> None:
        """Encode new words of letters, and put others together from their parts; leave the rest to ``__missing__``."""
        if not self.parts_stay_apart:
            return
        if self.added.search(" ".join(words).lower()):
            words = [word for word in words if not self.added.search(word.lower())]
        if not self.case_matters:
            lower = dict.fromkeys(word.lower() if word.isascii() else word for word in words)
            words = [word for word in lower if word not in self]
        others = []
        if self.spelling:
            ids, begins, spelling, tokenize = self.ids, self.begins, self.spelling, self.model.tokenize
            space, is_word = spelling[ord(" ")], WORD.fullmatch
            plain = all(spelling[ord(letter)] == letter for letter in (ascii_letters if self.case_matters else ascii_lowercase))
            for word in words:
                if plain and word.isascii() and word.isalpha():
                    spelled = space + word
                elif is_word(word):
                    spelled = word[:-1].translate(spelling) if word[-1] == " " else space + word.translate(spelling)
                else:
                    others.append(word)
                    continue
                ids.extend([token.id for token in tokenize(spelled)])
                self[word] = len(begins) - 1
                begins.append(len(ids))
        else:
            others = words
        others = [word for word in others if word.strip(" ") and (word[-1] == " " or not self.spaces_matter or not word[0].isspace())]
        parts = PARTS.findall(" " + " ".join([word.removesuffix(" ") for word in others])) if others else []
        if len(parts) > len(others):
            self._join(others, parts)

    def _join(self, words: list[str], parts: list[str]) -> None:
        """Put words together from the ids of their parts."""
        starts = np.flatnonzero([part[0] == " " for part in parts])
        counts = np.diff(starts, append=len(parts))
        behind = " " if self.spaces_matter else ""
        keys = [part[1:] if part[0] == " " else part + behind for part in parts]
        for start, word in zip(starts.tolist(), words):
            if word[-1] == " ":
                keys[start] += " "
        ids, lengths = self._ids_at(self._places(keys))
        several = counts > 1  # the others are known by now
        ends = len(self.ids) + np.cumsum(np.add.reduceat(lengths, starts)[several])
        self.update(zip(compress(words, several.tolist()), count(len(self.begins) - 1)))
        self.ids.frombytes(ids[np.repeat(np.repeat(several, counts), lengths)].tobytes())
        self.begins.frombytes(ends.tobytes())

    def _places(self, words: list[str]) -> np.ndarray:
        """The place of each word, after those that are new have been encoded."""
        places = np.fromiter(map(self.get, words, repeat(NEW)), np.int64, len(words))
        new = np.flatnonzero(places == NEW)
        if len(new):
            found = [words[i] for i in new.tolist()]
            self._learn(list(dict.fromkeys(found)))
            places[new] = np.fromiter(map(self.__getitem__, found), np.int64, len(found))
        return places

    def _ids_at(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of the words at ``places`` one after the other, number of ids of each); none for a negative place."""
        begins, ids = np.asarray(self.begins), np.asarray(self.ids)
        lengths = np.where(places < 0, 0, begins[places + 1] - begins[places])
        after = np.cumsum(lengths)
        return ids[np.repeat(begins[places] - after + lengths, lengths) + np.arange(after[-1] if len(after) else 0)], lengths

    def _words(self, text: str) -> list[str]:
        if self.only_parts_count and not self.added.search(text.lower()):
            text = CLOSING_MARKS.sub(r" \g<0>", text).replace("\n", " ")
        return text.split(" ")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after the other, number of ids of each text)."""
        if len(self) > CACHED_WORDS:
            self._forget()
        known = len(self.begins) - 1
        words = list(map(self._words, texts))
        for parts in words:
            parts[0] += " "
        places = self._places(list(chain.from_iterable(words)))
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        self.met_again = np.pad(self.met_again, (0, len(self.begins) - 1 - len(self.met_again)))
        self.met_again[places[(places >= 0) & (places < known)]] = True
        flat, lengths = self._ids_at(places)
        counts = np.diff(np.cumsum(lengths)[ends - 1], prepend=0) if len(ends) else np.empty(0, np.int64)
        whole = np.unique(np.searchsorted(ends, np.flatnonzero(places < 0), "right"))
        if len(whole):
            parts = np.split(flat, np.cumsum(counts)[:-1])
            for i in whole:
                parts[i] = np.array(self._encode(texts[i]), np.uint32)
            flat, counts = np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))
        return flat, counts


@lru_cache(maxsize=2)
def word_encoder(content: str) -> WordEncoder:
    """The encoder of this Python process, kept between tasks."""
    return WordEncoder(content)
