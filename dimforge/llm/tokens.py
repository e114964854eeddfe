"""Encoding of texts through a table of their distinct words.

A tokenizer spends its time on words it has met before.  Here a batch of texts
is cut into words, each distinct word goes to the tokenizer once, and the ids
come back by the words' positions.  The cuts are places where the tokenizer
cuts in any case, so the ids equal those of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# Bytes of text of the pieces whose ids a Python worker keeps between batches, each
# counted with what its entry takes.  A full table keeps those that came back, which
# costs time and changes no id.
KNOWN_BYTES = 80 << 20
BYTES_OF_ENTRY = 160
# Words that a byte-level tokenizer gets as one text.
WORDS_IN_RUN = 1 << 14
# White space other than the space, for regular expressions.
OTHER_SPACES = r"\t-\r\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def pieces_of(word: str, ends_word: Callable[[str], bool]) -> list[str]:
    """Parts of a word between which every tokenizer of this kind cuts.

    These are the places around a line break between visible characters, and
    before the full stops and commas that end a line's last letters or digits.
    ``ends_word`` tells whether the tokenizer cuts after such a last character.
    """
    lines = word.split("\n") if "\n" in word else [word]
    if len(lines) > 1 and not all(
            x and not x[-1].isspace() and (i == 0 or not x[0].isspace()) for i, x in enumerate(lines)):
        return [word]
    pieces = []
    for i, line in enumerate(lines):
        if i:
            pieces.append("\n")
        letters = line.rstrip(".,")
        if letters and len(letters) < len(line) and ends_word(letters[-1]):
            pieces += letters, line[len(letters):]
        else:
            pieces.append(line)
    return pieces


class WordIds:
    """Ids of words by tokenizer; each piece of a word is encoded once while the table keeps it."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, int] = {}
        self.size = 0
        self.word_ends: dict[str, bool] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)  # before the first piece, then after each

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of whole texts, one after the other, and how many each has."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum())), lengths

    def cut(self, word: str) -> list[str]:
        """The parts of a word that the table keeps."""
        return pieces_of(word, self.ends_word)

    def ends_word(self, letter: str) -> bool:
        """Whether the tokenizer cuts between this character and a full stop.

        It normalises first, and what is a letter before may end in a mark then,
        which joins the full stop.
        """
        if letter not in self.word_ends:
            text, normalizer = letter + ".", self.tokenizer.normalizer
            parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)
            self.word_ends[letter] = len(parts) > 1 and parts[-1][0] == "."
        return self.word_ends[letter]

    def encode_new(self, pieces: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The pieces in the order of their ids, the ids, and how many each has."""
        return pieces, *self.encode(pieces)

    def _codes(self, pieces: list[str]) -> np.ndarray:
        """Where the table has each piece, once all are in it."""
        if self.size > KNOWN_BYTES:
            self._forget_others(pieces)
        codes = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(codes < 0)
        if len(missing):
            unknown = [pieces[i] for i in missing.tolist()]
            new, ids, lengths = self.encode_new(list(dict.fromkeys(unknown)))
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.size += sum(map(len, new)) + BYTES_OF_ENTRY * len(new)
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
            self.ids = np.concatenate([self.ids, ids])
            codes[missing] = np.fromiter(map(self.known.__getitem__, unknown), np.int64, len(unknown))
        return codes

    def _forget_others(self, pieces: list[str]) -> None:
        """Keeps only those of the table's pieces that came back."""
        back = list(dict.fromkeys(p for p in pieces if p in self.known))
        at = np.array([self.known[p] for p in back], np.int64)
        self.ids, self.ends = ids_by_position(at, np.arange(len(at) + 1), self.ids, self.ends)
        self.known = {p: i for i, p in enumerate(back)}
        self.size = sum(map(len, back)) + BYTES_OF_ENTRY * len(back)

    def table(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words, one after the other, and where they end, from 0 on."""
        pieces = [self.cut(w) if w not in self.known else [w] for w in words]
        codes = self._codes(list(chain.from_iterable(pieces)))
        upto = np.concatenate([[0], np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))])
        return ids_by_position(codes, upto, self.ids, self.ends)


class ByteLevelIds(WordIds):
    """Ids of words of a byte-level tokenizer, whose ids each stand for a fixed string of bytes.

    New words go to the tokenizer in long runs, which takes half as long as one
    by one.  The bytes that the ids stand for tell where each word ends.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        # The vocabulary writes each byte as one character.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def table(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words, one after the other, and where they end, from 0 on.

        A full stop or comma after a last letter or digit is looked up apart, so that
        a word is encoded once however its clauses end.
        """
        letters = pc.utf8_slice_codeunits(words, -2, -1).dictionary_encode()
        ends = np.array([x != "" and not x.isspace() and self.ends_word(x) for x in letters.dictionary.to_pylist()], bool)
        stop, comma = (pc.ends_with(words, mark).to_numpy(zero_copy_only=False) for mark in ".,")
        marked = ends[letters.indices.to_numpy()] & (stop | comma)
        bare = as_list(pc.if_else(pa.array(marked), pc.utf8_slice_codeunits(words, 0, -1), words))
        known = self._codes([*bare, ".", ","])
        upto = np.concatenate([[0], np.cumsum(1 + marked)])
        codes = np.empty(upto[-1], np.int64)
        codes[upto[:-1]] = known[:-2]
        codes[upto[1:][marked] - 1] = np.where(stop[marked], known[-2], known[-1])
        return ids_by_position(codes, upto, self.ids, self.ends)

    def encode_new(self, pieces: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        # Only words that begin with a space, or with a line break before a visible character, stay apart in a run.
        spaced, others = [], []
        for p in pieces:
            (spaced if p[:1] == " " or p[:1] == "\n" and p[1:2].strip() else others).append(p)
        ids, _ = self.encode(["".join(spaced[i:i + WORDS_IN_RUN]) for i in range(0, len(spaced), WORDS_IN_RUN)])
        ends = np.cumsum(pc.binary_length(pa.array(spaced, pa.string())).to_numpy(), dtype=np.int64)
        upto = np.concatenate([[0], np.cumsum(self.n_bytes[ids])])
        places = np.concatenate([[0], np.searchsorted(upto, ends)])
        if not np.array_equal(upto[places[1:]], ends) or places[-1] != len(ids):
            raise ValueError("the tokenizer joins words or changes their bytes")
        other_ids, lengths = self.encode(others)
        return spaced + others, np.concatenate([ids, other_ids]), np.concatenate([np.diff(places), lengths])


@lru_cache(maxsize=2)
def word_ids(tokenizer_json: str) -> WordIds:
    return WordIds(tokenizer_json)


@lru_cache(maxsize=2)
def byte_level_ids(tokenizer_json: str) -> ByteLevelIds:
    return ByteLevelIds(tokenizer_json)


def ids_by_position(
    codes: np.ndarray, ends_of_text: np.ndarray, ids: np.ndarray, ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Joins the ids of distinct words back to the places where the words stand.

    ``codes`` has the word at each place; ``ends_of_text`` the places up to each
    text's end and ``ends`` the ids up to each word's, both from 0 on.  Returns
    all ids in order, and how many there are up to each text's end, from 0 on.
    """
    n = (ends[1:] - ends[:-1])[codes]
    upto = np.concatenate([[0], np.cumsum(n)])
    shift = np.repeat(ends[codes] - upto[:-1], n)
    shift += np.arange(len(shift))
    return ids[shift], upto[ends_of_text]


def as_list(strings: pa.Array) -> list[str]:
    """The strings as Python objects, made together and not one by one."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def encode_byte_level(table: ByteLevelIds, texts: pa.Array) -> Iterator[np.ndarray]:
    """Ids of each text under a byte-level tokenizer, in order.

    Such a tokenizer starts a new piece at every space or line break that a visible
    character follows, so a text is cut before those.  Texts in which spaces stand
    together, or that hold a special token's string, are encoded whole.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    whole = pc.match_substring(texts, "  ")
    for token in table.special:
        whole = pc.or_(whole, pc.match_substring(texts, token))
    # A space at the very end, or before other white space, joins what follows it.
    whole = pc.or_(whole, pc.match_substring_regex(texts, f" ([{OTHER_SPACES}]|$)"))
    # A line break is marked by a space before it, which no text has there by now.
    lines = pc.replace_substring_regex(pc.if_else(whole, "", texts), f"\n([^ {OTHER_SPACES}])", " \n\\1")
    parts = pc.split_pattern(lines, " ")
    offsets = parts.offsets.to_numpy().astype(np.int64)
    words = parts.flatten().dictionary_encode()
    codes = words.indices.to_numpy().astype(np.int64)
    distinct = words.dictionary
    first = offsets[:-1][np.diff(offsets) > 0] - offsets[0]
    # The first part of a text has no space before it, all others but lines have one.
    starts, start_codes = np.unique(codes[first], return_inverse=True)
    codes[first] = len(distinct) + start_codes
    spaced = pc.binary_join_element_wise(pa.scalar("", distinct.type), distinct, pa.scalar(" ", distinct.type))
    spaced = pc.if_else(pc.starts_with(distinct, "\n"), distinct, spaced)
    ids, ends = table.table(pa.concat_arrays([spaced, distinct.take(pa.array(starts))]))
    flat, upto = ids_by_position(codes, offsets - offsets[0], ids, ends)
    alone = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
    if len(alone):
        own, lengths = table.encode(texts.take(pa.array(alone)).to_pylist())
        encoded = dict(zip(alone.tolist(), np.split(own, np.cumsum(lengths)[:-1])))
    for i in range(len(texts)):
        yield encoded[i] if len(alone) and i in encoded else flat[upto[i]:upto[i + 1]]


def slices(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about so many bytes of one column, at least a row each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(part)]):
        if b > a:
            yield batch.slice(a, b - a)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content, which travels to the tasks with their function."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
