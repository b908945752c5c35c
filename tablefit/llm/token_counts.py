"""Token counts from a byte-pair tokenizer compiled to two finite-state machines.

The *splitter* reads characters and marks where words begin. It runs over all
chunks of a block of text at once and from every state, which gives each chunk a
map from the state before it to the state after it. These maps compose, so a
prefix scan finds the state in which every chunk really starts.

The *word machine* is a transducer over the bytes of a word. Each transition
carries the number of tokens it adds, so the numbers on a word's path add up to
its tokens. It is compiled from the vocabulary. A path that a text needs and the
vocabulary lacks is added when it is first met.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.llm.kernels import span_hashes, sums_by_row

# Classes of characters that the splitter tells apart. Some letters matter after an apostrophe: 's 't 'm 'd 're 've 'll.
LETTER, ENDING, BEFORE_E, E, L, NUMBER, OTHER, APOSTROPHE, SPACE, BREAK, END = range(11)
# States after a character: between words, in a run of letters, numbers or other characters, after a space or another
# white space, after an apostrophe that opens a word, and after 'r or 'v or 'l, whose next letter decides.
BETWEEN, LETTERS, NUMBERS, OTHERS, SPACED, BROKEN, QUOTE, WANTS_E, WANTS_L = range(9)
# What a transition marks as the beginning of a word: this character, the one before it, or both.
HERE, BEFORE = 1, 2

CHUNK = 512
BLOCK_CHARS = 1 << 20
# Longer words are counted without the machine, and the machine starts anew when it has grown by so many paths.
LONGEST_WORD, MOST_GROWTH = 64, 2_000_000

_WHITE = "\t\n\v\f\r \x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))


def splitter_table() -> tuple[np.ndarray, np.ndarray]:
    """The next state and the marks for every class and state."""
    runs = {NUMBER: NUMBERS, OTHER: OTHERS, APOSTROPHE: QUOTE, SPACE: SPACED, BREAK: BROKEN, END: BETWEEN}
    after, marks = np.zeros((11, 9), np.uint8), np.zeros((11, 9), np.uint8)
    for kind in range(11):
        opened = runs.get(kind, LETTERS)
        after[kind], marks[kind] = opened, HERE
        if opened in (LETTERS, NUMBERS):
            marks[kind, opened] = 0
        if opened in (LETTERS, NUMBERS, OTHERS, QUOTE):  # a space belongs to the word after it, other white space doesn't
            marks[kind, SPACED] = BEFORE
            marks[kind, BROKEN] = BEFORE | HERE
        if opened in (SPACED, BROKEN):
            marks[kind, [SPACED, BROKEN]] = 0
        if opened in (OTHERS, QUOTE):
            marks[kind, OTHERS] = 0
            after[kind, [OTHERS, SPACED, QUOTE]] = OTHERS
            marks[kind, QUOTE] = 0
        # An undecided 'r, 'v or 'l turns out to be an apostrophe and the start of a run of letters.
        marks[kind, [WANTS_E, WANTS_L]] = BEFORE | (0 if opened == LETTERS else HERE)
    for kind, state, then in ((ENDING, QUOTE, BETWEEN), (BEFORE_E, QUOTE, WANTS_E), (L, QUOTE, WANTS_L), (E, WANTS_E, BETWEEN), (L, WANTS_L, BETWEEN)):
        after[kind, state], marks[kind, state] = then, 0
    return after, marks


def character_classes() -> np.ndarray:
    """The class of every code point, as the ``tokenizers`` library sees it.

    Characters that Python's Unicode tables don't know yet are looked up by splitting ``a``, the character, ``1`` and a line break.
    """
    from tokenizers.pre_tokenizers import ByteLevel

    classes = np.full(0x110000, OTHER, np.uint8)
    kinds = np.array([unicodedata.category(chr(c)) for c in range(0x110000)])
    unknown = np.flatnonzero(kinds[:0x40000] == "Cn")
    kinds = kinds.astype("U1")
    splits = ByteLevel(add_prefix_space=False).pre_tokenize_str("".join(f"a{chr(c)}1\n" for c in unknown.tolist()))
    begins = np.zeros(4 * len(unknown), bool)
    begins[[start for _, (start, _) in splits]] = True
    kinds[unknown[~begins[1::4]]], kinds[unknown[begins[1::4] & ~begins[2::4]]] = "L", "N"
    classes[kinds == "L"], classes[kinds == "N"] = LETTER, NUMBER
    for letters, kind in (("stmd", ENDING), ("rv", BEFORE_E), ("e", E), ("l", L), ("'", APOSTROPHE), (_WHITE, BREAK), (" ", SPACE)):
        classes[[ord(c) for c in letters]] = kind
    return classes


def word_starts(classes: np.ndarray) -> np.ndarray:
    """Where words begin in a run of character classes that ends with END."""
    after, marks = splitter_table()
    n = -(-len(classes) // CHUNK)
    padded = np.full(n * CHUNK, END, np.uint8)
    padded[: len(classes)] = classes
    columns = padded.reshape(n, CHUNK).T.copy()
    maps = np.tile(np.arange(9, dtype=np.uint8), (n, 1))
    for column in columns:
        maps = after[column[:, None], maps]
    # Compose each map with those of 1, 2, 4, ... chunks before it.
    step = 1
    while step < n:
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step].copy(), axis=1)
        step *= 2
    state = np.concatenate([[BETWEEN], maps[:-1, BETWEEN]]).astype(np.uint8)
    found = np.zeros((CHUNK, n), np.uint8)
    for k, column in enumerate(columns):
        found[k] = marks[column, state]
        state = after[column, state]
    found = found.T.ravel()[: len(classes)]
    begins = (found & HERE) > 0
    begins[:-1] |= (found[1:] & BEFORE) > 0
    return np.flatnonzero(begins)


class WordMachine:
    """A transducer from the bytes of a word to its number of tokens.

    A transition's key is 256 times the state it leaves, plus the byte. ``count``
    tells the tokens of any word; it is asked once for every new state.
    """

    def __init__(self, count: Callable[[bytes], int], paths: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None):
        self.count = count
        self.keys, self.targets, self.adds = paths or (np.zeros(0, np.int64),) * 3

    def learn(self, words: list[bytes], places: list[int], states: list[int], totals: list[int]) -> None:
        """Add the paths of ``words`` from the places, states and totals at which they left the machine."""
        fresh: dict[int, tuple[int, int]] = {}
        free = len(self.keys) + 1
        for word, place, state, total in zip(words, places, states, totals):
            for end in range(place + 1, len(word) + 1):
                key = state * 256 + word[end - 1]
                step = fresh.get(key)
                if step is None:
                    step = fresh[key] = (free, self.count(word[:end]) - total)
                    free += 1
                state = step[0]
                total += step[1]
        keys, steps = np.array(list(fresh), np.int64), np.array(list(fresh.values()), np.int64).reshape(-1, 2)
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys = np.insert(self.keys, at, keys[order])
        self.targets = np.insert(self.targets, at, steps[order, 0])
        self.adds = np.insert(self.adds, at, steps[order, 1])

    def run(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The tokens of every word in ``data``; all words are read at once, and missing paths are added."""
        totals, state = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        left, lost = np.argsort(-lengths, kind="stable"), []
        for k in range(int(lengths.max(initial=0))):
            left = left[: np.searchsorted(-lengths[left], -k)]
            keys = state[left] * 256 + data[starts[left] + k]
            at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
            known = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
            lost += [(word, k) for word in left[~known].tolist()]
            left, at = left[known], at[known]
            totals[left] += self.adds[at]
            state[left] = self.targets[at]
        if lost:
            words, places = map(list, zip(*lost))
            spelled = [data[a : a + n].tobytes() for a, n in zip(starts[words].tolist(), lengths[words].tolist())]
            self.learn(spelled, places, state[words].tolist(), totals[words].tolist())
            totals[words] = self.run(data, starts[words], lengths[words])
        return totals


def _merger(ranks: dict[bytes, int]) -> Callable[[bytes], list[int]]:
    """The tokens of a single word, by merging its byte pairs."""
    import tiktoken

    return tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece


@dataclass
class CompiledTokenizer:
    """What a task needs to count tokens: the vocabulary's ranks, its compiled word machine, and the added tokens."""

    ranks: dict[bytes, int]
    paths: tuple[np.ndarray, np.ndarray, np.ndarray]
    classes: np.ndarray
    added: list[str]

    def counter(self) -> Callable[[list[str]], np.ndarray]:
        """A function that counts the tokens of every text of a list; what it learns serves later calls."""
        merge = _merger(self.ranks)
        machine = WordMachine(lambda word: len(merge(word)), self.paths)
        added = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")

        def count_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            nonlocal machine
            _, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            starts, lengths = starts[first], (ends - starts)[first]
            found, short = np.zeros(len(first), np.int64), lengths <= LONGEST_WORD
            for word in np.flatnonzero(~short):
                found[word] = len(merge(data[starts[word] : starts[word] + lengths[word]].tobytes()))
            found[short] = machine.run(data, starts[short], lengths[short])
            if len(machine.keys) > len(self.paths[0]) + MOST_GROWTH:
                machine = WordMachine(machine.count, self.paths)
            return found[which]

        def count(texts: list[str]) -> np.ndarray:
            totals = np.zeros(len(texts), np.int64)
            pieces, rows = [], []
            for row, text in enumerate(texts):
                between = added.split(text)
                totals[row] = len(between) - 1
                for piece in between:
                    for part in safe_parts(piece):
                        pieces.append(part)
                        rows.append(row)
            at = 0
            while at < len(pieces):
                to, held = at, 0
                while to < len(pieces) and (to == at or held + len(pieces[to]) <= BLOCK_CHARS):
                    held += len(pieces[to]) + 1
                    to += 1
                block = "\0".join(pieces[at:to]) + "\0"
                points = np.frombuffer(block.encode("utf-32-le"), np.uint32)
                ends = np.cumsum([len(p) + 1 for p in pieces[at:to]]) - 1
                classes = self.classes[points]
                classes[ends] = END
                places = np.concatenate([[0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))])
                begins = word_starts(classes)
                data = np.frombuffer(block.encode(), np.uint8)
                inner = classes[begins] != END
                counts = np.zeros(len(begins), np.int64)
                stops = np.append(begins[1:], len(points))
                counts[inner] = count_words(data, places[begins[inner]], places[stops[inner]])
                np.add.at(totals, rows[at:to], sums_by_row(counts, np.searchsorted(begins, np.concatenate([[0], ends + 1]))))
                at = to
            return totals

        return count


def safe_parts(text: str, limit: int = BLOCK_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``limit`` characters, cut before white space that follows a word, where words never join."""
    at = 0
    while len(text) - at > limit:
        cut = re.compile(r"(?<=\S)\s").search(text, at + limit)
        if cut is None:
            break
        yield text[at : cut.start()]
        at = cut.start()
    if at < len(text):
        yield text[at:]


def read_tokenizer(file: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The byte sequences and the added tokens, with their ids, of a byte-level tokenizer in a JSON ``file``."""
    with open(file, encoding="utf-8") as opened:
        tokenizer = json.load(opened)
    model, split = tokenizer["model"], tokenizer["pre_tokenizer"]
    if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or tokenizer["normalizer"]:
        raise ValueError("only byte-level tokenizers without a normalizer or a space in front can be used")
    # Bytes stand for themselves where they are visible characters; the others follow from 256 on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    to_byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    added = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    return {bytes(map(to_byte.__getitem__, token)): rank for token, rank in model["vocab"].items() if token not in added}, added


def compile_tokenizer(file: str) -> CompiledTokenizer:
    """Compile a byte-level tokenizer of the ``tokenizers`` library from its JSON ``file``."""
    ranks, added = read_tokenizer(file)
    merge = _merger(ranks)
    machine = WordMachine(lambda word: len(merge(word)))
    words = [w for w in ranks if len(w) <= LONGEST_WORD]
    machine.learn(words, *([0] * len(words) for _ in range(3)))
    return CompiledTokenizer(ranks, (machine.keys, machine.targets, machine.adds), character_classes(), list(added))


def token_counts(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Count the tokens of every text of ``documents`` (doc_id, text) as the ``tokenizers`` library would give them.

    ``tokenizer_file`` is by default ``byte_bpe_50k.json`` in the folder named
    by TOKENIZER_DIR; only the driver reads it. The text of an added token,
    such as an end mark, is that one token. Returns a row per row of
    ``documents``: doc_id, n_bytes (in UTF-8) and n_tokens; both are 0 for an
    empty or null text. More columns are ignored.
    """
    compiled = compile_tokenizer(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    compiled = documents.sparkSession.sparkContext.broadcast(compiled)  # as large as the vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = compiled.value.counter()
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            sizes = pa.array([len(t.encode()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(counted(texts))], ["doc_id", "n_bytes", "n_tokens"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
