"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

A batch of distinct words becomes one flat array of symbols. In each round every word merges its
best-ranked neighbouring pair, all words at once; the array is compacted and the round repeats
until no pair can merge. Only the vocabulary is taken from the model file.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carestrata.llm.tables import read_table
from carestrata.llm.word_arrays import small_slices

MARK = "▁"  # stands for a space in pieces
NEVER = np.iinfo(np.int32).max
MAX_CACHED_WORDS = 300_000
LONG_WORD = 4096  # characters; longer words merge by a queue


@dataclass
class PieceVocabulary:
    """Pieces of a BPE model with byte fallback, and the merges that they allow.

    A symbol is a piece id or, for a character that is no piece, the number of pieces plus its code
    point. ``kinds`` holds ``piece``, ``byte`` or ``other`` (control, unknown, unused) per id.
    """

    pieces: Sequence[str]
    scores: Sequence[float]
    kinds: Sequence[str]

    @classmethod
    def load(cls, path: str) -> PieceVocabulary:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        kinds = ["byte" if model.is_byte(i) else
                 "other" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) else "piece" for i in ids]
        return cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], kinds)

    @cached_property
    def ids(self) -> dict[str, int]:
        return {p: i for i, (p, k) in enumerate(zip(self.pieces, self.kinds)) if k == "piece"}

    @cached_property
    def characters(self) -> np.ndarray:
        """The symbol of each code point."""
        symbols = np.arange(0x110000, dtype=np.int64) + len(self.pieces)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                symbols[ord(piece)] = i
        return symbols

    @cached_property
    def byte_ids(self) -> np.ndarray:
        """The id of the piece that stands for each byte."""
        ids = np.zeros(256, dtype=np.int64)
        for i, kind in enumerate(self.kinds):
            if kind == "byte":
                ids[int(self.pieces[i][1:-1], 16)] = i
        return ids

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys of all mergeable pairs, with the rank and the symbol of each result."""
        order = {s: r for r, s in enumerate(sorted({self.scores[i] for i in self.ids.values()}, reverse=True))}
        keys, ranks, results = [], [], []
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = self._symbol(piece[:cut]), self._symbol(piece[cut:])
                if left is not None and right is not None:
                    keys.append(left << 21 | right)
                    ranks.append(order[self.scores[i]])
                    results.append(i)
        by_key = np.argsort(np.array(keys, dtype=np.int64))
        return (np.array(keys, dtype=np.int64)[by_key], np.array(ranks, dtype=np.int32)[by_key],
                np.array(results, dtype=np.int64)[by_key])

    @cached_property
    def pairs(self) -> dict[int, tuple[int, int]]:
        """Rank and result of every mergeable pair, by its key."""
        keys, ranks, results = (x.tolist() for x in self.merges)
        return dict(zip(keys, zip(ranks, results)))

    def _symbol(self, text: str) -> int | None:
        return self.ids.get(text, len(self.pieces) + ord(text) if len(text) == 1 else None)

    @cached_property
    def overtaken(self) -> np.ndarray:
        """Pieces that can grow into another piece of the same or a better rank.

        After such a merge the longer piece comes next, before places of the same pair further
        right, so these merges go one at a time in each word.
        """
        keys, ranks, results = self.merges
        own = np.full(len(self.pieces), NEVER, dtype=np.int32)
        own[results] = ranks
        found = np.zeros(len(self.pieces), dtype=bool)
        for part in (keys >> 21, keys & ((1 << 21) - 1)):
            known = part < len(self.pieces)
            found[part[known & (ranks <= own[np.where(known, part, 0)])]] = True
        return found

    @cached_property
    def word_pattern(self) -> re.Pattern:
        """Finds the parts of a text that no piece reaches across: words with their leading spaces.

        If all runs of spaces rank alike, they merge from the left, so that a long run falls into
        parts as long as the longest such piece.
        """
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            return re.compile(r"(?s).+")
        runs = {len(p): self.scores[i] for p, i in self.ids.items() if not p.strip(MARK)}
        longest = max(runs, default=1)
        full = f"{MARK}{{{longest}}}(?={MARK})|" if longest > 1 and len(set(runs.values())) == 1 else ""
        if any("\n" in p for p in self.ids):
            return re.compile(f"{full}{MARK}+[^{MARK}]*|[^{MARK}]+")
        return re.compile(f"{full}{MARK}+[^{MARK}\\n]*|[^{MARK}\\n]+|\\n+")

    def __getstate__(self):
        return {k: self.__dict__[k] for k in ("pieces", "scores", "kinds")}


def pair_ranks(vocabulary: PieceVocabulary, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank and result of merging each pair of symbols; the rank is NEVER where none exists."""
    keys, ranks, results = vocabulary.merges
    key = left << 21 | right
    at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
    found = keys[at] == key
    return np.where(found, ranks[at], NEVER), results[at]


def merge_by_queue(symbols: np.ndarray, vocabulary: PieceVocabulary) -> np.ndarray:
    """The fully merged symbols of one long word.

    Rounds over a whole array cost too much where a word needs thousands of them. A queue by rank
    and place looks at the neighbours of each merge only.
    """
    ranks, results = pair_ranks(vocabulary, symbols[:-1], symbols[1:])
    found = np.flatnonzero(ranks != NEVER)
    own = [*symbols.tolist(), -1]
    queue = [(r, i, own[i], own[i + 1], m) for r, i, m in zip(ranks[found].tolist(), found.tolist(), results[found].tolist())]
    heapq.heapify(queue)
    after, before = list(range(1, len(own) + 1)), list(range(-1, len(own) - 1))
    while queue:
        _, i, left, right, merged = heapq.heappop(queue)
        j = after[i]
        if own[i] != left or own[j] != right:
            continue
        own[i], own[j], after[i] = merged, -2, after[j]
        before[after[j]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and (pair := vocabulary.pairs.get(own[a] << 21 | own[b])):
                heapq.heappush(queue, (pair[0], a, own[a], own[b], pair[1]))
    return np.array([s for s in own[:-1] if s != -2], dtype=np.int64)


def encode_words(words: Sequence[str], vocabulary: PieceVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words in one array, and the bounds of each word's ids. No word may be empty."""
    symbols = vocabulary.characters[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    if (long := np.flatnonzero(sizes > LONG_WORD)).size:
        ends, parts, at = np.cumsum(sizes), [], 0
        for i in long:
            start = ends[i] - sizes[i]
            parts += [symbols[at:start], merge_by_queue(symbols[start:ends[i]], vocabulary)]
            at, sizes[i] = ends[i], len(parts[-1])
        symbols = np.concatenate([*parts, symbols[at:]])
    word = np.repeat(np.arange(len(words)), sizes)
    rank = np.full(len(symbols), NEVER, dtype=np.int32)
    merged = np.zeros(len(symbols), dtype=np.int64)
    dirty = np.flatnonzero(word[:-1] == word[1:])
    done_symbols, done_words = [], []
    while len(symbols):
        rank[dirty], merged[dirty] = pair_ranks(vocabulary, symbols[dirty], symbols[dirty + 1])
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
        live = best != NEVER
        if not live.all():
            done_symbols.append(symbols[~live])
            done_words.append(word[~live])
            symbols, word, rank, merged, best = (x[live] for x in (symbols, word, rank, merged, best))
            if not len(symbols):
                break
        at = np.flatnonzero(rank == best)
        # Of overlapping places, as in "aaa", every second one from the left merges.
        opens = np.diff(at, prepend=-2) != 1
        place = np.arange(len(at))
        at = at[(place - np.maximum.accumulate(np.where(opens, place, 0))) % 2 == 0]
        at = at[~vocabulary.overtaken[merged[at]] | (np.diff(word[at], prepend=-1) != 0)]
        symbols[at] = merged[at]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        changed = np.zeros(len(symbols), dtype=bool)
        changed[at] = True
        symbols, word, rank, merged, changed = (x[keep] for x in (symbols, word, rank, merged, changed))
        changed[:-1] |= changed[1:]
        rank[changed] = NEVER
        dirty = np.flatnonzero(changed[:-1] & (word[:-1] == word[1:]))
    if not done_words:
        return np.zeros(0, np.int64), np.zeros(len(words) + 1, np.int64)
    word = np.concatenate(done_words)
    order = np.argsort(word, kind="stable")
    ids, word = _with_bytes(np.concatenate(done_symbols)[order], word[order], vocabulary)
    return ids, np.searchsorted(word, np.arange(len(words) + 1))


def _with_bytes(symbols: np.ndarray, word: np.ndarray, vocabulary: PieceVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Replaces each character that is no piece by the pieces of its UTF-8 bytes."""
    n = len(vocabulary.pieces)
    if not (symbols >= n).any():
        return symbols, word
    code = np.maximum(symbols - n, 0)
    sizes = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
    ids, word = np.repeat(symbols, sizes), np.repeat(word, sizes)
    raw = ids >= n
    text = "".join(map(chr, code[symbols >= n].tolist())).encode("utf-8", "surrogatepass")
    ids[raw] = vocabulary.byte_ids[np.frombuffer(text, dtype=np.uint8)]
    return ids, word


def decode_ids(ids: Sequence[int], vocabulary: PieceVocabulary, first: bool = True) -> str:
    """The text of a run of ids; ``first`` drops the space that encoding puts before a text.

    Runs of byte pieces are read as UTF-8, each invalid byte as U+FFFD. Control ids give nothing.
    """
    out, run = [], bytearray()
    for i in ids:
        kind = vocabulary.kinds[i]
        if kind == "byte":
            run.append(int(vocabulary.pieces[i][1:-1], 16))
            continue
        if run:
            out.append(run.decode("utf-8", "replace"))
            run.clear()
        if kind == "piece":
            out.append(vocabulary.pieces[i])
    text = "".join(out).replace(MARK, " ") + run.decode("utf-8", "replace")
    return text[1:] if first and text.startswith(" ") else text


class TextCoder:
    """Encodes and decodes whole texts, remembering the words it has seen, up to a bound."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.words: dict[str, tuple[str, int, str]] = {}
        self.names = [str(i) for i in range(len(vocabulary.pieces))]

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.words]
        if len(self.words) + len(new) > MAX_CACHED_WORDS:
            self.words.clear()
            new = list(words)
        if not new:
            return
        ids, bounds = encode_words(new, self.vocabulary)
        ids, bounds = ids.tolist(), bounds.tolist()
        for i, word in enumerate(new):
            own = ids[bounds[i]:bounds[i + 1]]
            self.words[word] = (",".join([self.names[x] for x in own]), len(own),
                                decode_ids(own, self.vocabulary, first=False))

    def __call__(self, texts: Sequence[str]) -> Iterator[tuple[str, int, str]]:
        """For each text: its ids joined by commas, their number, and the text decoded from them."""
        find = self.vocabulary.word_pattern.findall
        parts = [find(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        self.learn(set().union(*parts))
        for words in parts:
            known = [self.words[w] for w in words]
            yield (",".join([k[0] for k in known]), sum([k[1] for k in known]),
                   "".join([k[2] for k in known])[1:])


def encode_documents(docs: DataFrame, vocabulary: PieceVocabulary, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text decoded from them.

    Returns id, ids (decimal, joined by commas), n_tokens and decoded. A null text counts as empty:
    no ids and an empty decoded text. No begin or end ids are added. Repeated rows are all kept;
    other columns of ``docs`` are not carried.
    """
    return _coded(docs, vocabulary, id_col, text_col, "ids string, n_tokens long, decoded string",
                  lambda ids, n, decoded: (ids, n, decoded))


def token_digests(docs: DataFrame, vocabulary: PieceVocabulary, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """As :func:`encode_documents`, with SHA-256 digests in place of the ids and the decoded text."""
    def digest(ids: str, n: int, decoded: str):
        return (n, hashlib.sha256(ids.encode()).hexdigest(),
                hashlib.sha256(decoded.encode("utf-8", "surrogatepass")).hexdigest())

    return _coded(docs, vocabulary, id_col, text_col,
                  "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _coded(docs: DataFrame, vocabulary: PieceVocabulary, id_col: str, text_col: str, columns: str, row) -> DataFrame:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = TextCoder(vocabulary)
        for batch in small_slices(batches, "text"):
            rows = [row(*x) for x in coder(batch.column("text").fill_null("").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, zip(*rows))],
                                             names=["id", *(c.split()[0] for c in columns.split(", "))])

    kind = docs.schema[id_col].dataType.simpleString()
    coded = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(code, f"id {kind}, {columns}")
    return coded.withColumnRenamed("id", id_col)


def piece_vocabulary(folder: str | None = None) -> PieceVocabulary:
    """The 32,000-piece vocabulary in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return PieceVocabulary.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digests of the tokens of every document of the ``documents`` table."""
    return token_digests(read_table(spark, data_dir, "documents"), piece_vocabulary())
