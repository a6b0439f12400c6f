"""Encode texts to the piece ids of a SentencePiece model, and decode them.

The encoder is a Viterbi search over all words of the same length at once.
For every end position, substring hashes probe the sorted hashes of all
pieces, longest first. A piece scores only if the model's merges would leave
it apart from the last piece of the text before it. In a merge (BPE) model
exactly one piece does so at each position, so the best path equals the
result of applying the merges one by one, without doing that.

Pieces never hold a space behind another character, so words are encoded on
their own and each task keeps those it has seen.
"""

from __future__ import annotations

import os
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.shipping import ship_by_value
from tidemark.llm.tables import read_corpus

ship_by_value(sys.modules[__name__])

SPACE = "▁"
FACTOR = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.int64(1 << 40)
#: A task forgets the words it has seen, but for those of the latest texts, when there are more than this.
KNOWN_WORDS = 500_000
#: Longer words are cut where no piece can join the two characters.
LONG_WORD = 48
#: Texts whose new words are encoded together; a search costs least with many words.
TEXTS_AT_ONCE = 2000
#: Words encoded at once, so that the tables of a search stay small.
BATCH_CHARACTERS = 1_000_000


@dataclass(frozen=True)
class Pieces:
    """Lookup tables of a merge model; arrays without a note are indexed by piece id.

    ``born`` is the order in which merges make a piece, -1 for characters;
    ``left`` and ``right`` are the two pieces of its last merge.
    """

    surface: list[bytes]
    born: np.ndarray
    left: np.ndarray
    right: np.ndarray
    hashes: np.ndarray  # sorted, of all pieces that merges can make
    hashed: np.ndarray  # their ids
    longest: int
    pairs: np.ndarray  # sorted (first id << 32 | second id) of pieces that can merge
    pair_born: np.ndarray
    inner: np.ndarray  # sorted (character << 32 | character) that follow each other in some piece
    byte_ids: np.ndarray  # by byte
    run_ids: dict[int, int]  # by number of spaces, most first


def _codes(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), length)


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    hashes = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        hashes[:, i + 1] = hashes[:, i] * FACTOR + codes[:, i] + np.uint64(1)
    return hashes


def _last_merge(piece: str, order: dict[str, int]) -> tuple[str, str] | None:
    """The two parts that the last merge joins to ``piece``; None if the merges don't end with it."""
    parts, last = list(piece), None
    while len(parts) > 1:
        born, at = min((order.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if born == NEVER:
            return None
        last = (parts[at], parts[at + 1])
        parts[at : at + 2] = ["".join(last)]
    return last


def load_pieces(model_file: str) -> Pieces:
    """Read the pieces of a BPE model file and prepare the lookup tables."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(n)]
    plain = {
        p: i for i, p in enumerate(names)
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    }
    runs = {len(p): plain[p] for p in sorted(plain, key=len, reverse=True) if not p.strip(SPACE)}
    words = {p: i for p, i in plain.items() if p == SPACE or p.strip(SPACE)}
    ranked = sorted((p for p in words if len(p) > 1), key=lambda p: -model.get_score(words[p]))
    order = {p: k for k, p in enumerate(ranked)}
    born, left, right = np.full(n, -1, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
    made, pairs, inner = [p for p in words if len(p) == 1], {}, set()
    for p in ranked:
        for i in range(1, len(p)):
            inner.add(ord(p[i - 1]) << 32 | ord(p[i]))
            if p[:i] in words and p[i:] in words:
                pairs[words[p[:i]] << 32 | words[p[i:]]] = order[p]
        if (last := _last_merge(p, order)) and last[0] in words and last[1] in words:
            made.append(p)
            born[words[p]], left[words[p]], right[words[p]] = order[p], words[last[0]], words[last[1]]
    made.sort(key=len)
    hashes = np.concatenate([_prefix_hashes(_codes(list(same), n))[:, -1] for n, same in groupby(made, len)])
    by_hash, keys = np.argsort(hashes), np.array(sorted(pairs), np.int64)
    surface = [b"" if model.is_control(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    for b, i in enumerate(byte_ids):
        surface[i] = bytes([b])
    return Pieces(
        surface, born, left, right, hashes[by_hash], np.array([words[p] for p in made], np.int64)[by_hash],
        max(map(len, made)), keys, np.array([pairs[k] for k in keys.tolist()], np.int64),
        np.array(sorted(inner), np.int64), byte_ids, runs,
    )


def _find(sorted_keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return at, sorted_keys[at] == wanted


def stay_apart(pieces: Pieces, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether merges leave each pair of adjacent pieces as they are.

    Undo the later of the two last merges again and again: at no time before
    may the two neighbours at the border have had a merge that came first.
    """
    apart, todo = np.ones(len(first), bool), np.arange(len(first))
    until = np.full(len(first), NEVER)
    while len(todo):
        at, found = _find(pieces.pairs, first << 32 | second)
        joined = found & (pieces.pair_born[at] < until)
        apart[todo[joined]] = False
        go = ~joined & ((pieces.born[first] >= 0) | (pieces.born[second] >= 0))
        todo, first, second = todo[go], first[go], second[go]
        of_first, of_second = pieces.born[first], pieces.born[second]
        undo_first = of_first > of_second
        until = np.where(undo_first, of_first, of_second + 1)
        first, second = np.where(undo_first, pieces.right[first], first), np.where(undo_first, second, pieces.left[second])
    return apart


def encode_equal(pieces: Pieces, words: list[str]) -> list[bytes]:
    """Ids of words that all have the same length, as little-endian 32-bit integers."""
    length = len(words[0])
    codes = _codes(words, length)
    hashes, power = _prefix_hashes(codes), np.cumprod(np.full(pieces.longest, FACTOR))
    last, size = np.zeros((len(words), length + 1), np.int64), np.ones((len(words), length + 1), np.int64)
    for end in range(1, length + 1):
        rows = np.arange(len(words))
        for n in range(min(end, pieces.longest), 0, -1):
            start = end - n
            at, found = _find(pieces.hashes, hashes[rows, end] - hashes[rows, start] * power[n - 1])
            who, what = rows[found], pieces.hashed[at[found]]
            if start:
                fits = stay_apart(pieces, last[who, start], what)
                who, what = who[fits], what[fits]
            last[who, end], size[who, end] = what, n
            rows = rows[last[rows, end] == 0]
            if not len(rows):
                break
    on_path, at, every = np.zeros(last.shape, bool), np.full(len(words), length), np.arange(len(words))
    while at.any():
        on_path[every, at] = True
        at = np.where(at > 0, at - size[every, at], 0)
    on_path[:, 0] = False
    ids, ends = last[on_path].astype("<i4").tobytes(), 4 * np.cumsum(on_path.sum(axis=1))
    found = [ids[a:b] for a, b in zip([0, *ends], ends)]
    for row in np.flatnonzero((on_path & (last == 0)).any(axis=1)):
        parts = []
        for end in np.flatnonzero(on_path[row]):
            known = last[row, end]
            parts.append([known] if known else pieces.byte_ids[list(words[row][end - 1].encode("utf-8", "surrogatepass"))])
        found[row] = np.concatenate(parts).astype("<i4").tobytes()
    return found


def _parts(pieces: Pieces, word: str) -> list[str]:
    """A long word, cut where no piece holds the two characters side by side."""
    codes = _codes([word], len(word))[0].astype(np.int64)
    _, joined = _find(pieces.inner, codes[:-1] << 32 | codes[1:])
    cuts = [0, *(np.flatnonzero(~joined) + 1), len(word)]
    return [word[a:b] for a, b in zip(cuts, cuts[1:])]


def encode_words(pieces: Pieces, words: set[str]) -> dict[str, bytes]:
    """Ids of words that start with a space sign, by word."""
    cut = {w: _parts(pieces, w) for w in words if len(w) > LONG_WORD}
    by_length: dict[int, list[str]] = defaultdict(list)
    for w in {*(w for w in words if w not in cut), *(p for parts in cut.values() for p in parts)}:
        by_length[len(w)].append(w)
    ids = {}
    for length, equal in by_length.items():
        step = max(1, BATCH_CHARACTERS // length)
        for i in range(0, len(equal), step):
            ids.update(zip(equal[i : i + step], encode_equal(pieces, equal[i : i + step])))
    return {w: b"".join(ids[p] for p in cut[w]) if w in cut else ids[w] for w in words}


def encoder(pieces: Pieces, known_words: int = KNOWN_WORDS) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids, as bytes, that remembers about ``known_words`` words."""
    known: dict[str, bytes] = {}
    single = np.array(pieces.run_ids[1], "<i4").tobytes()

    def spaces(n: int) -> bytes:
        ids = []
        for length, run in pieces.run_ids.items():
            times, n = divmod(n, length)
            ids += [run] * times
        return np.array(ids, "<i4").tobytes()

    def with_runs(words: list[str]) -> Iterator[bytes]:
        before = 0
        for word in words:
            before += 1
            if word:
                ids = known[word]
                # merged spaces come last, and take in a space that did not join the word
                alone = before > 1 and ids[:4] == single
                yield spaces(before if alone else before - 1) + (ids[4:] if alone else ids)
                before = 0
        yield spaces(before)

    def encode(texts: list[str]) -> list[bytes]:
        split = [t.replace(SPACE, " ").split(" ") if t else [] for t in texts]
        words = set().union(*split)
        words.discard("")
        if len(known) > known_words:
            latest = {w: known[w] for w in words if w in known}
            known.clear()
            known.update(latest)
        new = {SPACE + w for w in words if w not in known}
        known.update((w[1:], ids) for w, ids in encode_words(pieces, new).items())
        return [b"".join(with_runs(s) if "" in s else map(known.__getitem__, s)) for s in split]

    return encode


def decode(pieces: Pieces, ids: np.ndarray) -> str:
    """The text of piece ids: the encoded text, but for a space where it had the model's space sign."""
    return b"".join(map(pieces.surface.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


def encoded(
    docs: DataFrame, pieces: Pieces, doc_id: str = "doc_id", text: str = "text",
    known_words: int = KNOWN_WORDS, texts_at_once: int = TEXTS_AT_ONCE,
) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row; null and empty texts have no ids.

    A task needs less memory and more time if it remembers fewer words and
    encodes fewer texts at once; the ids are the same.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(pieces, known_words)
        for batch in batches:
            for at in range(0, len(batch), texts_at_once):
                part = batch.slice(at, texts_at_once)
                ids = encode([t or "" for t in part.column(1).to_pylist()])
                offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(offsets, values)], ["doc_id", "token_ids"])

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(run, "doc_id long, token_ids array<int>")


def decoded(tokens: DataFrame, pieces: Pieces) -> DataFrame:
    """Rows of ``doc_id`` and ``token_ids`` with ``text``, decoded; null ids give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x.values is None else decode(pieces, x.values.to_numpy(zero_copy_only=False)) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "token_ids", "text"])

    return tokens.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, token_ids array<int>, text string")


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def documents_through_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's piece ids, and the text that they decode to."""
    pieces = load_pieces(model_file or default_model())
    return decoded(encoded(read_corpus(spark, tables_dir, "documents", "doc_id", "text"), pieces), pieces)
