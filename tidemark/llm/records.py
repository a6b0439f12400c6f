"""Write token ids as framed binary records with an offset index, and read them back.

A folder of records has shards in ``records/`` and their index, a Parquet
table, in ``index/``. A shard is a sequence of frames, each followed by a line
feed:

    length of the payload   8 bytes
    checksum of the length  4 bytes
    payload                 8 bytes document id, 1 byte width of an id, then the ids
    checksum of the payload 4 bytes

All numbers are little-endian. Checksums are CRC-32, rotated and shifted by a
constant, so that the checksum of data that holds its own checksum is not
trivial. Documents are in ascending order of their id within a shard and from
one shard to the next. Spark's own text writer commits the shards, so any file
system and any lost task is taken care of.
"""

from __future__ import annotations

import os
import struct
import sys
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import new_run_dir
from tidemark.functions.shipping import ship_by_value
from tidemark.llm.tables import read_corpus

ship_by_value(sys.modules[__name__])

#: Text bytes that a task writes, about, and records of a shard; a shard is read as a whole.
TASK_BYTES, SHARD_RECORDS = 32 << 20, 1000
#: A task starts to learn words anew when those that it knows have more ids than this.
KNOWN_IDS = 3_000_000
#: Bytes of text encoded together, about, and new words that the tokenizer gets as one text.
BYTES_AT_ONCE, WORDS_AT_ONCE = 4 << 20, 50
END_ID = 0
#: Stands for a missing document id in a frame.
NO_ID = -(1 << 63)
HEAD, ID = "<QI", "<qB"
#: Marks the places where texts are cut into words; a text that holds it is encoded as a whole.
CUT = "\0"
WHITE = r"\t-\r\x1c-\x20\x{85}\pZ"
#: No cut within white space, as the tokenizer takes the last space of several apart from the others.
WITHIN_WHITE = rf"([{WHITE}]){CUT}"
#: The tokenizer always starts anew at a mark behind a letter; this is said of Latin letters.
BEFORE_MARK = r"([A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{24f}])([[:punct:]])"
#: Words that can stand behind each other without a change of their ids.
BEHIND_SPACE = rf"^ [^{WHITE}]+$"
INDEX = "doc_id long, shard long, at long, n_ids long"
RECORD = "doc_id long, shard long, at long, before long, ids binary"


def masked_checksum(data: bytes) -> int:
    """CRC-32 turned right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray, width: int) -> bytes:
    """One record; ``width`` is the number of bytes of an id, 2 or 4."""
    payload = struct.pack(ID, NO_ID if doc_id is None else doc_id, width) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return b"".join([length, struct.pack("<I", masked_checksum(length)), payload, struct.pack("<I", masked_checksum(payload))])


def read_frame(shard: memoryview, at: int) -> tuple[int | None, np.ndarray, int]:
    """Document id and ids of the record at an offset, and the offset of the next one."""
    length, check = struct.unpack_from(HEAD, shard, at)
    start = at + struct.calcsize(HEAD)
    payload = shard[start : start + length]
    if check != masked_checksum(shard[at : at + 8]) or shard[start + length : start + length + 4] != struct.pack("<I", masked_checksum(payload)):
        raise ValueError(f"damaged record at byte {at}")
    doc_id, width = struct.unpack_from(ID, payload)
    return None if doc_id == NO_ID else doc_id, np.frombuffer(payload[struct.calcsize(ID) :], f"<u{width}"), start + length + 5


def token_encoder(tokenizer_json: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their token ids, as little-endian 32-bit integers, that remembers words.

    The ids are those that the tokenizer gives the whole text. Texts are cut
    only where a byte-level tokenizer starts a new token whatever stands around,
    and each different word is encoded once. Texts with one of its added tokens
    are not cut.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
    uncut = [CUT, *(t.content for t in tokenizer.get_added_tokens_decoder().values())]
    # words behind each other could otherwise make up an added token
    joinable = not any(" " in t for t in uncut)
    vocabulary = tokenizer.get_vocab()
    # a token is written with one character for each of its bytes
    n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    # the ids of known word i are ids[start[i] : start[i] + size[i]]
    known, ids, start, size = pa.array([], pa.string()), np.empty(0, "<u4"), np.empty(0, np.int64), np.empty(0, np.int64)

    def ids_of(texts: list[str] | list[list[str]], in_words: bool = False) -> np.ndarray:
        found = tokenizer.encode_batch_fast(texts, is_pretokenized=in_words, add_special_tokens=False)
        return np.concatenate([np.empty(0, "<u4"), *(np.array(e.ids, "<u4") for e in found)])

    def learn(words: pa.Array, joined: bool) -> None:
        nonlocal known, ids, start, size
        parts = words.to_pylist()
        parts = [parts[i : i + WORDS_AT_ONCE] for i in range(0, len(parts), WORDS_AT_ONCE)]
        new = ids_of(["".join(p) for p in parts]) if joined else ids_of(parts, in_words=True)
        ends = np.searchsorted(np.cumsum(n_bytes[new]), np.cumsum(pc.binary_length(words)), "right")
        sizes = np.diff(ends, prepend=0)
        known, start, size = pa.concat_arrays([known, words]), np.append(start, len(ids) + ends - sizes), np.append(size, sizes)
        ids = np.append(ids, new)

    def encode(texts: list[str]) -> list[bytes]:
        nonlocal known, ids, start, size
        whole = {t for t in texts if any(x in t for x in uncut)}
        cut = pa.array(["" if t in whole else t for t in texts], pa.string())
        for gap in " \n":
            cut = pc.replace_substring(cut, gap, CUT + gap)
        cut = pc.replace_substring_regex(cut, WITHIN_WHITE, r"\1")
        cut = pc.split_pattern(pc.replace_substring_regex(cut, BEFORE_MARK, f"\\1{CUT}\\2"), CUT)
        words = cut.flatten().dictionary_encode()
        if len(ids) > KNOWN_IDS:
            known, ids, start, size = known[:0], ids[:0], start[:0], size[:0]
        new = words.dictionary.filter(pc.invert(pc.is_in(words.dictionary, known)))
        joined = pc.and_(pc.match_substring_regex(new, BEHIND_SPACE), joinable)
        learn(new.filter(joined), True)
        learn(new.filter(pc.invert(joined)), False)
        at = pc.index_in(words.dictionary, known).to_numpy()[words.indices.to_numpy()]
        sizes = size[at]
        ends = np.cumsum(sizes)
        found = ids[np.arange(sizes.sum()) + np.repeat(start[at] - ends + sizes, sizes)]
        bounds = np.append(0, ends)[cut.offsets.to_numpy()].tolist()
        return [ids_of([t]).tobytes() if t in whole else found[a:b].tobytes() for t, a, b in zip(texts, bounds, bounds[1:])]

    return encode


def write_records(docs: DataFrame, folder: str, tokenizer_json: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode a text column and write all rows as records, each ended by ``END_ID``.

    A null or empty text gives a record with the end id alone. Rows that repeat
    a document id each get a record, in the order of their texts.
    """
    import tokenizers

    width = 2 if tokenizers.Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else 4
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = token_encoder(tokenizer_json), np.array(END_ID, "<u4").tobytes()
        for batch in batches:
            step = 1 + BYTES_AT_ONCE * len(batch) // (1 + batch.nbytes)
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                ids = encode([t or "" for t in part.column(1).to_pylist()])
                made = [frame(i, np.frombuffer(x + end, "<u4"), width) for i, x in zip(part.column(0).to_pylist(), ids)]
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["frame"])

    ordered = rows.repartitionByRange(1 + size // TASK_BYTES, "doc_id").sortWithinPartitions("doc_id", "text")
    # the text writer puts the bytes of a string and a line feed, whatever they are
    written = ordered.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
    written.write.option("maxRecordsPerFile", SHARD_RECORDS).text(f"{folder}/records")
    _shards(docs.sparkSession, folder).mapInArrow(_index, INDEX).write.parquet(f"{folder}/index")


def _shards(spark: SparkSession, folder: str) -> DataFrame:
    shards = spark.read.format("binaryFile").load(f"{folder}/records").filter(F.col("length") > 0)
    task, file = (F.regexp_extract("path", r"part-(\d+)-.*-c(\d+)", i).cast("long") for i in (1, 2))
    return shards.select((F.shiftleft(task, 24) + file).alias("shard"), "content")


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Document id, offset and number of ids of all records, from their heads alone."""
    for batch in batches:
        for shard, content in zip(*batch.columns):
            content, at, rows = content.as_buffer(), 0, []
            while at < len(content):
                length, _, doc_id, width = struct.unpack_from(HEAD + ID[1:], content, at)
                rows.append((None if doc_id == NO_ID else doc_id, shard.as_py(), at, (length - struct.calcsize(ID)) // width))
                at += struct.calcsize(HEAD) + length + 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(),) * 4)], ["doc_id", "shard", "at", "n_ids"])


def read_records(spark: SparkSession, folder: str, wanted: DataFrame | None = None) -> DataFrame:
    """Records with their shard, their offset ``at``, the number of ids ``before`` them in the shard, and their ids.

    ``ids`` are little-endian 32-bit integers. ``wanted`` has ``shard`` and
    ``at`` of some rows of the index; only these records are then decoded, and
    ``before`` is null.
    """
    shards = _shards(spark, folder)
    if wanted is None:
        shards = shards.withColumn("places", F.lit(None).cast("array<long>"))
    else:
        shards = shards.join(wanted.groupBy("shard").agg(F.collect_list("at").alias("places")), "shard")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content, places in zip(*batch.columns):
                yield from _decoded(shard.as_py(), memoryview(content.as_buffer()).cast("B"), places.as_py())

    return shards.select("shard", "content", "places").mapInArrow(records, RECORD)


def _decoded(shard: int, content: memoryview, places: list[int] | None) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in RECORD.split(", ")]
    kinds = [*[pa.int64()] * 4, pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    rows, at, before = [], 0, 0
    todo = iter(places) if places is not None else None
    while True:
        if todo is not None:
            at = next(todo, len(content))
        if at >= len(content):
            break
        doc_id, ids, after = read_frame(content, at)
        rows.append((doc_id, shard, at, None if todo else before, ids.astype("<u4").tobytes()))
        at, before = after, before + len(ids)
        if len(rows) == 1000:
            yield batch_of(rows)
            rows = []
    if rows:
        yield batch_of(rows)


def default_tokenizer() -> str:
    """The 50,000-token byte-level model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_records(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as records, read them back, and tell where each one's ids start.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    checksum of its ids as little-endian 32-bit integers.
    """
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as f:
        tokenizer_json = f.read()
    folder = new_run_dir(spark, "token_records")
    write_records(read_corpus(spark, tables_dir, "documents", "doc_id", "text"), folder, tokenizer_json)
    shards = spark.read.parquet(f"{folder}/index").groupBy("shard").agg(F.sum("n_ids").alias("n"))
    # one row per shard, so a single ordered window is small
    first = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("first"))
    found = read_records(spark, folder).select(
        "doc_id", "shard", "before", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    return found.join(first, "shard").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
