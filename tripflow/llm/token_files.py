"""Write a corpus as compact files of token ids and read any part of them back.

Ids are stored in blocks of ``BLOCK`` ids (patched frame of reference). A block
keeps its smallest id once and each id as the difference to it, in as many bits
as nine tenths of them need. The few larger differences are patched from a list
of exceptions with their places and missing high bits. An index at the end of
the file tells where each block and each document starts, so a reader fetches
only the blocks it needs.

Documents are in ascending order of doc_id over all files. A manifest lists the
files of a write in order. It is written by Spark once all files are there; what
attempts of lost tasks leave behind is never listed and so never read.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from itertools import accumulate, islice

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tripflow.llm.arrays import positions
from tripflow.llm.rows import flat_map, table, to_batch, utf8
from tripflow.llm.storage import file_system
from tripflow.workspace import new_folder

MANIFEST = "part int, roll int, file string, documents long, tokens long, bytes long"
#: Ids in a block, and the share of them that the packed width fits.
BLOCK, FITTING = 1024, 0.9
#: Start of a block: smallest id, bits per id, number of exceptions.
HEAD = np.dtype([("low", "<u4"), ("width", "<u2"), ("exceptions", "<u2")])
#: End of a file: numbers of ids, blocks and documents, and a mark.
TAIL, MARK = "<QQQ8s", b"TOKPFOR1"
#: Bytes of text encoded at a time, and different words a task remembers.
SLICE_BYTES, KNOWN_WORDS = 1 << 20, 600_000
#: Punctuation between a letter or digit and the end of its word.
CLOSING = re.compile(rb"[#$%&*.,;:!?](?<=[0-9A-Za-z].)[#$%&*.,;:!?]*(?!\S)")


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``BLOCK`` values below ``2**width`` as rows of bytes; 32 values fill ``width`` words of 32 bits."""
    groups = values.astype(np.uint64).reshape(len(values), -1, 32)
    words = np.zeros((len(values), BLOCK // 32, width + 1), np.uint64)
    for i in range(32):
        word, shift = divmod(i * width, 32)
        shifted = groups[:, :, i] << np.uint64(shift)
        words[:, :, word] |= shifted & np.uint64(0xFFFFFFFF)
        words[:, :, word + 1] |= shifted >> np.uint64(32)
    return words[:, :, :width].astype("<u4").reshape(len(values), -1).view(np.uint8)


def _unpack(data: np.ndarray, width: int) -> np.ndarray:
    """The values that ``_pack`` was given."""
    words = np.zeros((len(data), BLOCK // 32, width + 1), np.uint64)
    words[:, :, :width] = data.view("<u4").reshape(len(data), -1, width)
    values = np.empty((len(data), BLOCK // 32, 32), np.uint64)
    for i in range(32):
        word, shift = divmod(i * width, 32)
        values[:, :, i] = (words[:, :, word] | words[:, :, word + 1] << np.uint64(32)) >> np.uint64(shift)
    return (values & np.uint64((1 << width) - 1)).reshape(len(data), BLOCK)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Unsigned 32-bit ids as blocks; the last one is filled up with its last id."""
    if not len(ids):
        return []
    whole = np.pad(ids, (0, -len(ids) % BLOCK), "edge").reshape(-1, BLOCK)
    low = whole.min(axis=1)
    above = whole - low[:, None]
    fitting = int(BLOCK * FITTING) - 1
    # frexp gives the number of bits of a whole number.
    widths = np.frexp(np.partition(above, fitting, axis=1)[:, fitting].astype(np.float64))[1]
    high = above.astype(np.uint64) >> widths.astype(np.uint64)[:, None]
    row, place = np.nonzero(high)
    exceptions = np.bincount(row, minlength=len(whole))
    packed = [b""] * len(whole)
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        fit = _pack(above[chosen] & np.uint32((1 << width) - 1), width)
        for i, data in zip(chosen.tolist(), fit, strict=True):
            packed[i] = data.tobytes()
    heads = np.zeros(len(whole), HEAD)
    heads["low"], heads["width"], heads["exceptions"] = low, widths, exceptions
    places, highs = place.astype("<u2"), high[row, place].astype("<u4")
    stops = np.cumsum(exceptions).tolist()
    return [
        heads[i].tobytes() + packed[i] + places[a:b].tobytes() + highs[a:b].tobytes()
        for i, (a, b) in enumerate(zip([0, *stops], stops))
    ]


def decode_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that start at ``starts`` in ``data``."""
    raw = np.frombuffer(data, np.uint8)
    heads = raw[starts[:, None] + np.arange(HEAD.itemsize)].view(HEAD)[:, 0]
    widths, exceptions = heads["width"].astype(np.int64), heads["exceptions"].astype(np.int64)
    above = np.zeros((len(starts), BLOCK), np.uint64)
    body = starts + HEAD.itemsize
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        above[chosen] = _unpack(raw[body[chosen][:, None] + np.arange(BLOCK * width // 8)], width)
    patches = body + BLOCK * widths // 8
    row = np.repeat(np.arange(len(starts)), exceptions)
    place = raw[positions(patches, 2 * exceptions)].view("<u2")
    high = raw[positions(patches + 2 * exceptions, 4 * exceptions)].view("<u4").astype(np.uint64)
    above[row, place] |= high << widths[row].astype(np.uint64)
    return (above + heads["low"][:, None].astype(np.uint64)).astype(np.uint32).ravel()


class Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """Ids of whole texts, each different word encoded once.

    Only for tokenizers that drop blanks, never join words across them and
    split letters and digits from the punctuation after them. A text then has
    the ids of its words, one after the other, and closing punctuation counts
    as a word of its own, which leaves far fewer different words.
    """

    def __init__(self, tokenizer_file: str):
        # Spark keeps every core busy with a task of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.forget()

    def forget(self) -> None:
        self.numbers = Numbers()
        self.ids, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def learn(self, words: list[bytes]) -> None:
        """Encode new words, many to a text, and tell them apart by where their ids lie in it."""
        ids, lengths = [self.ids], [self.lengths]
        for first in range(0, len(words), 1000):
            text = b" ".join(words[first : first + 1000]).decode()
            blanks = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 32)
            found = self.tokenizer.encode(text, add_special_tokens=False)
            starts = np.fromiter((start for start, _ in found.offsets), np.int64, len(found))
            ids.append(np.array(found.ids, np.uint32))
            lengths.append(np.bincount(np.searchsorted(blanks, starts), minlength=len(blanks) + 1))
        self.ids, self.lengths = np.concatenate(ids), np.concatenate(lengths)

    def encode(self, texts: list[bytes], end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, ``end`` after each, and how many each text has."""
        if len(self.numbers) > KNOWN_WORDS:
            self.forget()
        split = [CLOSING.sub(rb" \g<0>", t).split() for t in texts]
        words = [w for s in split for w in s]
        known = len(self.numbers)
        at = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if len(self.numbers) > known:
            self.learn(list(islice(reversed(self.numbers), len(self.numbers) - known))[::-1])
        first = np.cumsum(self.lengths) - self.lengths
        ids = self.ids[positions(first[at], self.lengths[at])]
        before = np.concatenate([[0], np.cumsum(self.lengths[at])])
        stops = before[np.cumsum([len(s) for s in split])]
        return np.insert(ids, stops, end), np.diff(stops, prepend=0) + 1


class _Writer:
    """One file while it is being written."""

    def __init__(self, folder: str, part: int, roll: int):
        # No two attempts share a name, and the manifest lists those that counted.
        self.part, self.roll, self.file = part, roll, f"tokens-{part:06d}-{roll:04d}-{uuid.uuid4().hex}.pfor"
        fs, path = file_system(folder)
        self.stream = fs.open_output_stream(f"{path}/{self.file}", compression=None)
        self.rest = np.zeros(0, np.uint32)
        self.starts, self.doc_ids, self.lengths = [0], [], []
        self.tokens = 0

    def _blocks(self, ids: np.ndarray) -> None:
        blocks = encode_blocks(ids)
        self.stream.write(b"".join(blocks))
        self.starts.extend(list(accumulate(map(len, blocks), initial=self.starts[-1]))[1:])

    def add(self, doc_ids: list, ids: np.ndarray, lengths: np.ndarray) -> None:
        ids = np.concatenate([self.rest, ids])
        whole = len(ids) // BLOCK * BLOCK
        self._blocks(ids[:whole])
        self.rest = ids[whole:]
        self.doc_ids.extend(doc_ids)
        self.lengths.append(lengths)
        self.tokens += int(lengths.sum())

    def close(self) -> tuple:
        self._blocks(self.rest)
        index = [
            np.array(self.starts, "<u8"),
            np.array([d is not None for d in self.doc_ids], np.uint8),
            np.array([d or 0 for d in self.doc_ids], "<i8"),
            np.concatenate(self.lengths).astype("<u8"),
        ]
        end = b"".join(a.tobytes() for a in index) + struct.pack(TAIL, self.tokens, len(self.starts) - 1, len(self.doc_ids), MARK)
        self.stream.write(end)
        self.stream.close()
        return self.part, self.roll, self.file, len(self.doc_ids), self.tokens, self.starts[-1] + len(end)


class TokenFile:
    """A file of token ids; ``ids`` reads any stretch of them."""

    def __init__(self, folder: str, file: str):
        fs, path = file_system(folder)
        self.stream = fs.open_input_file(f"{path}/{file}")
        size = self.stream.size()
        tail = struct.calcsize(TAIL)
        self.tokens, blocks, documents, mark = struct.unpack(TAIL, self.stream.read_at(tail, size - tail))
        if mark != MARK:
            raise ValueError(f"{file} is not a complete token file")
        layout = [("<u8", blocks + 1), ("u1", documents), ("<i8", documents), ("<u8", documents)]
        length = sum(np.dtype(kind).itemsize * n for kind, n in layout)
        index, at, parts = self.stream.read_at(length, size - tail - length), 0, []
        for kind, n in layout:
            parts.append(np.frombuffer(index, kind, n, at))
            at += parts[-1].nbytes
        self.blocks = parts[0].astype(np.int64)
        self.doc_ids = [d if known else None for d, known in zip(parts[2].tolist(), parts[1].tolist(), strict=True)]
        self.starts = np.concatenate([[0], np.cumsum(parts[3])]).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` up to ``stop`` of the file, from the blocks that hold them."""
        if start >= stop:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, -(-stop // BLOCK)
        offsets = self.blocks[first : last + 1]
        data = self.stream.read_at(int(offsets[-1] - offsets[0]), int(offsets[0]))
        return decode_blocks(data, offsets[:-1] - offsets[0])[start - first * BLOCK : stop - first * BLOCK]


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    part_bytes: int = 256 << 20,
    file_tokens: int = 64 << 20,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) and write the ids to ``folder``; returns the stored manifest.

    Documents are in ascending order of doc_id, null ids first, rows of one id
    in an order that follows from their texts; ``end_id`` closes each of them.
    A null text has no other id. Repeated rows are all written, other columns
    are not read. No document gives no file. The tokenizer must encode words
    apart from each other (see ``Encoder``), and ``tokenizer_file`` must be
    readable on every worker. Texts are encoded ``slice_bytes`` at a time; a
    file is closed after the slice that brings it to ``file_tokens`` ids.
    """
    spark = docs.sparkSession
    fs, path = file_system(folder)
    fs.create_dir(path, recursive=True)
    texts = docs.select("doc_id", utf8("text").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(2 * spark.sparkContext.defaultParallelism, size // part_bytes)
    order = ["doc_id", F.xxhash64("text")]
    arrow = to_arrow_schema(T.StructType.fromDDL(MANIFEST))

    def slices(batches):
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                doc_ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if size >= slice_bytes:
                    yield doc_ids, texts
                    doc_ids, texts, size = [], [], 0
        if doc_ids:
            yield doc_ids, texts

    def write(batches):
        encoder, writer, roll = None, None, 0
        for doc_ids, texts in slices(batches):
            encoder = encoder or Encoder(tokenizer_file)
            writer = writer or _Writer(folder, TaskContext.get().partitionId(), roll)
            writer.add(doc_ids, *encoder.encode(texts, end_id))
            if writer.tokens >= file_tokens:
                yield to_batch([writer.close()], arrow)
                writer, roll = None, roll + 1
        if writer:
            yield to_batch([writer.close()], arrow)

    ordered = texts.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start and ids of every document in the files that ``folder``'s manifest lists.

    ``start`` is the number of ids of all documents before it; ``ids`` holds
    them as little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    # One row per file, so the running total over all of them is a small task.
    earlier = Window.orderBy("part", "roll").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))

    def read(file, before):
        tokens = TokenFile(folder, file)
        first = 0
        while first < len(tokens.doc_ids):
            # As many documents at a time as a slice of ids holds, one at least.
            limit = np.searchsorted(tokens.starts, tokens.starts[first] + SLICE_BYTES // 4, "right") - 1
            last = max(first + 1, int(limit))
            base = int(tokens.starts[first])
            ids = tokens.ids(base, int(tokens.starts[last])).astype("<u4")
            for i in range(first, last):
                start, stop = int(tokens.starts[i]), int(tokens.starts[i + 1])
                yield tokens.doc_ids[i], before + start, ids[start - base : stop - base].tobytes()
            first = last

    return flat_map(files.repartition(max(1, manifest.count()), "file"), read, "doc_id long, start long, ids binary")


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents, then describe each document by what the files hold.

    ``tokenizer_dir`` holds ``word_bpe_49k.json`` and defaults to the
    environment variable TOKENIZER_DIR.
    """
    folder = new_folder(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(table(spark, tables_dir, "documents"), folder, tokenizer, end_id=2)
    return read_tokens(spark, folder).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
