"""Token ids of documents in compressed files that can be read one document at a time.

A file is a row of independent Zstandard frames, each holding the ids (unsigned 32-bit,
little-endian) of some whole documents and its own checksum.  Two skippable frames close
it, so any Zstandard reader still unpacks the plain ids:

* the documents: a compressed Arrow table of ids and token counts, in file order;
* the seek table: per frame its packed size, unpacked size and checksum, then the number
  of frames, a flag byte and a magic number, as in Zstandard's seekable format.

A reader takes the last bytes, the seek table and the document table, and unpacks only
the frames that hold the documents it wants.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from wattlens.llm.batches import map_batches
from wattlens.llm.pieces import PieceMemory
from wattlens.llm.token_counts import vocabulary_file

FRAME_BYTES = 1 << 20
END_ID = 0
_JOINED_PIECES = 100
_SKIP_DOCUMENTS = 0x184D2A5D
_SKIP_SEEK_TABLE = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80


class TokenFileWriter:
    """Appends documents to an open binary file; ``close`` writes the tables."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES):
        self.out, self.frame_bytes = out, frame_bytes
        self.packer = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self.frames: list[tuple[int, int, int]] = []
        self.waiting, self.size = [], 0
        self.ids: list[int | None] = []
        self.counts: list[int] = []

    def add(self, doc_id: int | None, tokens: bytes) -> None:
        self.ids.append(doc_id)
        self.counts.append(len(tokens) // 4)
        self.waiting.append(tokens)
        self.size += len(tokens)
        if self.size >= self.frame_bytes:
            self._flush()

    def _flush(self) -> None:
        data = b"".join(self.waiting)
        packed = self.packer.compress(data)
        self.out.write(packed)
        self.frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.waiting:
            self._flush()
        table = pa.table({"doc_id": pa.array(self.ids, pa.int64()), "n_tokens": pa.array(self.counts, pa.int64())})
        sink = io.BytesIO()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        documents = self.packer.compress(sink.getvalue())
        self.out.write(struct.pack("<II", _SKIP_DOCUMENTS, len(documents)) + documents)
        seek = b"".join(struct.pack("<III", *frame) for frame in self.frames)
        seek += struct.pack("<IBI", len(self.frames), _HAS_CHECKSUMS, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIP_SEEK_TABLE, len(seek)) + seek)


class TokenFileReader:
    """Reads whole files or single documents from a seekable binary file."""

    def __init__(self, file, size: int):
        self.file = file
        n_frames, _, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != _SEEKABLE:
            raise ValueError("no seek table at the end of the file")
        seek_at = size - 9 - 12 * n_frames
        self.frames = np.frombuffer(self._read(seek_at, 12 * n_frames), "<u4").reshape(-1, 3).astype(np.int64)
        self.frame_at = np.concatenate(([0], np.cumsum(self.frames[:, 0])))
        self.data_at = np.concatenate(([0], np.cumsum(self.frames[:, 1])))
        documents_at = int(self.frame_at[-1]) + 8
        packed = self._read(documents_at, seek_at - 8 - documents_at)
        table = pa.ipc.open_stream(zstandard.ZstdDecompressor().decompress(packed)).read_all()
        self.ids = table["doc_id"].to_pylist()
        self.doc_at = np.concatenate(([0], 4 * np.cumsum(table["n_tokens"].to_numpy())))

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def frame(self, n: int) -> bytes:
        """The ids of one frame, checked against its checksum."""
        packed = self._read(int(self.frame_at[n]), int(self.frames[n, 0]))
        data = zstandard.ZstdDecompressor().decompress(packed)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.frames[n, 2]:
            raise ValueError(f"frame {n} does not match its checksum")
        return data

    def documents(self, wanted: Iterable[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
        """``(doc_id, place of its first id in the file, ids)``, all or those ``wanted``."""
        chosen = None if wanted is None else set(wanted)
        held, data = -1, b""
        for n, doc_id in enumerate(self.ids):
            if chosen is not None and doc_id not in chosen:
                continue
            lo, hi = int(self.doc_at[n]), int(self.doc_at[n + 1])
            at = int(np.searchsorted(self.data_at, lo, side="right")) - 1
            if hi > lo and at != held:
                held, data = at, self.frame(at)
            start = lo - int(self.data_at[at]) if hi > lo else 0
            yield doc_id, lo // 4, data[start:start + hi - lo]


class _Encoder:
    """The tokenizer library, asked once for each piece of text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        specials = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        # A byte-level token has one letter for each byte it stands for.
        self.id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.id_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.memory = PieceMemory(self._after_space, self._any_text, specials)

    def _any_text(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _after_space(self, pieces: list[str]) -> list[bytes]:
        """Ids of many pieces encoded as few texts, handed out by the bytes they stand for."""
        groups = [" " + " ".join(pieces[lo:lo + _JOINED_PIECES]) for lo in range(0, len(pieces), _JOINED_PIECES)]
        ids = np.frombuffer(b"".join(self._any_text(groups)), "<u4")
        spaces = np.flatnonzero(np.frombuffer("".join(groups).encode(), np.uint8) == ord(" "))
        upto = np.cumsum(self.id_bytes[ids])
        ends = np.searchsorted(upto, np.append(spaces[1:], upto[-1])) + 1
        data, ends = ids.tobytes(), (4 * ends).tolist()
        return [data[lo:hi] for lo, hi in zip([0, *ends], ends)]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        return (first + b"".join(others) for first, others in self.memory.values(texts))


@lru_cache(maxsize=2)
def _encoder(path: str) -> _Encoder:
    import os
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores
    return _Encoder(path)


def write_tokens(docs: DataFrame, folder: str, vocabulary: str = "byte_bpe_50k.json",
                 vocabulary_folder: str | None = None, end_id: int = END_ID,
                 frame_bytes: int = FRAME_BYTES) -> None:
    """Write the ids of every document, each closed by ``end_id``, in ascending id order.

    ``docs`` has ``doc_id`` and ``text``; null ids come first, repeated rows are written
    each, and a null or empty text has the end id alone.  ``folder`` is any location that
    Arrow's file systems reach from all executors.  Each task writes a file under a name of
    its own, and ``folder/manifest`` lists those of the attempts that counted: a task that
    ran twice leaves a file that nobody reads.
    """
    end = np.array([end_id], "<u4").tobytes()
    files = f"{folder}/files"
    files_system, base = fs.FileSystem.from_uri(files)
    files_system.create_dir(base, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary_file(vocabulary, vocabulary_folder))
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}.zst"
        system, path = fs.FileSystem.from_uri(files)
        system.create_dir(path, recursive=True)
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            writer = TokenFileWriter(out, frame_bytes)
            for batch in batches:
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                    writer.add(doc_id, ids + end)
            writer.close()
        yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "n_docs": len(writer.ids),
                                           "n_ids": sum(writer.counts)}])

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    manifest = map_batches(ordered, run, "part long, file string, n_docs long, n_ids long")
    manifest.write.mode("overwrite").parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document: ``ids`` as bytes, end id included, and
    ``start`` the number of ids in all documents before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(f"{folder}/files")
        names = ["doc_id", "start", "ids"]
        kinds = [pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            for row in batch.to_pylist():
                info = system.get_file_info(f"{path}/{row['file']}")
                rows, size = [], 0
                with system.open_input_file(info.path) as file:
                    for doc_id, at, ids in TokenFileReader(file, info.size).documents():
                        rows.append((doc_id, row["before"] + at, ids))
                        size += len(ids)
                        if size >= FRAME_BYTES:
                            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), names)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), names)

    # One row per file, so this window is small however many documents there are.
    before = F.sum("n_ids").over(Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1))
    manifest = (spark.read.parquet(f"{folder}/manifest").filter("n_docs > 0")
                .select("file", F.coalesce(before, F.lit(0)).alias("before")))
    n_files = max(1, manifest.count())
    return map_batches(manifest.repartition(n_files, "file"), run, "doc_id long, start long, ids binary")


def token_digests(tokens: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of documents read back."""
    return tokens.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.crc32("ids").alias("ids_crc32"))
