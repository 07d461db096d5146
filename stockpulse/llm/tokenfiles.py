"""Token-id files: all ids of many documents in one array, with the document
boundaries in an Elias-Fano index.

A corpus is a table of files (its manifest) in ascending doc_id order.  Each
file holds, in this order: the ids (16 bits each when the vocabulary allows
it), the doc_ids, the three parts of the boundary index, and a fixed footer
with their sizes.  Files are written front to back, so a writer keeps no
document in memory, and one document is read with a few small reads.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.llm.eliasfano import EliasFano
from stockpulse.llm.tables import stored
from stockpulse.llm.tokens import UNITS_WITH_BLANKS, encoded_batches, file_encoder, per_worker
from stockpulse.session import work_dir

MAGIC = b"TOKENS01"
# Magic; documents, documents without a doc_id (they come first), ids; bytes of
# an id, low bits; bytes of the low part, of the high part, of the marks.
FOOTER = struct.Struct("<8s3Q2B3Q")
MANIFEST = "file int, path string, documents long, tokens long"
READ_TOKENS, READ_DOCUMENTS = 1 << 20, 1 << 12


class TokenFile:
    """One file, opened for reading whole documents by position."""

    def __init__(self, path: str):
        files, name = pa.fs.FileSystem.from_uri(path)
        self._file = files.open_input_file(name)
        end = self._file.size() - FOOTER.size
        magic, self.documents, self._unnamed, self.tokens, self._width, low_bits, *sizes = FOOTER.unpack(
            self._file.read_at(FOOTER.size, end))
        if magic != MAGIC:
            raise ValueError(f"not a token file: {path}")
        ids_end = self.tokens * self._width
        self._names_at = ids_end
        at, parts = ids_end + 8 * self.documents, []
        for size in sizes:
            parts.append(np.frombuffer(self._file.read_at(size, at), np.uint8))
            at += size
        self._ends = EliasFano(self.documents, low_bits, parts[0], parts[1], parts[2].view("<u4"))

    def doc_ids(self) -> pa.Array:
        ids = np.frombuffer(self._file.read_at(8 * self.documents, self._names_at), "<i8")
        return pa.array(ids, mask=np.arange(self.documents) < self._unnamed)

    def ends(self, first: int, stop: int) -> np.ndarray:
        """Where the documents from ``first`` to ``stop`` end, counted in ids."""
        return self._ends.values(first, stop)

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop`` as 32-bit integers."""
        raw = self._file.read_at((stop - start) * self._width, start * self._width)
        return np.frombuffer(raw, f"<u{self._width}").astype("<u4")

    def document(self, i: int) -> np.ndarray:
        """The ids of document ``i``."""
        return self.read(self._ends.select(i - 1) if i else 0, self._ends.select(i))

    def close(self) -> None:
        self._file.close()


def write_file(path: str, documents: Iterator[tuple[int | None, bytes]], width: int) -> tuple[int, int]:
    """Write (doc_id, 32-bit ids) in order; NULL doc_ids first.  Returns documents and ids written."""
    files, name = pa.fs.FileSystem.from_uri(path)
    doc_ids, ends, total = [], [], 0
    with files.open_output_stream(name) as out:
        for doc_id, ids in documents:
            out.write(np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes())
            total += len(ids) // 4
            doc_ids.append(doc_id)
            ends.append(total)
        index = EliasFano.encode(np.array(ends, np.int64))
        parts = [index.low.tobytes(), index.high.tobytes(), index.marks.tobytes()]
        out.write(np.array([d or 0 for d in doc_ids], "<i8").tobytes())
        for part in parts:
            out.write(part)
        out.write(FOOTER.pack(MAGIC, len(ends), sum(d is None for d in doc_ids), total, width,
                              index.low_bits, *map(len, parts)))
    return len(ends), total


def write_corpus(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode every text, append ``end_id`` and write token files; returns the manifest.

    Documents are sorted by doc_id over all files; rows without a doc_id come
    first, and repeated doc_ids are all kept.  NULL texts count as empty.  A
    file's name has the number of the task attempt that wrote it and the
    manifest lists those of successful attempts only, so retried tasks do no
    harm.  ``folder`` (a new one in the shared work folder by default) may be
    on any file system that ``pyarrow.fs`` can open.
    """
    spark = docs.sparkSession
    target = folder or work_dir(spark, "token-files")

    def run(batches):
        encode = per_worker((tokenizer, "with blanks"), lambda: file_encoder(tokenizer, UNITS_WITH_BLANKS))

        def documents():
            for batch in encoded_batches(encode, batches, [end_id]):
                yield from zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist())

        rows = documents()
        if (first := next(rows, None)) is None:
            return
        task = TaskContext.get()
        path = f"{target}/ids-{task.partitionId():06d}-{task.taskAttemptId()}.tokens"
        files, name = pa.fs.FileSystem.from_uri(target)
        files.create_dir(name, recursive=True)
        n, tokens = write_file(path, _chain(first, rows), width)
        yield pa.RecordBatch.from_pydict({"file": pa.array([task.partitionId()], pa.int32()),
                                          "path": [path], "documents": [n], "tokens": [tokens]})

    from tokenizers import Tokenizer

    largest = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1)
    width = 2 if largest <= 1 << 16 else 4
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(run, MANIFEST), "manifest")


def _chain(first, rest):
    yield first
    yield from rest


def read_corpus(manifest: DataFrame) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it) and ids."""

    def run(batches):
        for batch in batches:
            for path, offset in zip(batch["path"].to_pylist(), batch["offset"].to_pylist()):
                file = TokenFile(path)
                names, row, start = file.doc_ids(), 0, 0
                while row < file.documents:
                    ends = file.ends(row, min(row + READ_DOCUMENTS, file.documents))
                    ends = ends[:max(1, int(np.searchsorted(ends, start + READ_TOKENS, "right")))]
                    bounds = np.concatenate([[start], ends])
                    ids = file.read(start, int(ends[-1])).tobytes()
                    cut = (4 * (bounds - start)).tolist()
                    yield pa.RecordBatch.from_arrays(
                        [names.slice(row, len(ends)), pa.array(offset + bounds[:-1]),
                         pa.array([ids[a:b] for a, b in zip(cut, cut[1:])], pa.binary())],
                        ["doc_id", "start", "ids"])
                    row, start = row + len(ends), int(ends[-1])
                file.close()

    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # One row a file, so the running sum is over a small table.
    placed = manifest.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"))
    # The manifest is tiny and its files are not: the stated number keeps a task for each.
    files = max(1, manifest.count())
    return placed.repartition(files, "path").mapInArrow(run, "doc_id long, start long, ids binary")
