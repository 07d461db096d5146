"""Best-two-fit packing of token sequences into bins of fixed capacity.

Only how many pieces have each length matters to the packing, and there are
at most ``capacity`` lengths, so the plan is made from a histogram whose size
does not depend on the corpus.  A bin that the plan fills can be repeated for
as long as its lengths last; pieces then find their bins by their length and
their number among the pieces of that length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.tables import number_within, stored

CAPACITY = 4096


def fill_bin(counts: np.ndarray, capacity: int) -> list[int]:
    """The lengths of one bin, from the pieces that ``counts`` (by length) still has.

    The bin is filled greedily, longest piece first.  Then its smallest piece
    gives way to two unpacked ones if they fill the widened gap more tightly.
    """
    left, gap, taken = counts.copy(), capacity, []
    while gap and (fits := np.flatnonzero(left[:gap + 1])).size:
        taken.append(int(fits[-1]))
        left[fits[-1]] -= 1
        gap -= taken[-1]
    if gap and len(taken) > 1:
        smallest = taken[-1]
        room = gap + smallest
        first = np.flatnonzero(left[:room])
        if first.size:
            # For each first piece the longest second that fits; one length needs two pieces.
            at = np.searchsorted(first, room - first, "right") - 1
            at -= (at >= 0) & (first[at] == first) & (left[first] < 2)
            total = np.where(at >= 0, first + first[at], 0)
            best = int(total.argmax())
            if total[best] > smallest:
                taken[-1:] = sorted((int(first[best]), int(first[at[best]])), reverse=True)
    return taken


def plan_bins(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Where the pieces of each length go.

    Rows (length, first number, bin of that number, copies in a bin, offset of
    the first copy), sorted by length and number.  ``counts[n]`` is how many
    pieces have length n, 1 <= n <= capacity.
    """
    counts = counts.copy()
    used, rows, bins = np.zeros_like(counts), [], 0
    while counts.any():
        lengths, copies = np.unique(fill_bin(counts, capacity), return_counts=True)
        repeats = int((counts[lengths] // copies).min())
        offset = 0
        for n, c in zip(lengths.tolist(), copies.tolist()):
            rows.append((n, used[n], bins, c, offset))
            offset += n * c
        counts[lengths] -= repeats * copies
        used[lengths] += repeats * copies
        bins += repeats
    table = np.array(rows, np.int64).reshape(-1, 5)
    return table[np.lexsort((table[:, 1], table[:, 0]))]


def cut(documents: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, piece, start, length and ids.

    ``documents`` has doc_id and ids (little-endian 32-bit integers).  Only
    longer documents are cut.
    """
    size = 4 * capacity
    pieces = documents.where("length(ids) > 0").select("doc_id", "ids", F.explode(F.sequence(
        F.lit(0), F.ceil(F.length("ids") / size).cast("int") - 1)).alias("piece"))
    ids = F.when(F.length("ids") <= size, F.col("ids")).otherwise(
        F.substring("ids", F.col("piece") * size + 1, F.lit(size)))
    return pieces.select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                         ids.alias("ids")).withColumn("length", (F.length("ids") / 4).cast("long"))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the bin (sequence_id) and the place in it (offset) of each.

    ``pieces`` has doc_id, piece and length (1 to ``capacity``); other columns
    are kept.  Every row gets a place, repeated rows and rows with a NULL
    doc_id included.  An empty table gives an empty result.
    """
    pieces = stored(pieces, "pieces")
    found = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).toArrow()
    counts = np.zeros(capacity + 1, np.int64)
    counts[found["length"].to_numpy()] = found["n"].to_numpy()
    plan = plan_bins(counts, capacity)
    keys = plan[:, 0] << 48 | plan[:, 1]
    numbered = number_within(pieces, ["length"], [F.col("doc_id"), F.col("piece")], "number")

    def place(batches):
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            if not len(length):
                continue
            row = plan[np.searchsorted(keys, length << 48 | number, "right") - 1]
            bin_, copy = np.divmod(number - row[:, 1], row[:, 3])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(row[:, 2] + bin_), pa.array(row[:, 4] + copy * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = pieces.schema.simpleString()[len("struct<"):-1]
    return numbered.mapInArrow(place, f"{schema},sequence_id:bigint,offset:bigint")
