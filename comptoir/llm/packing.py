"""Packing of tokenised documents into training sequences of bounded length.

Pieces are dealt evenly over groups and packed best-fit decreasing in each.
A dual feasible function gives a lower bound on the sequences a group needs:
where the packing meets it, the packing is proven best and final.  Groups with
a gap keep their full sequences, hand the rest to other groups with a gap and
are packed again.
"""

from __future__ import annotations

import functools
import struct
import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.config import run_dir
from comptoir.llm import tokens
from comptoir.llm.batches import map_slices, texts
from comptoir.tables import read_table

TOKENIZER = "word_bpe_49k.json"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@functools.cache
def _ids_of_pieces(tokenizer: str) -> tokens.Pieces:
    """Ids of space-separated pieces as bytes; a Python worker keeps them from task to task."""
    encode = tokens.lower_case_ids(tokens.load(tokenizer))

    def as_bytes(piece: str) -> bytes:
        ids = encode(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    return tokens.Pieces(as_bytes)


def cut_documents(documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Encode every document, end it with ``end_id`` and cut it into pieces of at most ``capacity`` ids.

    ``tokenizer`` is the path of a byte-level one that lower-cases and drops
    white space.  A null or empty text is the end id alone.  Returns doc_id,
    piece (from 0), start and length in ids, and the CRC-32 of the ids as
    little-endian unsigned 32-bit numbers.
    """

    def make():
        ids_of = _ids_of_pieces(tokenizer)
        end = np.array([end_id], "<u4").tobytes()

        def step(part):
            out = {name: [] for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
            for doc_id, text in zip(part.column("doc_id").to_pylist(), texts(part)):
                # A line break parts words as a space does, and neither is a token.
                ids = b"".join(map(ids_of.__getitem__, text.replace("\n", " ").split(" "))) + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    some = ids[start:start + 4 * capacity]
                    for name, value in zip(out, (doc_id, piece, start // 4, len(some) // 4, zlib.crc32(some))):
                        out[name].append(value)
            return out

        return step

    return map_slices(documents.select("doc_id", "text"), "text", PIECES, make)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each length: longest first, each into the fullest bin that still has room."""
    bins = np.empty(len(lengths), np.int64)
    rooms: list[tuple[int, int]] = []
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        at = bisect_left(rooms, (length, -1))
        room, bin_ = rooms.pop(at) if at < len(rooms) else (capacity, opened)
        opened += bin_ == opened
        bins[i] = bin_
        if room > length:
            insort(rooms, (room - length, bin_))
    return bins


def bins_needed(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound on the bins that any packing needs.

    Takes the best of the dual feasible functions that, for a threshold t,
    count a length over capacity - t as a whole bin, one under t as nothing
    and any other as its share.
    """
    ordered = np.sort(lengths)
    sums = np.concatenate([[0], np.cumsum(ordered)])
    thresholds = np.unique([0, capacity // 2, *ordered[ordered <= capacity // 2]])
    whole = np.searchsorted(ordered, capacity - thresholds, "right")
    small = np.searchsorted(ordered, thresholds, "left")
    shares = sums[whole] - sums[np.minimum(small, whole)]
    return int((len(ordered) - whole + -(-shares // capacity)).max()) if len(ordered) else 0


def _pack_group(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack one group; ``done`` says which sequences are final.

    All are if their number meets the lower bound; else those that are full.
    """
    rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
    lengths = rows["length"].to_numpy()
    bins = best_fit_decreasing(lengths, capacity)
    order = np.argsort(bins, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    first = np.flatnonzero(np.diff(bins[order], prepend=-1))
    offset = np.empty(len(rows), np.int64)
    offset[order] = before - np.repeat(before[first], np.diff(first, append=len(rows)))
    proven = bins.max() + 1 == bins_needed(lengths, capacity)
    filled = np.bincount(bins, lengths)[bins] == capacity
    return rows.assign(sequence_id=bins, offset=offset, done=filled | proven)


def _packer(capacity: int, turn: int, last: bool):
    def place(key, rows):
        packed = _pack_group(rows.drop(columns="group"), capacity)
        # Numbers are unique over turns, groups and bins.
        return packed.assign(done=packed["done"] | last,
                             sequence_id=packed["sequence_id"] + ((turn << 56) | (int(key[0]) << 24)))

    return place


def pack(pieces: DataFrame, capacity: int = 4096, group_rows: int = 50_000, rounds: int = 4) -> DataFrame:
    """Place pieces of at most ``capacity`` into as few sequences as can be.

    Adds sequence_id and offset (gapless from 0 in each sequence) to the
    pieces.  Groups hold about ``group_rows`` pieces.  After each round, what a
    group with a gap couldn't fill is dealt anew over fewer groups; the last
    round keeps every packing as it is.  Repeated rows are pieces of their own.
    No pieces give no rows.
    """
    spark = pieces.sparkSession
    folder = run_dir(spark, "packing")
    columns = pieces.columns
    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    kind = f"{kind}, sequence_id long, offset long, done boolean"
    waiting, final = pieces, []
    for turn in range(rounds):
        groups = max(1, round(waiting.count() / group_rows))
        last = turn == rounds - 1 or groups == 1

        dealt = waiting.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups)))
        (dealt.groupBy("group").applyInPandas(_packer(capacity, turn, last), kind)
         .write.parquet(f"{folder}/{turn}"))
        packed = spark.read.parquet(f"{folder}/{turn}")
        final.append(packed.where("done").drop("done"))
        if last:
            break
        waiting = packed.where("not done").select(*columns)
    out = final[0]
    for more in final[1:]:
        out = out.unionByName(more)
    return out


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Encode documents and pack their pieces: see :func:`cut_documents` and :func:`pack`."""
    spark = documents.sparkSession
    path = run_dir(spark, "pieces")
    cut_documents(documents, tokenizer, capacity).write.parquet(path)
    return pack(spark.read.parquet(path), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of at most 4096 ids from the documents of ``folder``, one row per piece."""
    return pack_documents(read_table(spark, folder, "documents"), tokens.tokenizer_path(TOKENIZER))
