"""Token sequences of bounded length, packed from whole documents by the sum-of-squares rule.

Texts are cut into pieces only where they are longer than a sequence. A piece is then placed
where the sum, over all residual gaps, of the squared number of open sequences with that gap
becomes smallest. This keeps many different gaps open, so that later pieces find one they fill.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage

#: Pieces packed together in one task; sequences are not shared between blocks.
BLOCK = 32_768
#: How the byte-level BPE vocabulary splits a text before merging bytes.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

#: The vocabulary's one special token.
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=1)
def text_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a file of vocabulary ranks (a base64 token and its id a line).

    The end-of-text mark follows the last rank and is one token wherever a text holds it. A process
    keeps the encoding from task to task.
    """
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


_BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The pattern's search would go back over a longer run of white space step by step.
_LONG_BLANK = re.compile(f"[{_BLANK}]{{10000,}}")


def _ids(encoding: tiktoken.Encoding, text: str) -> array:
    """Token ids of a text, cut where the pattern itself always cuts: around a long white space but for its last character."""
    ids = array("I")
    for number, part in enumerate(text.split(END_OF_TEXT)):
        if number:
            ids.append(encoding.encode_single_token(END_OF_TEXT))
        start = 0
        for match in _LONG_BLANK.finditer(part):
            end = match.end() - (match.end() < len(part))
            ids.extend(encoding.encode_ordinary(part[start : match.start()]))
            ids.extend(encoding.encode_ordinary(part[match.start() : end]))
            start = end
        ids.extend(encoding.encode_ordinary(part[start:]))
    return ids


def token_pieces(docs: DataFrame, ranks: str, length: int = 2048) -> DataFrame:
    """Return doc_id, piece, start, length and ids (little-endian 32-bit) for ``docs`` (doc_id, text).

    A text's ids are followed by one id 0, so an empty or null text is a single 0. A longer
    text is cut so that only its first piece can be shorter than ``length``. ``ranks`` is
    the path of a vocabulary file that every executor can open.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = text_encoding(ranks)
        for batch in batches:
            rows = defaultdict(list)
            for place, text in enumerate(batch["text"]):
                ids = (_ids(encoding, text.as_py() or "") + array("I", [0])).tobytes()
                first = (len(ids) // 4 - 1) % length + 1
                edges = [0, *range(first, len(ids) // 4 + 1, length)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
                    for name, value in (("row", place), ("piece", piece), ("start", start), ("length", end - start)):
                        rows[name].append(value)
                    rows["ids"].append(ids[4 * start : 4 * end])
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(rows["row"], pa.int64())),
                "piece": pa.array(rows["piece"], pa.int32()),
                "start": pa.array(rows["start"], pa.int64()),
                "length": pa.array(rows["length"], pa.int64()),
                "ids": pa.array(rows["ids"], pa.binary()),
            })

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(encode, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def place_pieces(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, the longest placed first.

    A new sequence is opened only if no open one has room. Equal sums go to the smallest gap.
    """
    count = np.zeros(size + 1, np.int64)
    gaps = [[] for _ in range(size + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0
    for row in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[row])
        # Moving a sequence from gap g to gap g - need changes the sum by 2 (count[g - need] - count[g]) + 2;
        # a full sequence is no longer open.
        change = count[: size + 1 - need] - count[need:]
        change = np.where(count[need:] > 0, change, np.iinfo(np.int64).max)
        best = int(change.argmin())
        if count[best + need]:
            gap, number = best + need, gaps[best + need].pop()
            count[gap] -= 1
        else:
            gap, number, opened = size, opened, opened + 1
        sequence[row], offset[row] = number, size - gap
        if gap > need:
            gaps[gap - need].append(number)
            count[gap - need] += 1
    return sequence, offset


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, whose column ``length`` is at most the argument ``length``.

    All other columns are carried along, so drop large ones or join them again afterwards.
    Pieces that fill a sequence are not moved for packing. An empty table stays empty.
    """
    pieces = cut_lineage(pieces.withColumn("row_number", F.monotonically_increasing_id()))
    part = pieces.where(F.col("length") < length).select("row_number", "length")
    blocks = part.count() // BLOCK + 1

    def place(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("row_number")
        sequence, offset = place_pieces(table["length"].to_numpy(), length)
        number = (sequence * blocks + key[0].as_py()) * 2
        return pa.table({"row_number": table["row_number"], "sequence_id": number, "offset": offset})

    part = part.groupBy(F.pmod(F.xxhash64("row_number"), F.lit(blocks)).alias("block"))
    placed = part.applyInArrow(place, "row_number bigint, sequence_id bigint, offset bigint")
    # Odd numbers are free for full pieces.
    full = pieces.where(F.col("length") >= length).withColumn("sequence_id", F.col("row_number") * 2 + 1)
    full = full.withColumn("offset", F.lit(0).cast("bigint"))
    return pieces.join(placed, "row_number").select(full.columns).union(full).drop("row_number")
