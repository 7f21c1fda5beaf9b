"""Byte-level BPE over a corpus in which every distinct word is encoded once.

Texts are cut before each space that starts a word, where the split pattern always has a boundary.
Blocks of documents keep the positions of their words as numbers; the words themselves are
shuffled by value, encoded once each, sent back to their blocks and put in place by position.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_START = re.compile(r"(?= \S)")
BLOCK_CHARS = 16_000_000
WORD_BUCKETS = 512
MOST_REMEMBERED = 100_000
_END = b"\xff"  # never part of UTF-8


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to ids, from a rank file: base64 token and id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(values: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, compressed byte plane by byte plane."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def _unpack(data: bytes, n: int) -> np.ndarray:
    if not n:
        return np.zeros(0, np.uint32)
    planes = np.frombuffer(pa.decompress(data, 4 * n, codec="zstd", asbytes=True), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _blocks(batch: pa.RecordBatch, block_chars: int):
    """Consecutive rows with about ``block_chars`` characters of text."""
    texts, start, held = batch.column("text").to_pylist(), 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= block_chars or i == len(texts) - 1:
            yield batch.column("row").slice(start, i + 1 - start), texts[start:i + 1]
            start, held = i + 1, 0


def _split_words(block_chars: int, schema: pa.Schema, want_words: bool):
    """Cut texts into words: either each block's distinct words by bucket, or its rows and word places."""

    def split(batches):
        from pyspark import TaskContext

        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows, texts in _blocks(batch, block_chars):
                index: dict[str, int] = defaultdict(lambda: len(index))
                places = [np.fromiter(map(index.__getitem__, WORD_START.split(t)), np.uint32) for t in texts]
                whole = np.concatenate(places)
                block, number = f"{task}-{number}-{zlib.crc32(whole)}", number + 1
                if want_words:
                    words = [w.encode() for w in index]
                    buckets = np.fromiter((zlib.crc32(w) % WORD_BUCKETS for w in words), np.int32, len(words))
                    order = np.argsort(buckets, kind="stable")
                    parts = np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1)
                    out = [dict(bucket=int(buckets[p[0]]), block=block, lengths=None, places=_pack(np.diff(p, prepend=0)), n=len(p),
                                words=_END.join([words[i] for i in p.tolist()])) for p in parts]
                    rows = rows.slice(0, 0)
                else:
                    lengths = np.array([len(p) for p in places], np.uint32)
                    out = [dict(bucket=len(index), block=block, lengths=_pack(lengths), places=_pack(whole), n=len(whole), words=None)]
                held = pa.ListArray.from_arrays(pa.array([0, len(rows)] + [len(rows)] * (len(out) - 1), pa.int32()), rows)
                columns = {k: pa.array([o[k] for o in out], schema.field(k).type) for k in out[0]}
                columns["rows"] = held.cast(schema.field("rows").type)
                yield pa.RecordBatch.from_arrays([columns[f.name] for f in schema], schema=schema)
    return split


def _encode_words(ranks, schema: pa.Schema):
    """Replace the words of each piece by their token ids; ``lengths`` then holds ids per word."""

    def encode(batches):
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        known: dict[bytes, list[int]] = {}  # of the bucket at hand
        bucket = None
        for batch in batches:
            lengths, coded = batch.column("lengths").to_pylist(), []
            for i, (words, own) in enumerate(zip(batch.column("words").to_pylist(), batch.column("bucket").to_pylist())):
                found = []
                if own != bucket:
                    bucket = own
                    known.clear()
                for word in words.split(_END):
                    if (ids := known.get(word)) is None:
                        if len(known) >= MOST_REMEMBERED:
                            known.clear()
                        ids = known[word] = encoding.encode_ordinary(word.decode())
                    found.append(ids)
                lengths[i] = _pack(np.fromiter(map(len, found), np.uint32, len(found)))
                coded.append(_pack(np.array([x for ids in found for x in ids], np.uint32)))
            columns = {f.name: batch.column(f.name) for f in schema}
            columns |= {"lengths": pa.array(lengths, pa.binary()), "words": pa.array(coded, pa.binary())}
            yield pa.RecordBatch.from_arrays([columns[f.name] for f in schema], schema=schema)
    return encode


def _assemble(schema: pa.Schema):
    def assemble(words: pa.Table, texts: pa.Table) -> pa.Table:
        places, sizes, flat = [], [], []
        for data, n, ids, lengths in zip(*(words.column(c).to_pylist() for c in ("places", "n", "words", "lengths"))):
            places.append(np.cumsum(_unpack(data, n), dtype=np.uint32))
            sizes.append(_unpack(lengths, n))
            flat.append(_unpack(ids, int(sizes[-1].sum())))
        if len(texts) != 1 or sum(map(len, places)) != texts.column("bucket")[0].as_py():
            raise ValueError("the documents came in another order when read again; write them to a table first")
        rows = texts.column("rows").combine_chunks().flatten()
        lengths, sequence = texts.column("lengths")[0].as_py(), _unpack(texts.column("places")[0].as_py(), texts.column("n")[0].as_py())
        place, size, flat = (np.concatenate(x).astype(np.int32) for x in (places, sizes, flat))
        starts = np.empty_like(place)
        width = np.empty_like(place)
        starts[place], width[place] = np.cumsum(size, dtype=np.int32) - size, size
        here = width[sequence]
        ends = np.cumsum(here, dtype=np.int32)
        at = np.repeat(starts[sequence] - ends + here, here)
        at += np.arange(len(at), dtype=np.int32)
        ids = flat[at]
        words_upto = np.cumsum(_unpack(lengths, len(rows)), dtype=np.int32)
        offsets = np.r_[0, np.r_[0, ends][words_upto]].astype(np.int32)
        columns = {"row": rows, "token_ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))}
        return pa.table([columns[f.name].cast(f.type) for f in schema], schema=schema)
    return assemble


def encode(docs: DataFrame, rank_file: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with ``token_ids`` in place of ``text``: the whole text's tokens, no special ones.

    The ids are those of encoding each match of ``SPLIT_PATTERN`` by the ranks. A null or empty
    text has no tokens. Repeated rows, null ids and any other columns pass through; an input
    column named ``token_ids`` is replaced. ``docs`` is read twice, which saves shuffling the texts'
    word places twice; rows that come in another order the second time raise an error.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file))
    others = [c for c in docs.columns if c not in ("text", "token_ids")]
    packed = docs.select(F.struct(*others, F.lit(0).alias("_")).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    row_type = packed.schema["row"].dataType
    pieces = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("block", T.StringType()),
                           T.StructField("rows", T.ArrayType(row_type)), T.StructField("lengths", T.BinaryType()),
                           T.StructField("places", T.BinaryType()), T.StructField("n", T.LongType()), T.StructField("words", T.BinaryType())])
    result = T.StructType([T.StructField("row", row_type), T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    texts, words = (packed.mapInArrow(_split_words(block_chars, to_arrow_schema(pieces), w), pieces) for w in (False, True))
    coded = words.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_encode_words(ranks, to_arrow_schema(pieces)), pieces)
    done = coded.groupBy("block").cogroup(texts.groupBy("block")).applyInArrow(_assemble(to_arrow_schema(result)), result)
    return done.select(*[F.col("row")[c].alias(c) for c in others], "token_ids")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` plus ``decoded``: the bytes that its ``token_ids`` stand for (null ids: no bytes).

    All ids of a batch are joined with the table of token bytes at once, by position, and the joined
    bytes are cut where rows end. An id outside the table raises an error.
    """
    spark = encoded.sparkSession
    tokens = {rank: token for token, rank in read_ranks(rank_file).items()}
    table = spark.sparkContext.broadcast(pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.large_binary()))

    @F.arrow_udf("binary")
    def to_bytes(ids: pa.Array) -> pa.Array:
        joined = table.value.take(ids.flatten())
        if joined.null_count:
            raise ValueError("token id without an entry in the rank file")
        ends = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:] if len(joined) else np.zeros(1, np.int64)
        upto = np.r_[0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]
        offsets = ends[upto].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), joined.buffers()[2]])

    return encoded.withColumn("decoded", to_bytes("token_ids"))
