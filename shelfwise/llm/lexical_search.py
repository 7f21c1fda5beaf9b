"""Ranked search by words: the best documents of a corpus for each text of a query set.

Every block of documents gets one impact list per query term, best score first. Lists are read by the
Best Position Algorithm: it goes straight to the first place of each list that it has not seen, looks
the document found there up in all other lists, and remembers those places as seen too. The scores at
the ends of the unbroken seen stretches then bound every document not yet seen, and the search stops as
soon as the last wanted score lies above that bound. Blocks only pass on their best documents.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WANTED = 10
BLOCK_POSTINGS = 2_000_000
ITEMS_PER_PASS = 5_000  # bounds what is broadcast; more items take further passes over the documents
FIRST_STEP = 16

# Terms are runs of ASCII letters, digits and all other characters from U+0080 on; only A-Z are folded.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"))


def terms_of(text: bytes | None) -> list[bytes]:
    return text.translate(_FOLD).split() if text else []


class Vocabulary(dict):
    """Term numbers; terms outside the query set are -1."""

    def __missing__(self, term):
        return -1

    def counts(self, terms: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The query terms among ``terms``, and how often each occurs."""
        ids = np.fromiter(map(self.__getitem__, terms), np.int64, len(terms))
        return np.unique(ids[ids >= 0], return_counts=True)


@dataclass(frozen=True)
class Weights:
    """What scores need to know of the whole corpus."""

    documents: int
    terms: int
    term: np.ndarray

    def length_part(self, n: int) -> int:
        return 10 + 90 * n * self.documents // self.terms


class ImpactLists:
    """A block's documents by term, best score first, with direct access by document."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((doc, -impact, term))
        self.doc, self.impact, self.n_docs = doc[order], impact[order], n_docs
        self.start = np.searchsorted(term[order], np.arange(n_terms + 1))
        key = term[order] * n_docs + self.doc
        self.place = np.argsort(key)
        self.key = key[self.place]

    def places(self, terms: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each document stands in each term's list, and whether it is there at all."""
        wanted = terms[:, None] * self.n_docs + docs
        at = np.minimum(np.searchsorted(self.key, wanted), len(self.key) - 1)
        return self.place[at], self.key[at] == wanted

    def search(self, terms: np.ndarray, k: int, earlier: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores, among them the best ``k`` unless ``earlier`` scores beat them."""
        start, end = self.start[terms], self.start[terms + 1]
        terms, best, end = terms[start < end], start[start < end], end[start < end]
        seen, known = np.zeros(len(self.doc), bool), np.zeros(self.n_docs, bool)
        found, scores, step = [np.zeros(0, np.int64)], [np.array(earlier, np.int64)], FIRST_STEP
        while (open_ := best < end).any():
            at = best[:, None] + np.arange(step)
            docs = np.unique(self.doc[at[at < end[:, None]]])
            docs = docs[~known[docs]]
            place, there = self.places(terms, docs)
            seen[place[there]] = known[docs] = True
            found.append(docs)
            scores.append(np.where(there, self.impact[place], 0).sum(0))
            for i in np.flatnonzero(open_):
                gap = seen[best[i]:end[i]].argmin()
                best[i] = end[i] if seen[best[i] + gap] else best[i] + gap
            bound = self.impact[best[best < end] - 1].sum()
            every = np.concatenate(scores)
            if len(every) >= k and np.partition(every, -k)[-k] > bound:
                break
            step *= 2
        return np.concatenate(found), np.concatenate(scores)[len(earlier):]


def _corpus_counts(vocabulary):
    """Per task: documents holding each query term; terms -1 and -2 carry the documents and all terms."""

    def count(batches):
        held, documents, total = np.zeros(len(vocabulary.value), np.int64), 0, 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                terms = terms_of(text)
                held[vocabulary.value.counts(terms)[0]] += 1
                documents, total = documents + bool(terms), total + len(terms)
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"term": np.r_[at, -1, -2], "n": np.r_[held[at], documents, total]})
    return count


def _best_per_task(shared, k: int, schema: pa.Schema):
    """The best ``k`` documents of a task's rows for each item, block by block."""

    def blocks(batches):
        vocabulary, weights, _ = shared.value
        ids, parts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                terms = terms_of(text)
                term, tf = vocabulary.counts(terms)
                if len(term):
                    impact = weights.term[term] * (1_000_000_000 * tf // (1000 * tf + 8 * weights.length_part(len(terms))))
                    parts.append((term, np.full(len(term), len(ids)), impact))
                    ids.append(doc_id)
                    held += len(term)
                if held >= BLOCK_POSTINGS:
                    yield ids, parts
                    ids, parts, held = [], [], 0
        if ids:
            yield ids, parts

    def best(batches):
        vocabulary, _, items = shared.value
        top: list[list[tuple]] = [[] for _ in items]
        for ids, parts in blocks(batches):
            term, doc, impact = map(np.concatenate, zip(*parts))
            above = impact > 0
            if not above.any():
                continue
            lists = ImpactLists(term[above], doc[above], impact[above], len(vocabulary), len(ids))
            for i, (_, terms) in enumerate(items):
                docs, scores = lists.search(terms, k, [-row[0] for row in top[i]])
                if len(docs) > k:
                    near = scores >= np.partition(scores, -k)[-k]
                    docs, scores = docs[near], scores[near]
                top[i] = heapq.nsmallest(k, top[i] + [(-s, ids[d] is None, ids[d]) for d, s in zip(docs.tolist(), scores.tolist())])
        rows = [(i, row[2], -row[0]) for i, found in enumerate(top) for row in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], f.type) for c, f in enumerate(schema)], schema=schema)
    return best


def _search(docs: DataFrame, items: list[tuple], item_type: T.DataType, k: int) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = docs.sparkSession
    vocabulary = Vocabulary()
    numbered = []
    for item, text in items:
        numbered.append((item, np.array(sorted({vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(text)}), np.int64)))
    counts = docs.select("text").mapInArrow(_corpus_counts(spark.sparkContext.broadcast(vocabulary)), "term long, n long")
    found = {r["term"]: r["n"] for r in counts.groupBy("term").agg(F.sum("n").alias("n")).collect()}  # one row per query term
    n = found[-1] if found else 0
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * found.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
    weights = Weights(n, max(1, found.get(-2, 0)), weight)
    schema = T.StructType([T.StructField("item", T.IntegerType()), docs.schema["doc_id"], T.StructField("score", T.LongType())])
    shared = spark.sparkContext.broadcast((vocabulary, weights, numbered))
    best = docs.mapInArrow(_best_per_task(shared, k, to_arrow_schema(schema)), schema)
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], T.StructType([
        T.StructField("item", T.IntegerType()), T.StructField("item_id", item_type)]))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = WANTED, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the best ``k`` rows of ``docs`` for each row of ``items(item_id, text)``.

    Whole texts are searched; a score adds up the item's terms, each once, and weighs rare terms and
    short documents higher. Only scores above 0 count, so an item may have fewer rows, and an item
    without terms or matches has none. Equal scores go by ascending ``doc_id``, null ids last. Null
    texts have no terms. Repeated documents are ranked one by one; repeated items are searched
    separately and give their rows each. Empty tables give an empty result.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    items = items.select("item_id", F.col("text").cast("binary").alias("text"))
    passes = max(1, math.ceil(items.count() / items_per_pass))
    dealt: Column = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    result = None
    for number in range(passes):
        found = _search(docs, [tuple(r) for r in items.where(dealt == number).collect()], items.schema["item_id"].dataType, k)
        result = found if result is None else result.unionByName(found)
    return result
