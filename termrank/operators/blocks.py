"""First documents of many requests, found block by block.

Requests times matching documents grow with the square of a corpus and its load.
So their scores are never rows of a shuffle. Documents are dealt to blocks of
bounded size, each request visits every block, and only its best documents of a
block leave the task. The best of these are the best of all.

Terms are numbered first, so that tasks compare numbers whatever a term is. In a
block all documents come before the requests, which pass through as a stream.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termrank.functions.ranking import SCORE_DECIMALS
from termrank.operators.index import for_known_join
from termrank.session import stored

# A request's k when it wants every document.
ALL = 2**31 - 1
# Answers a task gathers before it passes them on.
FULL = 500_000
# Weights of documents a task holds at most (some 16 bytes each), and those that are worth a task of their own.
MOST_VALUES = 8_000_000
LEAST_VALUES = 200_000
# The same where every document of a request is wanted, which is far more work for each weight.
LEAST_VALUES_FOR_ALL = 2_000
# Sums of products a task holds at once (8 bytes each).
SUMS = 4_000_000


def _flat(lists: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The elements of all arrays of a column, and where each array ends among them (from 0)."""
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks)
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


class _Block:
    """Documents in the order of their ids, with the places of every term."""

    def __init__(self, batches: list[pa.RecordBatch]):
        docs = pa.Table.from_batches(batches)
        self.ids = pa.concat_arrays(docs["doc_id"].chunks)
        terms, ends = _flat(docs["terms"])
        order = np.argsort(terms, kind="stable")
        self.doc = np.repeat(np.arange(len(docs), dtype=np.int32), np.diff(ends))[order]
        self.value = _flat(docs["amounts"])[0][order]
        self.terms, starts = np.unique(terms[order], return_index=True)
        self.starts = np.append(starts, len(terms))
        norms = _flat(docs["norms"])[0].astype(float).reshape(len(docs), -1).T
        self.norms = np.where(norms > 0, norms, np.inf)
        self.sums = np.zeros(len(docs))
        self.family = pa.concat_arrays(docs["family"].chunks).dictionary_encode().indices.to_numpy() if "family" in docs.column_names else None

    def best(self, spans: list[tuple[int, int, float]], norm: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``k`` documents, no two of one family, and their scores for terms given by their places and weights."""
        for start, end, weight in spans:
            self.sums[self.doc[start:end]] += self.value[start:end] * weight
        found = np.concatenate([self.doc[start:end] for start, end, _ in spans]) if len(spans) > 1 else self.doc[spans[0][0]:spans[0][1]]
        scores = self.sums[found] / self.norms[norm][found]
        self.sums[found] = 0.0
        # A document is found once for each of its terms, so its k best stand among the first k times the number of terms.
        most = k * len(spans)
        if len(found) > most and self.family is None:
            near = scores >= np.partition(scores, len(found) - most)[len(found) - most] - 2 * 10.0**-SCORE_DECIMALS
            found, scores = found[near], scores[near]
        if len(spans) > 1:
            found, first = np.unique(found, return_index=True)
            scores = scores[first]
        if k >= len(scores) and self.family is None:
            first = np.arange(len(scores))
        else:
            first = np.argsort(-np.round(scores, SCORE_DECIMALS), kind="stable")
            if self.family is not None:
                first = first[np.sort(np.unique(self.family[found[first]], return_index=True)[1])]
            first = first[:k]
        first = first[scores[first] != 0]
        return found[first], scores[first]


def _answers(batches: Iterator[pa.RecordBatch], answer: Callable) -> Iterator[pa.RecordBatch]:
    """What ``answer`` finds in each block for its requests; a block's documents come first, by id."""
    number, waiting, block = None, [], None
    for batch in batches:
        numbers = batch["block"].to_numpy()
        asks = batch["is_request"].to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
        for start, end in zip([0, *edges], [*edges, len(numbers)]):
            part = batch.slice(start, end - start)
            if not part.num_rows:
                continue
            if numbers[start] != number:
                number, waiting, block = numbers[start], [], None
            if not asks[start]:
                waiting.append(part)
            elif waiting or block:
                block, waiting = block or _Block(waiting), []
                yield from answer(block, part)


def _answer(block: _Block, requests: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    terms, ends = _flat(requests["terms"])
    weights = _flat(requests["amounts"])[0].tolist()
    at = np.searchsorted(block.terms, terms)
    held = np.flatnonzero(np.append(block.terms, -1)[at] == terms)
    starts, stops = block.starts[at[held]].tolist(), block.starts[at[held] + 1].tolist()
    of_request = np.searchsorted(held, ends).tolist()
    norms, ks = requests["norm_no"].to_pylist(), requests["k"].to_pylist()
    held = held.tolist()
    rows, docs, scores, n = [], [], [], 0
    for row in range(requests.num_rows):
        spans = [(starts[i], stops[i], weights[held[i]]) for i in range(of_request[row], of_request[row + 1])]
        if spans and ks[row] > 0:
            found, score = block.best(spans, norms[row], ks[row])
            rows.append(np.full(len(found), row))
            docs.append(found)
            scores.append(score)
            n += len(found)
        if n and (n >= FULL or row == requests.num_rows - 1):
            yield pa.RecordBatch.from_arrays([
                requests["query_id"].take(pa.array(np.concatenate(rows))), block.ids.take(pa.array(np.concatenate(docs))), pa.array(np.concatenate(scores)),
            ], ["query_id", "doc_id", "score"])
            rows, docs, scores, n = [], [], [], 0


def _reaching(block: _Block, requests: pa.RecordBatch, least: float) -> Iterator[pa.RecordBatch]:
    """All documents whose products with a request's weights add up to ``least`` or more."""
    terms, ends = _flat(requests["terms"])
    weights = _flat(requests["amounts"])[0]
    at = np.searchsorted(block.terms, terms)
    held = np.flatnonzero(np.append(block.terms, -1)[at] == terms)
    starts, weights = block.starts[at[held]], weights[held]
    sizes = block.starts[at[held] + 1] - starts
    of_request = np.searchsorted(held, ends)
    before = np.concatenate([[0], np.cumsum(sizes)])
    n_docs, n_rows, row = len(block.ids), requests.num_rows, 0
    while row < n_rows:
        # As many requests at once as their sums and products allow, but at least one.
        fit = np.searchsorted(before[of_request], before[of_request[row]] + SUMS, "right") - 1
        end = max(row + 1, min(row + SUMS // n_docs, fit, n_rows))
        first, last = of_request[row], of_request[end]
        size = sizes[first:last]
        place = np.repeat(starts[first:last] - before[first:last], size) + np.arange(before[first], before[last])
        asking = np.searchsorted(of_request, np.arange(first, last), "right") - 1 - row
        sums = np.bincount(np.repeat(asking * n_docs, size) + block.doc[place], block.value[place] * np.repeat(weights[first:last], size))
        found = np.flatnonzero(sums >= least)
        if len(found):
            yield pa.RecordBatch.from_arrays([
                requests["query_id"].take(pa.array(found // n_docs + row)), block.ids.take(pa.array(found % n_docs)), pa.array(sums[found]),
            ], ["query_id", "doc_id", "score"])
        row = end


def _met(vectors: DataFrame, asked: DataFrame, answer: Callable, least_values: int = LEAST_VALUES) -> DataFrame:
    """``query_id, doc_id, score``: what ``answer`` finds where every request visits every block of documents."""
    n_values = vectors.agg(F.sum(F.size("terms"))).first()[0] or 0
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(-(-n_values // MOST_VALUES), min(cores, -(-n_values // least_values)), 1)
    asked = asked.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("is_request"))
    together = "family" if "family" in vectors.columns else "doc_id"
    dealt = vectors.select("*", F.pmod(F.xxhash64(together), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("is_request"))
    rows = dealt.unionByName(asked, allowMissingColumns=True).repartitionById(blocks, F.col("block"))
    kind = lambda table, name: table.schema[name].dataType.simpleString()
    schema = f"query_id {kind(asked, 'query_id')}, doc_id {kind(vectors, 'doc_id')}, score double"
    return rows.sortWithinPartitions("block", "is_request", "doc_id").mapInArrow(partial(_answers, answer=answer), schema)


def _numbered(terms: DataFrame) -> DataFrame:
    """``term, _no``: a number for each term of ``terms``."""
    return for_known_join(stored(terms.select("term").distinct().select("term", F.monotonically_increasing_id().alias("_no")), "term-numbers"))


def sums_in_blocks(vectors: DataFrame, parts: DataFrame, least: float) -> DataFrame:
    """``query_id, doc_id, score``: where a part of one vector and a whole vector have a product of at least ``least``.

    Both tables hold ``doc_id, term, weight``; ``query_id`` is the document of the part.
    """
    numbers = _numbered(parts)
    lists = lambda rows, name: rows.select("doc_id", "term", "weight").join(numbers, "term").groupBy(F.col("doc_id").alias(name)).agg(
        F.collect_list(F.struct("_no", "weight")).alias("_held")).select(name, F.col("_held._no").alias("terms"), F.col("_held.weight").alias("amounts"))
    whole = stored(lists(vectors, "doc_id").withColumn("norms", F.array(F.lit(1.0))), "vectors")
    return _met(whole, lists(parts, "query_id"), partial(_reaching, least=least))


def best_in_blocks(values: DataFrame, terms: DataFrame, requests: DataFrame | None = None, norms: DataFrame | None = None,
                   families: DataFrame | None = None) -> DataFrame:
    """``query_id, doc_id, score``: a few documents for each request, its first ``k`` among them.

    ``values`` are TF-IDF rows (``doc_id, term, tfidf``, none below 0 unless all documents are asked for), ``terms`` the
    requests' ``query_id, term, query_weight``, ``requests`` their ``query_id, k``;
    without them every document with a score is returned.
    Scores are those of ``score_values``. ``norms`` (``doc_id, norms``) may give each
    document several norms, of which ``norm_no`` in ``requests`` picks one. With
    ``families`` (``doc_id, family``) only the first document of a family counts.
    """
    numbers = _numbered(terms)
    how = "left" if norms is None else "inner"
    # Rows without an asked term count for the norm only. Two lists of numbers take half the room of one list of pairs.
    held = lambda name: F.collect_list(F.when(F.col("_no").isNotNull() & (F.col("tfidf") != 0), F.col(name)))
    vectors = values.select("doc_id", "term", "tfidf").join(numbers, "term", how).groupBy("doc_id").agg(
        held("_no").alias("terms"), held("tfidf").alias("amounts"), F.array(F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf")))).alias("norms")).filter(F.size("terms") > 0)
    if norms is not None:
        vectors = vectors.drop("norms").join(for_known_join(stored(norms, "norms")), "doc_id")
    if families is not None:
        vectors = vectors.join(families.select("doc_id", "family"), "doc_id", "left").withColumn("family", F.coalesce("family", "doc_id"))
    vectors = stored(vectors, "vectors")

    asked = terms.join(numbers, "term").groupBy("query_id").agg(F.collect_list(F.struct("_no", F.col("query_weight").cast("double").alias("_weight"))).alias("_asked"))
    least_values = LEAST_VALUES if requests is not None else LEAST_VALUES_FOR_ALL
    if requests is None:
        requests = terms.select("query_id", F.lit(ALL).alias("k")).distinct()
    norm_no = F.col("norm_no") if "norm_no" in requests.columns else F.lit(0)
    asked = asked.join(requests.select("query_id", F.col("k").cast("int").alias("k"), norm_no.cast("int").alias("norm_no")).filter("k > 0"), "query_id")
    asked = asked.select("query_id", "k", "norm_no", F.col("_asked._no").alias("terms"), F.col("_asked._weight").alias("amounts"))
    return _met(vectors, asked, _answer, least_values)
