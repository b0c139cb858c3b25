"""Removal of benchmark passages from training documents with a generalised suffix automaton.

All test items share one automaton of word sequences. A document's words stream
through it, and the length of the longest run that also occurs in some item is
known at every word. Where that run holds a whole window of an item, the words
are hits. Streaming is entered only near places where three words of an item
stand together, which every window must show at a regular distance. Where the
items are too many for one automaton, the documents meet them part by part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.llm.hashing import texts_of
from termrank.llm.scratch import Scratch
from termrank.sources.tables import read_table

WINDOW_WORDS = 13
# A document counts as contaminated when at least one word in this many is a hit.
COVERAGE = 20
# Every task holds an automaton, so one is made for each part of the test items with this many bytes of text.
MAX_ITEM_BYTES = 32 << 20

# Words are runs of digits, letters and all characters beyond ASCII; A-Z count as a-z.
_NORMAL = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """The normalized words of a UTF-8 text."""
    return (text or b"").translate(_NORMAL).split()


@dataclass
class ItemAutomaton:
    """A suffix automaton over the words of several items, with the items of each window."""

    window: int = WINDOW_WORDS
    next: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    items: dict[tuple[bytes, ...], set[str]] = field(default_factory=dict)
    sizes: list[int] = field(default_factory=list)
    anchors: set[tuple[bytes, ...]] = field(default_factory=set)

    @classmethod
    def build(cls, items: Iterable[tuple[str, bytes | None]], window: int = WINDOW_WORDS) -> "ItemAutomaton":
        """From pairs of id and text; an item of fewer words than the window is one window by itself."""
        self, texts = cls(window), []
        for item_id, text in items:
            if words := words_of(text):
                texts.append(words)
                size = min(window, len(words))
                for i in range(len(words) - size + 1):
                    self.items.setdefault(tuple(words[i : i + size]), set()).add(item_id)
                state = 0
                for word in words:
                    state = self._extend(state, word)
        self.sizes = sorted({len(w) for w in self.items})
        if self.sizes:
            size = self.anchor_words
            self.anchors = {tuple(words[i : i + size]) for words in texts for i in range(len(words) - size + 1)}
        return self

    @property
    def anchor_words(self) -> int:
        return min(3, self.sizes[0])

    def _copy(self, state: int, length: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        return len(self.next) - 1

    def _redirect(self, state: int, word: bytes) -> int:
        """The state for ``state`` followed by ``word``, split off where it also stands for longer runs."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._copy(target, self.length[state] + 1)
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._redirect(last, word)
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        new, state = len(self.next) - 1, last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._redirect(state, word)
        return new

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Disjoint word spans (end exclusive) inside windows of items, and the ids of these items."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        if not self.sizes:
            return spans, found
        size = self.anchor_words
        stride = self.sizes[0] - size + 1
        anchors, at = self.anchors, 0
        while at <= len(words) - size:
            if tuple(words[at : at + size]) not in anchors:
                at += stride
                continue
            end = self._follow(words, max(0, at + size - self.sizes[-1]), at + size, spans, found)
            at = max(at + 1, end - size + 1)
            at += -at % stride
        return _merged(spans), found

    def _follow(self, words: list[bytes], start: int, least: int, spans: list[tuple[int, int]], found: set[str]) -> int:
        """Track the longest match from ``start`` on, past ``least``, until it is shorter than an anchor."""
        state, length, size = 0, 0, self.anchor_words
        for at in range(start, len(words)):
            word = words[at]
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            elif not state:
                length = 0
            for run in self.sizes:
                if run > length:
                    break
                if ids := self.items.get(tuple(words[at + 1 - run : at + 1])):
                    spans.append((at + 1 - run, at + 1))
                    found |= ids
            if at + 1 >= least and length < size:
                return at + 1
        return len(words)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _parts(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, bytes]]]:
    """The items' ids and texts, at most MAX_ITEM_BYTES of text at a time unless one item has more; one empty part if there are none."""
    part, size = [], 0
    for item_id, text in items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col(text_col).cast("binary")).toLocalIterator():
        text = bytes(text or b"")
        if part and size + len(text) > MAX_ITEM_BYTES:
            yield part
            part, size = [], 0
        part.append((item_id, text))
        size += len(text)
    yield part


def _hits(automaton: ItemAutomaton, batch: pa.RecordBatch, text_col: str) -> Iterator[tuple[bytes, int, list[tuple[int, int]], set[str]]]:
    """Each text with its number of words, and its hit spans and item ids united with those of earlier parts."""
    earlier = zip(batch.column("_spans").to_pylist(), batch.column("_ids").to_pylist())
    for text, (spans, ids) in zip(texts_of(batch.column(text_col).cast(pa.binary())), earlier):
        words = words_of(raw := text.tobytes())
        more, found = automaton.find(words)
        yield raw, len(words), _merged([*map(tuple, spans or ()), *more]), found.union(ids or ())


def _before_last_part(docs: DataFrame, text_col: str, parts: Iterator[list[tuple[str, bytes]]], window: int) -> tuple[DataFrame, Broadcast]:
    """``docs`` with the hits of all parts but the last in ``_spans`` and ``_ids``, and the automaton of the last.

    The documents are stored after each part, so a task never holds two automata.
    """
    context, scratch = docs.sparkSession.sparkContext, Scratch(docs.sparkSession, "test-items")
    marked = docs.withColumns({"_spans": F.lit(None).cast("array<array<int>>"), "_ids": F.lit(None).cast("array<string>")})
    shared = context.broadcast(ItemAutomaton.build(next(parts), window))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            found = [(spans, sorted(ids)) for _, _, spans, ids in _hits(automaton, batch, text_col)]
            for name, values in zip(("_spans", "_ids"), zip(*found) if found else ((), ())):
                at = batch.schema.get_field_index(name)
                batch = batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))
            yield batch

    for at, part in enumerate(parts):
        marked = scratch.store(marked.mapInArrow(mark, marked.schema), f"part-{at}")
        if at:
            scratch.drop(f"part-{at - 1}")
        shared.unpersist()
        shared = context.broadcast(ItemAutomaton.build(part, window))
    return marked, shared


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_hit, items``: words of each document, those inside item windows, and the ids of these items.

    A NULL or empty text has no words; an item without words matches nothing.
    One row is returned for each row of ``docs``, repeated and NULL ids included.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("_text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    marked, shared = _before_last_part(texts, "_text", _parts(items, item_id_col, item_text_col), window)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            n_words, n_hit, ids = [], [], []
            for _, n, spans, found in _hits(automaton, batch, "_text"):
                n_words.append(n)
                n_hit.append(sum(end - start for start, end in spans))
                ids.append(sorted(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(ids, pa.list_(pa.string()))],
                ["doc_id", "n_words", "n_hit", "items"])

    return marked.mapInArrow(scan, f"doc_id {id_type}, n_words long, n_hit long, items array<string>")


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the given word spans; what stands between the words of a span goes too."""
    plain = np.frombuffer(text.translate(_NORMAL), dtype=np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], plain, [False]))))
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : edges[2 * start]])
        at = int(edges[2 * end - 1])
    return b"".join(kept) + text[at:]


def decontaminate(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text", window: int = WINDOW_WORDS, coverage: int = COVERAGE) -> DataFrame:
    """``docs`` without benchmark passages, all columns kept.

    A document with one hit word in ``coverage`` or more is removed; from others
    the matching spans are cut. Texts without a hit, NULL ones too, stay as they are.
    """
    marked, shared = _before_last_part(docs, text_col, _parts(items, item_id_col, item_text_col), window)
    columns = docs.columns

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            column, keep, changed = batch.column(at), [], {}
            for i, (raw, n_words, spans, _) in enumerate(_hits(automaton, batch, text_col)):
                hit = sum(end - start for start, end in spans)
                keep.append(not hit or coverage * hit < n_words)
                if hit and keep[-1]:
                    changed[i] = _without(raw, spans).decode()
            if changed:
                column = pa.array([changed.get(i, old) for i, old in enumerate(column.to_pylist())], column.type)
            yield batch.set_column(at, batch.schema.field(at), column).select(columns).filter(pa.array(keep, pa.bool_()))

    return marked.mapInArrow(clean, docs.schema)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark hits of every document in the ``documents`` table against the items of ``benchmark``."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * COVERAGE >= F.col("n_words"))).alias("contaminated"))
