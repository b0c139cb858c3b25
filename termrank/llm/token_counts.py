"""Token counts that follow edits without encoding the whole text again.

A tokenizer splits a text into pieces before it encodes each one by itself. The
pieces of a document are kept in leaves of a few dozen, with their characters and
tokens summed in a tree. An edit re-encodes the leaves it touches and those
next to them, up to the first leaf that starts at a piece again, and corrects
the sums above. The leaves are stored beside the text (``token_trees``), so that
later edits (``edit_trees``) encode nothing else, in this run or another.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from termrank.llm.scratch import Scratch
from termrank.sources.tables import read_table

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECES = regex.compile(PATTERN)
LEAF_PIECES = 64
# The end of a piece depends on this many characters behind it.
CONTEXT = 2
# Pieces whose counts a task remembers.
REMEMBERED = 500_000

EDIT = StructType([StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("text", StringType())])
# A text's tree as stored.
_TREE = "n_tokens long, leaf_chars array<int>, leaf_tokens array<int>"


class PieceCounter:
    """Tokens of single pieces, with those seen before remembered."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.known: dict[str, int] = {}

    def count(self, pieces: Sequence[str]) -> int:
        known = self.known
        try:
            return sum([known[piece] for piece in pieces])
        except KeyError:
            if len(known) > REMEMBERED:
                known.clear()
            for piece in pieces:
                if piece not in known:
                    known[piece] = len(self.encoding.encode_ordinary(piece))
            return sum([known[piece] for piece in pieces])


class TokenTree:
    """The token count of a text under edits; ``leaves`` are the characters and tokens of one whose leaves were kept."""

    def __init__(self, text: str, counter: PieceCounter, leaves: Sequence[tuple[int, int]] | None = None):
        self.text, self.counter, self.encoded = text, counter, 0
        self._build(self._leaves(_PIECES.findall(text)) if leaves is None else leaves)

    def _leaves(self, pieces: list[str]) -> list[tuple[int, int]]:
        parts = (pieces[i:i + LEAF_PIECES] for i in range(0, len(pieces), LEAF_PIECES))
        return [(sum(map(len, part)), self.counter.count(part)) for part in parts]

    def _build(self, leaves: Sequence[tuple[int, int]]) -> None:
        self.width = 1 << max(len(leaves) - 1, 0).bit_length()
        self.sums = [(0, 0)] * self.width + list(leaves) + [(0, 0)] * (self.width - len(leaves))
        self._add_up(range(self.width - 1, 0, -1))

    def _add_up(self, nodes: Iterable[int]) -> None:
        for node in nodes:
            (a, b), (c, d) = self.sums[2 * node], self.sums[2 * node + 1]
            self.sums[node] = a + c, b + d

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where it starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= start + self.sums[node][0]:
                start += self.sums[node][0]
                node += 1
        return node - self.width, start

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    @property
    def leaves(self) -> list[tuple[int, int]]:
        return [leaf for leaf in self.sums[self.width:] if leaf[0]]

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in the place of the characters from ``start`` to ``end`` (exclusive)."""
        self.edit([(start, end, new)])

    def edit(self, edits: Iterable[tuple[int, int, str]]) -> None:
        """Apply replacements of ranges of the present text in one pass over it.

        Ranges are cut to the text and to what earlier ones leave of it.
        """
        changes, parts, at = [], [], 0
        for start, end, new in sorted(edits, key=lambda edit: edit[:2]):
            start = min(max(start, at), len(self.text))
            end = min(max(end, start), len(self.text))
            parts += self.text[at:start], new
            changes.append((start, end, len(new) - (end - start)))
            at = end
        self.text = "".join([*parts, self.text[at:]])
        self._put(self._encode_again(changes))

    def _encode_again(self, changes: list[tuple[int, int, int]]) -> list[tuple[int, int, list[tuple[int, int]]]]:
        """New leaves for the ranges of leaves that the changes (start, end, growth) reach.

        Behind a change, the old leaves hold again from the first one that starts
        where a piece of the new text does.
        """
        done, shift, last, border = 0, 0, 0, 0
        out = []
        while done < len(changes):
            first, start = max(self._leaf_at(max(0, changes[done][0] - CONTEXT)), (last, border))
            last, border, place = first, start, start + shift
            end, shift, done = changes[done][1], shift + changes[done][2], done + 1
            pieces, began = [], place
            for piece in _PIECES.finditer(self.text, place):
                while done < len(changes) and changes[done][0] + shift < place:
                    end, shift, done = changes[done][1], shift + changes[done][2], done + 1
                if place - shift >= end:
                    while border < place - shift:
                        border += self.sums[self.width + last][0]
                        last += 1
                    if border == place - shift and last < self.width:
                        break
                pieces.append(piece[0])
                place = piece.end()
            else:
                last, done = self.width, len(changes)
            self.encoded += place - began
            out.append((first, last, self._leaves(pieces)))
        return out

    def _put(self, ranges: list[tuple[int, int, list[tuple[int, int]]]]) -> None:
        """Set the leaves of each range, correcting only the sums above them unless a range needs more room."""
        if any(len(leaves) > last - first for first, last, leaves in ranges):
            old, at, every = self.sums[self.width:], 0, []
            for first, last, leaves in ranges:
                every += old[at:first] + leaves
                at = last
            self._build([leaf for leaf in every + old[at:] if leaf[0]])
            return
        touched: set[int] = set()
        for first, last, leaves in ranges:
            self.sums[self.width + first:self.width + last] = leaves + [(0, 0)] * (last - first - len(leaves))
            touched.update(range((self.width + first) // 2, (self.width + last - 1) // 2 + 1))
        while touched - {0}:
            self._add_up(touched)
            touched = {node // 2 for node in touched if node > 1}


def read_ranks(path: str | None = None) -> bytes:
    """A tokenizer's rank file; by default the byte-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def _with_columns(batch: pa.RecordBatch, values: dict[str, pa.Array], names: Sequence[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([values[name] if name in values else batch.column(name) for name in names], names)


def _schema(given: DataFrame, added: str) -> StructType:
    new = StructType.fromDDL(added)
    return StructType([field for field in given.schema if field.name not in new.names] + new.fields)


def token_trees(docs: DataFrame, ranks: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and the leaves of every text's tree: ``leaf_chars, leaf_tokens``.

    Store the result to edit it later. Columns of these names are replaced. A
    NULL text is empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    schema = _schema(docs, _TREE)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for batch in batches:
            trees = [TokenTree(text.as_py() or "", counter) for text in batch.column(text_col)]
            yield _with_columns(batch, _tree_columns([(tree.tokens, tree.leaves) for tree in trees]), schema.names)

    return docs.mapInArrow(build, schema)


def _tree_columns(trees: list[tuple[int, list[tuple[int, int]]]]) -> dict[str, pa.Array]:
    sizes = pa.list_(pa.int32())
    return {"n_tokens": pa.array([tokens for tokens, _ in trees], pa.int64()),
            "leaf_chars": pa.array([[chars for chars, _ in leaves] for _, leaves in trees], sizes),
            "leaf_tokens": pa.array([[tokens for _, tokens in leaves] for _, leaves in trees], sizes)}


def edit_trees(trees: DataFrame, ranks: bytes, text_col: str = "text", edits_col: str = "edits") -> DataFrame:
    """The table of ``token_trees`` after edits: texts, leaves and ``n_tokens`` are those of the edited texts.

    ``edits_col`` lists replacements of character ranges of the text that do not
    overlap; it is dropped. Added are ``n_tokens_before, n_edits`` and
    ``n_chars_encoded``, the characters encoded for the edits. A NULL text is
    empty and stays NULL without edits, a NULL list has no edits, a NULL edit or
    one without a start or end changes nothing, a NULL replacement deletes.
    """
    shared = trees.sparkSession.sparkContext.broadcast(ranks)
    schema = _schema(trees.drop(edits_col), f"{_TREE}, n_tokens_before long, n_edits long, n_chars_encoded long")

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for batch in batches:
            texts, after, told = [], [], []
            columns = (batch.column(name) for name in (text_col, "leaf_chars", "leaf_tokens", edits_col))
            for text, chars, tokens, edits in zip(*columns):
                text = text.as_py()
                tree = TokenTree(text or "", counter, list(zip(chars.as_py(), tokens.as_py())))
                before = tree.tokens
                changes = [(e["start"], e["end"], e["text"] or "") for e in edits.as_py() or []
                           if e and e["start"] is not None and e["end"] is not None]
                if changes:
                    tree.edit(changes)
                    text = tree.text
                texts.append(text)
                after.append((tree.tokens, tree.leaves))
                told.append((before, len(changes), tree.encoded))
            counts = (pa.array(column, pa.int64()) for column in (zip(*told) if told else [()] * 3))
            yield _with_columns(batch, {text_col: pa.array(texts, batch.column(text_col).type), **_tree_columns(after),
                                        **dict(zip(("n_tokens_before", "n_edits", "n_chars_encoded"), counts))}, schema.names)

    return trees.mapInArrow(change, schema)


def _counts(edited: DataFrame) -> DataFrame:
    return edited.select("doc_id", F.col("n_tokens_before").alias("n_tokens"), "n_edits", F.col("n_tokens").alias("n_tokens_edited"), "n_chars_encoded")


def count_tokens(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", edits_col: str = "edits") -> DataFrame:
    """``doc_id, n_tokens, n_edits, n_tokens_edited, n_chars_encoded`` for every row of ``docs``, keeping no trees.

    Edits and NULLs are treated as by ``edit_trees``.
    """
    given = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(edits_col).alias("edits"))
    return _counts(edit_trees(token_trees(given, ranks), ranks))


def repeated_lines(text: str | None) -> list[dict]:
    """Edits that delete every line that holds a word and equals an earlier one."""
    edits, seen, at = [], set(), 0
    for line in (text or "").split("\n"):
        if line in seen and line.strip():
            edits.append({"start": max(at - 1, 0), "end": at + len(line), "text": ""})
        seen.add(line)
        at += len(line) + 1
    return edits


@F.pandas_udf(ArrayType(EDIT))
def _repeated_lines(texts: pd.Series) -> pd.Series:
    return texts.map(repeated_lines)


def token_counts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document in the ``documents`` table, before and after its repeated lines are deleted.

    The texts are encoded once and stored with their trees; the edits then work on what is stored.
    """
    scratch, ranks = Scratch(spark, "token-trees"), read_ranks()
    trees = scratch.store(token_trees(read_table(spark, folder, "documents").select("doc_id", "text"), ranks), "trees")
    counts = scratch.store(_counts(edit_trees(trees.withColumn("edits", _repeated_lines("text")), ranks)), "counts")
    scratch.drop("trees")
    return counts
