"""Which tokens of two tokenizers cover the same stretches of text.

Both tokenizers cut the same bytes. Where tokens of both end together, the text
falls into groups; within a group every token of one is linked to every token of
the other. The number of documents that hold a pair of tokens linked tells how
usual the pair is, as needed to carry embeddings from one vocabulary to another.

The groups of a batch of documents are found in lockstep: two vectors hold each
document's place among both its token sequences, and every step moves all
documents on by the token that ends first, or by both where they end together.
Long documents take part in several stretches, since a common end is one whatever
came before it. Documents leave the vectors when they are finished.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.llm.scratch import Scratch
from termrank.sources.tables import read_table

# Text that is aligned in one go.
PIECE_BYTES = 1 << 20
# Tokens of the first tokenizer that a stretch of a long document has.
STRETCH = 256
# Groups with more links than this are counted by distinct tokens, not link by link.
MANY_LINKS = 4096
# Words whose tokens a task remembers.
REMEMBERED = 300_000
# Pairs of tokens that are sent to every task: some 50 MB. Where the corpus has more, texts and pairs are joined by a shuffle.
SENT_PAIRS = 2_000_000
# Token ids fit in so many bits, as do the documents aligned in one go.
ID_BITS = 21

_ALIGNED = ("_row long, doc_id {}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "pairs array<long>, times array<long>")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevel:
    """A byte-level tokenizer from its JSON description, without special tokens."""

    def __init__(self, description: bytes):
        spec = json.loads(description)
        self.tokenizer = tokenizers.Tokenizer.from_str(json.dumps(spec | {"added_tokens": []}))
        of = byte_characters()
        names = self.tokenizer.get_vocab()
        self.bytes = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.bytes[i] = bytes(of[c] for c in name) if all(c in of for c in name) else name.encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class Pieces:
    """A sentencepiece model, which puts a space before every text."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode([text[1:] for text in texts], num_threads=1)


class Vocabulary:
    """The tokens of words, each encoded once.

    Neither tokenizer has tokens that reach over the start of a word, a single
    space between two visible characters. So words can be encoded by themselves.
    """

    def __init__(self, description: bytes, model: bytes):
        self.sides = ByteLevel(description), Pieces(model)
        self.sizes = [np.array([len(b) for b in side.bytes]) for side in self.sides]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.clean = np.zeros(0, dtype=bool)
        self.ids = [np.zeros(0, dtype=np.int32)] * 2
        self.ends = [np.zeros(1, dtype=np.int64)] * 2

    def _learn(self, words: list[str]) -> None:
        """Encode words that are new."""
        texts = [f" {word}" for word in words]
        wanted = [text.encode() for text in texts]
        clean = np.ones(len(words), dtype=bool)
        for at, side in enumerate(self.sides):
            found = side.encode(texts)
            ids = list(chain.from_iterable(found))
            if b"".join(map(side.bytes.__getitem__, ids)) != b"".join(wanted):
                clean &= [b"".join(map(side.bytes.__getitem__, own)) == text for own, text in zip(found, wanted)]
            self.ids[at] = np.concatenate([self.ids[at], np.array(ids, dtype=np.int32)])
            self.ends[at] = np.concatenate([self.ends[at], self.ends[at][-1] + np.cumsum([*map(len, found)])])
        self.clean = np.concatenate([self.clean, clean])
        self.known |= zip(words, range(len(self.known), len(self.known) + len(words)))

    def numbers(self, words: list[str]) -> np.ndarray:
        """The number of each word."""
        if len(self.known) > REMEMBERED:
            self.forget()
        new = set(words).difference(self.known)
        if new:
            self._learn(list(new))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def tokens(self, at: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One tokenizer's tokens of the words, and how many each word has."""
        starts, n = self.ends[at][words], self.ends[at][words + 1] - self.ends[at][words]
        return self.ids[at][np.repeat(starts - (np.cumsum(n) - n), n) + np.arange(n.sum())].astype(np.int64), n


def words_of(text: str) -> list[str]:
    """The text cut at every single space between two visible characters."""
    parts = text.split(" ")
    if "" not in parts and [*map(str.strip, parts)] == parts:
        return parts
    words = parts[:1]
    for part in parts[1:]:
        if not part or part[0].isspace() or not words[-1] or words[-1][-1].isspace():
            words[-1] += f" {part}"
        else:
            words.append(part)
    return words


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, last_a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either side lie before each common end.

    ``ends_a`` and ``ends_b`` are byte offsets over all documents in a row, and
    ``last_a`` counts the tokens of the first side up to each document's end.
    """
    first = np.concatenate(([0], last_a[:-1]))
    stretches = -(-(last_a - first) // STRETCH)
    nth = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    i = np.repeat(first, stretches) + nth * STRETCH
    stop = np.minimum(i + STRETCH, np.repeat(last_a, stretches))
    j = np.searchsorted(ends_b, np.concatenate(([0], ends_a))[i], side="right")
    ends_b = np.append(ends_b, ends_b[-1:] + 1)
    cuts_a, cuts_b = [], []
    while len(i):
        a, b = ends_a[i], ends_b[j]
        i, j = i + (a <= b), j + (b <= a)
        cut = a == b
        cuts_a.append(i[cut])
        cuts_b.append(j[cut])
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    return np.sort(np.concatenate(cuts_a)), np.sort(np.concatenate(cuts_b))


def _linked(docs: np.ndarray, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every document's linked pairs as ``document, a, b`` in one number, and how often each occurs."""
    n_a, n_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
    key = lambda doc, x, y: ((doc << ID_BITS | x) << ID_BITS) | y
    few = n_a * n_b <= MANY_LINKS
    partners = np.repeat(np.where(few, n_b, 0), n_a)
    of_a = np.repeat(np.arange(len(a)), partners)
    of_b = np.arange(len(of_a)) - np.repeat(np.cumsum(partners) - partners, partners) + np.repeat(np.repeat(cuts_b - n_b, n_a), partners)
    keys, times = np.unique(key(docs[of_a], a[of_a], b[of_b]), return_counts=True)
    if few.all():
        return keys, times
    found = [(keys, times)]
    for g in np.flatnonzero(~few):
        (x, n_x), (y, n_y) = (np.unique(ids[cut - n : cut], return_counts=True) for ids, cut, n in ((a, cuts_a[g], n_a[g]), (b, cuts_b[g], n_b[g])))
        found.append((key(docs[cuts_a[g] - 1], x[:, None], y[None]).ravel(), np.outer(n_x, n_y).ravel()))
    keys, times = map(np.concatenate, zip(*found))
    keys, where = np.unique(keys, return_inverse=True)
    total = np.zeros(len(keys), dtype=np.int64)
    np.add.at(total, where, times)
    return keys, total


def align(texts: list[str | None], vocabulary: Vocabulary) -> dict[str, list | np.ndarray | pa.Array]:
    """For each text its tokens, groups, links, the digest of its groups and its linked pairs with their times."""
    words = [words_of(text) if text else [] for text in texts]
    n_words = np.array([*map(len, words)], dtype=np.int64)
    numbers, of_text = vocabulary.numbers([*chain.from_iterable(words)]), np.repeat(np.arange(len(texts)), n_words)
    whole = n_words > 0
    whole[of_text[~vocabulary.clean[numbers]]] = False
    out = {name: np.zeros(len(texts), dtype=np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
    digests, per_doc = [""] * len(texts), np.zeros(len(texts), dtype=np.int64)
    pairs = times = np.zeros(0, dtype=np.int64)
    docs = np.flatnonzero(whole)
    if len(docs):
        ends, both = np.cumsum(n_words[docs]), numbers[whole[of_text]]
        (a, per_a), (b, per_b) = (vocabulary.tokens(at, both) for at in (0, 1))
        last_a, last_b = np.cumsum(per_a)[ends - 1], np.cumsum(per_b)[ends - 1]
        cuts_a, cuts_b = common_ends(*(np.cumsum(size[ids]) for size, ids in zip(vocabulary.sizes, (a, b))), last_a)
        n_a, n_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
        last_group = np.searchsorted(cuts_a, last_a) + 1
        for name, sums in (("n_a", last_a), ("n_b", last_b), ("n_groups", last_group), ("n_links", np.cumsum(n_a * n_b)[last_group - 1])):
            out[name][docs] = np.diff(sums, prepend=0)

        # Both sides' ids in the order of the groups, each with the sign that follows it.
        size_a, size_b = (len(side.bytes) for side in vocabulary.sides)
        signed_a, signed_b = a.copy(), b + 2 * size_a
        signed_a[cuts_a - 1] += size_a
        signed_b[cuts_b - 1] += size_b
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + np.repeat(cuts_b - n_b, n_a)] = signed_a
        order[np.arange(len(b)) + np.repeat(cuts_a, n_b)] = signed_b
        written = _written(size_a, size_b)
        for d, lo, hi in zip(docs, np.concatenate(([0], (last_a + last_b)[:-1])), last_a + last_b):
            digests[d] = sha256(b"".join(map(written.__getitem__, order[lo:hi].tolist()))[:-1]).hexdigest()

        keys, times = _linked(np.repeat(docs, out["n_a"][docs]), a, b, cuts_a, cuts_b)
        per_doc = np.bincount(keys >> 2 * ID_BITS, minlength=len(texts))
        pairs = keys & (1 << 2 * ID_BITS) - 1
    offsets = pa.array(np.concatenate(([0], np.cumsum(per_doc))), pa.int32())
    lists = {"pairs": pa.ListArray.from_arrays(offsets, pa.array(pairs)), "times": pa.ListArray.from_arrays(offsets, pa.array(times))}
    return out | {"groups_sha256": digests} | lists


@cache
def _written(size_a: int, size_b: int) -> list[bytes]:
    """Ids in decimal with each sign that can follow: ``,`` and ``|`` for the first side, ``,`` and ``;`` for the second."""
    return [b"%d%s" % (i, sign) for size, signs in ((size_a, (b",", b"|")), (size_b, (b",", b";"))) for sign in signs for i in range(size)]


@cache
def _vocabulary(description: bytes, model: bytes) -> Vocabulary:
    """One for each Python worker, whatever number of tasks it runs."""
    return Vocabulary(description, model)


def aligned(docs: DataFrame, byte_level: bytes, pieces: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's tokens, groups and links with its linked ``pairs`` and their ``times``; see ``align_tokenizers``."""
    files = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(*files.value)
        for batch in batches:
            start, size, lengths = 0, 0, pc.fill_null(pc.binary_length(batch["_text"]), 0).to_pylist()
            for at in range(1, len(batch) + 1):
                size += lengths[at - 1]
                if size >= PIECE_BYTES or at == len(batch):
                    part = batch.slice(start, at - start)
                    found = align(part["_text"].to_pylist(), vocabulary)
                    yield pa.RecordBatch.from_pydict({"_row": part["_row"], "doc_id": part["doc_id"]} | found)
                    start, size = at, 0

    named = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
    return named.mapInArrow(over, _ALIGNED.format(named.schema["doc_id"].dataType.simpleString()))


def align_tokenizers(docs: DataFrame, byte_level: bytes, pieces: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for every row of ``docs``.

    ``byte_level`` is the JSON description of a byte-level tokenizer (a),
    ``pieces`` a sentencepiece model (b). Both encode the text after a space. The
    count of a pair of tokens is the number of rows that hold it linked.
    ``n_best`` counts the links whose pair has the highest count of its token a,
    ties included, and ``count_sum`` adds up the counts over all links. NULL, empty
    texts and those that a tokenizer does not give back byte for byte have no
    tokens: zeros and an empty digest. Repeated rows count each time; other columns
    are ignored.
    """
    scratch = Scratch(docs.sparkSession, "alignment")
    rows = scratch.store(aligned(docs, byte_level, pieces, id_col, text_col), "aligned")
    counts = scratch.store(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "counts")
    token = F.shiftright("pair", ID_BITS)
    highest = counts.groupBy(token.alias("a")).agg(F.max("n").alias("highest"))
    judged = scratch.store(counts.withColumn("a", token).join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best")), "judged")
    if judged.count() <= SENT_PAIRS:
        judged = F.broadcast(judged)
    links = rows.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("_row", F.col("l.pairs").alias("pair"), F.col("l.times").alias("times"))
    sums = links.join(judged, "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return rows.drop("pairs", "times").join(sums, "_row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256")


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def aligned_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The alignment of a byte-level and a sentencepiece tokenizer over the ``documents`` table.

    Their files, ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``, are read from
    ``tokenizer_dir`` (default: the environment's ``TOKENIZER_DIR``).
    """
    where = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, folder, "documents"), _read(f"{where}/byte_bpe_50k.json"), _read(f"{where}/piece_bpe_32k.model"))
