"""Token alignment against whole texts encoded and merged one by one. All texts are made up for the tests."""

import json
import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
import tokenizers

from termrank.llm import tokenizer_alignment

TEXTS = [
    "It's a plain line, isn't it?\nAnd  another\t\tone \r\n with   gaps ", "a <|endoftext|> b <s> </s> <unk> <0x41>", " lead", "trail  ", " ", "\n", "x",
    "▁ stands for a space", "日本語 テキスト \U0001f600 é é", "=" * 3000 + " " + "ab" * 2000, "nul \x00 byte", "　 wide   gaps", "", None, None, "x",
]


@pytest.fixture(scope="module")
def files():
    def read(name):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return file.read()
    return read("byte_bpe_50k.json"), read("piece_bpe_32k.model")


def plainly(texts, files):
    """Each text's numbers and digest, from its whole encodings."""
    a = tokenizers.Tokenizer.from_str(json.dumps(json.loads(files[0]) | {"added_tokens": []}))
    b = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    of = tokenizer_alignment.byte_characters()
    bytes_a = lambda i: bytes(of[c] for c in a.id_to_token(i))
    bytes_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    rows, held, highest = [], Counter(), defaultdict(int)
    for text in texts:
        sides = [(a.encode(" " + text).ids, bytes_a), (b.encode(text), bytes_b)] if text else []
        if not text or any(b"".join(map(of, ids)) != (" " + text).encode() for ids, of in sides):
            rows.append(None)
            continue
        groups, ends = [([], [])], [[], []]
        for side, (ids, of_id) in enumerate(sides):
            for i in ids:
                ends[side].append((ends[side][-1] if ends[side] else 0) + len(of_id(i)))
        common = sorted({*ends[0]} & {*ends[1]})
        groups = [tuple([i for i, end in zip(ids, ends[side]) if lo < end <= hi] for side, (ids, _) in enumerate(sides))
                  for lo, hi in zip([0, *common], common)]
        links = Counter((x, y) for of_a, of_b in groups for x in of_a for y in of_b)
        held.update(links.keys())
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((len(sides[0][0]), len(sides[1][0]), len(groups), links, sha256(written.encode()).hexdigest()))
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    return [(0,) * 6 + ("",) if row is None else
            (*row[:3], row[3].total(), sum(n for p, n in row[3].items() if held[p] == highest[p[0]]), sum(n * held[p] for p, n in row[3].items()), row[4])
            for row in rows]


def odd_texts():
    letters = random.Random(5)
    return TEXTS + ["".join(letters.choices("ab 1.\n  é'", k=200)) for _ in range(40)]


@pytest.mark.parametrize("sent", [2_000_000, 0])
def test_equals_whole_encodings(spark, files, monkeypatch, sent):
    monkeypatch.setattr(tokenizer_alignment, "SENT_PAIRS", sent)
    docs = spark.createDataFrame([(i, t, "given") for i, t in enumerate(odd_texts())], "doc_id long, text string, pairs string")
    got = tokenizer_alignment.align_tokenizers(docs, *files).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == plainly(odd_texts(), files)


def test_short_stretches_and_large_groups_change_nothing(files, monkeypatch):
    plain = lambda found: {name: value.tolist() if hasattr(value, "tolist") else value for name, value in found.items()}
    whole = plain(tokenizer_alignment.align(odd_texts(), tokenizer_alignment.Vocabulary(*files)))
    for name, value in (("STRETCH", 3), ("MANY_LINKS", 1), ("REMEMBERED", 5)):
        monkeypatch.setattr(tokenizer_alignment, name, value)
    vocabulary = tokenizer_alignment.Vocabulary(*files)
    for _ in range(2):
        assert plain(tokenizer_alignment.align(odd_texts(), vocabulary)) == whole


def test_an_empty_table(spark, files):
    assert tokenizer_alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []
