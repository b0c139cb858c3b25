"""Source divergence against a plain count of all terms. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from termrank.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plainly(rows, least, top):
    frequency, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source, terms = lang or "", source or "", TERM.findall((text or "").translate(LOWER))
        groups.add((lang, source))
        frequency[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = []
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in frequency[lang].items() if n >= least]
        sources = [s for of, s in groups if of == lang]
        share = lambda count: {t: 1 + 10**9 * (count[t] + 5) // (sum(count[x] for x in kept) + 5 * len(kept)) for t in kept}
        p, q = {s: share(counts[lang, s]) for s in sources}, share(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(o, sum(abs(p[s][t] - p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, p[s][t] - q[t]) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items, last in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda item: (-item[1], item[0].encode()))[:last]
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ordered, 1)]
    return sorted(out)


def test_equals_a_plain_count(spark):
    choose = random.Random(7)
    words = ["a", "an", "ande", "andes", "andesit", "andesits", "Ångström", "ÉTÉ", "İx", "été", "x" * 15, "x" * 16, "x" * 17, "long" * 30, "日本", "日本語", "\U0001f600"]
    rows = [(" 1,".join(choose.choices(words, range(1, len(words) + 1), k=choose.randint(0, 9))), choose.choice(["en", "fr", None]), choose.choice(["s", "t", "ü", None]))
            for _ in range(400)]
    rows += [("lonely", "de", "s"), (None, "de", "t"), ("12 _ 34", "one", "source"), *[("same text", "en", "s")] * 12]
    docs = spark.createDataFrame([(*row, "given") for row in rows], "text string, lang string, source string, value string")
    want = plainly(rows, 9, 4)
    got = sorted(map(tuple, source_divergence.source_divergence(docs, least=9, top=4).collect()))
    assert got == want and {"pair", "term"} == {row[2] for row in want}


def test_tallies_add_up_to_the_same_in_many_pieces(monkeypatch):
    choose = random.Random(8)
    rows = {"owner": [lang << source_divergence.SOURCE_BITS | source for lang in (1, 2) for source in choose.choices(range(3), k=100)],
            "_text": [" ".join(choose.choices(["an", "ande", "andes", "x" * 40, "É"], k=choose.randint(0, 9))).encode() for _ in range(200)]}

    def total():
        sums = Counter()
        for batch in source_divergence._tallies(iter(pa.table(rows).to_batches(max_chunksize=60))):
            for row in batch.to_pylist():
                sums[row["owner"], row["level"], row["prefix"]] += row["n"]
        return sums

    whole = total()
    monkeypatch.setattr(source_divergence, "PIECE_BYTES", 200)
    monkeypatch.setattr(source_divergence, "MAX_TALLIES", 50)
    assert total() == whole and len(whole) > 40


def test_an_empty_table(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
