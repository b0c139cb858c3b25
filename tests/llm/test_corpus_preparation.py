"""Every operation against a plain version of itself, on small texts with odd rows among them.

All texts, numbers and addresses here are made up for the tests.
"""

import hashlib
import io
import math
import os
import random
import re
import time
from collections import Counter

import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from termrank.llm import decontamination, language_model, main_text, mixing, near_duplicates, personal_data, quality_rules, sharding, token_counts, warc_bundles

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in "lmnrst"]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def odd(spark):
    """Null columns, empty and long texts and repeated rows, with columns that operators add under the same names."""
    long = prose(1, 30000)
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (2, long, "en", "a", len(long)), (2, long, "en", "a", len(long)),
            (3, " \n\t ", None, "a", 4), (4, prose(2, 80), "xx", None, 5), (4, prose(2, 80), "xx", None, 5)]
    frame = spark.createDataFrame(rows, DOCUMENTS)
    return frame.withColumns({c: F.lit("given") for c in ("copy", "shard", "kept", "distance", "n_words", "perplexity", "size")})


def test_near_duplicates_find_links_and_chains(spark):
    base = prose(3, 200).split()
    chain = [" ".join(base[i * 12 : i * 12 + 120]) for i in range(4)]
    texts = [prose(9, 60), *chain, chain[0].upper(), prose(10, 60), None, "", "two words", "Two  words", prose(9, 60) + " more"]
    got = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


def test_window_hits_equal_a_plain_search():
    random.seed(5)
    for _ in range(500):
        window = random.choice([3, 5, 13])
        items = [(str(i), " ".join(random.choices("abc", k=random.randint(0, 9)))) for i in range(3)]
        words = random.choices("abcx", k=random.randint(0, 40))
        hit, found = set(), set()
        for name, text in items:
            item = text.split()
            size = min(window, len(item))
            for i in range(len(item) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == item[i : i + size]:
                        hit.update(range(at, at + size))
                        found.add(name)
        automaton = decontamination.ItemAutomaton.build(((n, t.encode()) for n, t in items), window)
        spans, ids = automaton.find([w.encode() for w in words])
        assert {i for a, b in spans for i in range(a, b)} == hit and ids == found


def test_decontamination_cuts_spans_and_drops_copies(spark):
    item = prose(11, 20)
    items = spark.createDataFrame([("q", item), (None, None)], "item_id string, text string")
    docs = documents(spark, [prose(12, 500) + " | " + item.upper() + "! end", item, prose(13, 50), None])
    out = {r.doc_id: r.text for r in decontamination.decontaminate(docs, items).collect()}
    assert set(out) == {0, 2, 3} and out[0] == prose(12, 500) + " | ! end" and out[2] == prose(13, 50)


def test_items_in_parts_give_the_hits_of_all(spark, monkeypatch):
    run = prose(11, 60).split()
    items = spark.createDataFrame([(f"q{i}", " ".join(run[i * 10 : i * 10 + 20])) for i in range(5)], "item_id string, text string")
    docs = documents(spark, [f"{prose(12, 900)} {' '.join(run[:40])} end", " ".join(run), prose(13, 50), None, ""])
    results = lambda: [sorted(map(str, out.collect())) for out in (decontamination.contamination(docs, items), decontamination.decontaminate(docs, items))]
    whole = results()
    monkeypatch.setattr(decontamination, "MAX_ITEM_BYTES", 170)
    assert len(list(decontamination._parts(items, "item_id", "text"))) >= 3
    assert results() == whole and "n_hit=60, items=['q0', 'q1', 'q2', 'q3', 'q4']" in "".join(whole[0])


def test_statistics_and_outliers(spark):
    usual = [prose(i, 100) for i in range(300)]
    texts = [*usual, " # ".join(prose(400, 100).split()), "a b c d " * 30, "line one\nline one\n" + prose(401, 60), None]
    got = {r.doc_id: r for r in quality_rules.judge_quality(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words, lines = (text or "").split(), [x for x in (text or "").split("\n") if x.strip()]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j + k for j, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
    assert all(got[i].kept for i in range(300)) and not any(got[i].kept for i in (300, 301, 303))


def test_poisson_repetition_meets_the_weights(spark):
    docs = documents(spark, [prose(i, 20) for i in range(3000)])
    weights = spark.createDataFrame([("s0", 3.0), ("s1", 1.0)], "source string, weight double")
    out = mixing.mix_sources(docs, weights)
    shares = {r.source: r.n for r in out.groupBy("source").agg(F.sum(F.length("text")).alias("n")).collect()}
    assert set(shares) == {"s0", "s1"} and 2.7 < shares["s0"] / shares["s1"] < 3.3
    for rate in (0.01, 1.0, 30.0, 2000.0):
        assert sum(1 - step for step in mixing.poisson_steps(rate)) == pytest.approx(rate, rel=1e-6)


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [prose(i % 900, 10 + i % 7) for i in range(1000)] + ["copy " * 2000] * 40
    rows = sharding.with_shard(documents(spark, texts), 6).collect()
    by_text = {}
    for r in rows:
        by_text.setdefault(r.text, set()).add(r.shard)
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += len(r.text.encode()) + 8
    assert all(len(s) == 1 for s in by_text.values()) and len(sizes) == 6
    usual = sorted(sizes.values())[:-1]
    assert max(usual) - min(usual) < 0.02 * max(usual)
    assert sharding.best_fit_decreasing([5, 4, 3, 2], 7) == [0, 1, 1, 0]


def test_archives_hold_every_page_and_can_be_sought(spark, scratch):
    big = "<p>" + "é" * 900 + "</p>"
    pages = [(1, "http://a/1", big), (2, None, big), (3, "http://a/3", None), (4, "http://a/4", "x"), (5, "http://a/5", "x"), (None, "http://a/6", big)]
    warc_bundles.write_bundles(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archive")
    rows = warc_bundles.read_bundles(spark, f"{scratch}/archive").collect()
    assert {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in rows} == {
        1: ("revisit", 2, 1807), 2: ("response", None, 1807), 3: ("response", None, 0), 4: ("response", None, 1), 5: ("response", None, 1),
        None: ("revisit", 2, 1807)}
    row = next(r for r in rows if r.page_id == 2)
    with open(row.bundle.removeprefix("file:"), "rb") as file:
        bundle = file.read()
    assert row.payload_digest == hashlib.sha1(big.encode()).hexdigest() and bytes(row.payload) == big.encode()
    assert warc_bundles.read_frame(bundle, row.frame)[row.offset :].startswith(b"WARC/1.1")
    assert zstandard.ZstdDecompressor().stream_reader(io.BytesIO(bundle), read_across_frames=True).read().count(b"WARC-Record-ID") >= 1


def test_template_and_side_elements_go(spark):
    frame = "<title>t</title><nav>menu</nav><div class=x>Join our club</div>{}<div id='comments'><p>nice</p></div><footer>&copy;</footer>"
    bodies = [f"<h1>Head {i}</h1><p>One &amp; two\n {i}<br>three<p>{prose(i, 9)}" for i in range(8)]
    rows = [(i, "http://h.example/p", frame.format(b if i % 2 else f"<article>{b}</article>")) for i, b in enumerate(bodies)]
    rows += [(98, None, None), (99, "odd", "")]
    got = {r.page_id: r for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(8):
        assert got[i].text == f"Head {i}\n\nOne & two {i} three\n\n{prose(i, 9)}" and got[i].n_chars == len(got[i].text)
    assert got[98].text == got[99].text == ""


def test_template_goes_from_every_place_on_a_page(spark):
    box = "<div class=x>Join our club</div>"
    rows = [(i, "http://h.example/p", f"{box}<p>{prose(i, 9)}</p>{box}") for i in range(6)]
    rows += [(i, "http://h.example/p", f"<article>{box}<p>{prose(i, 9)}</p>{box}</article>") for i in range(6, 12)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: prose(i, 9) for i in range(12)}


def test_template_of_a_few_pages_goes_on_a_large_host(spark):
    rows = [(i, "http://h.example/p", f"<p>{prose(i, 9)}</p>" + "<div>Join our club</div>" * (i < 6)) for i in range(200)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: prose(i, 9) for i in range(200)}


def texts_of_pages(spark, bodies):
    rows = [(i, "http://h.example/p", body) for i, body in enumerate(bodies)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


def test_menus_and_footers_without_labels_go_as_template(spark):
    menu = "<ul>" + "".join(f"<li><a href=/{w}>{w}</a></li>" for w in ("Home", "News", "Shop")) + "</ul>"
    foot = "<div><p>All rights reserved</p><p>Printed on paper</p></div>"
    assert texts_of_pages(spark, [f"<div>{menu}</div><div><p>{prose(i, 30)}</p></div>{foot}" for i in range(6)]) == [prose(i, 30) for i in range(6)]


def test_equal_headings_and_lists_stay(spark):
    facts = "<ul><li>red</li><li>blue</li></ul>"
    bodies = [f"<h2>Summary</h2><p>{prose(i, 30)}</p>{facts}" for i in range(12)]
    got = texts_of_pages(spark, [f"<article>{b}</article>" if i % 2 else f"<div>{b}</div>" for i, b in enumerate(bodies)])
    assert got == [f"Summary\n\n{prose(i, 30)}\n\nred\n\nblue" for i in range(12)]


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'><article>{}</article><div class=sidebar>Side</div></div>",
    "<div class='sidebar-layout'><article>{}</article><div class=sidebar>Side</div></div>",
    "<article class='post category-social'>{}</article><div id=comments><article class=comment>Nice</article></div>",
    "<article class='post comments-open'>{}</article><div class=ad-slot>Buy</div>",
    "<div class='share-page'><p>{}</p><div class=share-box>Tell all</div></div>",
    "<div><p>{}</p></div><section class=comments><p>Nice</p></section>"])
def test_labels_never_take_the_article(page):
    assert main_text.Page.parse(page.format(prose(1, 60))).text(set()) == prose(1, 60)


@pytest.mark.parametrize("part", ["<a ", "<a b='", "<a b=\"'>", "</div>", "<div class=ad>x</div>", "<script ", "<!--", "<p>a="])
def test_time_to_parse_follows_the_length(part):
    def seconds(n):
        start = time.process_time()
        main_text.Page.parse(part * n).text(set())
        return time.process_time() - start

    assert seconds(40000) < 20 * seconds(4000) + 0.5


def test_edited_counts_equal_a_fresh_encoding():
    counter = token_counts.PieceCounter(token_counts.read_ranks())
    random.seed(6)
    parts = ["a", " b", "  ", "\n", "'s", "é", "22", "!", " the"]
    for _ in range(600):
        tree = token_counts.TokenTree("".join(random.choices(parts, k=random.randint(0, 400))), counter)
        for _ in range(3):
            start = random.randint(0, len(tree.text))
            tree.replace(start, min(len(tree.text), start + random.choice([0, 1, 40])), "".join(random.choices(parts, k=random.randint(0, 9))))
            assert tree.tokens == len(counter.encoding.encode_ordinary(tree.text))


def test_many_edits_at_once_equal_a_fresh_encoding():
    counter = token_counts.PieceCounter(token_counts.read_ranks())
    parts = ["a", "word", " ", "  ", "\n", "'re", "'", "12", "é", "𝛼", "!?", "\t ", "x" * 30]
    rng = random.Random(5)
    for _ in range(600):
        text = "".join(rng.choices(parts, k=rng.choice([0, 1, 5, 300, 1500])))
        tree = token_counts.TokenTree(text, counter)
        for _ in range(3):
            # The leaves as a later run reads them.
            tree = token_counts.TokenTree(tree.text, counter, tree.leaves)
            text, cuts = tree.text, sorted(rng.choices(range(len(tree.text) + 1), k=2 * rng.randint(0, 12)))
            edits = [(a, b, "".join(rng.choices(parts, k=rng.choice([0, 0, 1, 3, 200])))) for a, b in zip(cuts[::2], cuts[1::2])]
            tree.edit(rng.sample(edits, len(edits)) if len({e[:2] for e in edits}) == len(edits) else edits)
            at, want = 0, ""
            for a, b, new in sorted(edits, key=lambda e: e[:2]):
                want, at = want + text[at:a] + new, b
            want += text[at:]
            assert tree.text == want and tree.tokens == token_counts.TokenTree(want, counter).tokens
            assert tree.sums[1] == tuple(map(sum, zip((0, 0), *tree.leaves)))


def test_stored_trees_encode_only_edited_places(spark, scratch):
    ranks, texts = token_counts.read_ranks(), [prose(1, 20000), prose(2, 50), "", None]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    token_counts.token_trees(frame, ranks).write.parquet(f"{scratch}/trees")
    edits = F.expr("array(struct(10 start, 14 end, 'new' text), struct(50000 start, 50000 end, 'more' text), NULL)").cast(token_counts.ArrayType(token_counts.EDIT))
    edited = token_counts.edit_trees(spark.read.parquet(f"{scratch}/trees").withColumn("edits", F.when(F.col("doc_id") != 3, edits)), ranks)
    edited.write.parquet(f"{scratch}/edited")
    rows = {r.doc_id: r for r in spark.read.parquet(f"{scratch}/edited").collect()}
    assert rows[0].text == texts[0][:10] + "new" + texts[0][14:50000] + "more" + texts[0][50000:]
    assert rows[1].text == texts[1][:10] + "new" + texts[1][14:] + "more" and rows[2].text == "newmore" and rows[3].text is None
    assert 0 < rows[0].n_chars_encoded < 2000 and [rows[i].n_edits for i in range(4)] == [2, 2, 2, 0]
    fresh = token_counts.token_trees(spark.read.parquet(f"{scratch}/edited").select("doc_id", "text"), ranks).collect()
    assert {r.doc_id: r.n_tokens for r in fresh} == {i: r.n_tokens for i, r in rows.items()}


def test_time_of_edits_follows_the_length():
    counter, line = token_counts.PieceCounter(token_counts.read_ranks()), "the same line of some words"
    text = "\n".join([line] * 40000)
    edits = [(e["start"], e["end"], e["text"]) for e in token_counts.repeated_lines(text)]
    tree, began = token_counts.TokenTree(text, counter), time.process_time()
    tree.edit(edits)
    assert time.process_time() - began < 3
    assert tree.text == line and tree.encoded <= 2 * len(text)


def test_language_model_tells_held_out_prose_from_junk(spark):
    good, bad = [prose(i, 80) for i in range(400)], ["".join(random.Random(i).choices("#$%XQZ| ", k=300)) for i in range(50)]
    docs = documents(spark, good + bad)
    got = language_model.classify_quality(docs, docs.filter("doc_id < 200").select("doc_id")).collect()
    kept = {r.doc_id for r in got if r.kept}
    assert len(kept & set(range(200, 400))) >= 195 and not kept & set(range(400, 450))


def test_threshold_is_the_quantile_of_held_out_texts(spark):
    docs = documents(spark, [prose(i, 80) for i in range(400)])
    got = language_model.classify_quality(docs, docs.select("doc_id")).join(docs.select("doc_id", F.xxhash64("text").alias("key")), "doc_id").collect()
    held_out = sorted(r.perplexity for r in got if r.key % language_model.FOLDS == 0)
    assert {r.threshold for r in got} == {held_out[math.ceil(language_model.QUANTILE * len(held_out)) - 1]}


@pytest.mark.parametrize("shard_runs", [language_model.SHARD_RUNS, 1000])
def test_perplexity_equals_the_interpolated_formula(spark, shard_runs):
    texts = [prose(i, 12) for i in range(30)] + ["o", "né", " ", None]
    docs = documents(spark, texts).selectExpr("doc_id _key", "text _text")
    scratch = language_model.Scratch(spark, "test")
    model = language_model.train(docs.filter("_key < 20"), scratch, "_text")
    got = {r._key: r.perplexity for r in language_model.perplexities(docs, model, scratch, shard_runs).collect()}
    lines = [("<", *(t or "").encode(), ">") for t in texts]
    order = language_model.ORDER
    raw = Counter(line[i : i + k] for line in lines[:20] for k in range(1, order + 1) for i in range(len(line) - k + 1))
    after = Counter(run[1:] for run in raw if len(run) > 1)
    counts = {run: n if len(run) == order or run[0] == "<" else after[run] for run, n in raw.items() if run != ("<",)}
    take = {}
    for k in range(1, order + 1):
        n = [0, *(max(sum(c == i for run, c in counts.items() if len(run) == k), 1) for i in (1, 2, 3, 4))]
        take[k] = {i: min(max(i - (i + 1) * n[1] / (n[1] + 2 * n[2]) * n[i + 1] / n[i], 0.1), 0.95 * i) for i in (1, 2, 3)}
    total, rest = Counter(), Counter()
    for run, c in counts.items():
        total[run[:-1]] += c
        rest[run[:-1]] += take[len(run)][min(c, 3)]

    def probability(run):
        usual = probability(run[1:]) if len(run) > 1 else 1 / 257
        if not total[run[:-1]]:
            return usual
        c = counts.get(run, 0)
        return (c - take[len(run)].get(min(c, 3), 0)) / total[run[:-1]] + rest[run[:-1]] / total[run[:-1]] * usual

    for i, line in enumerate(lines[:-1]):
        bits = -sum(math.log2(probability(line[max(j - order + 1, 0) : j + 1])) for j in range(1, len(line)))
        assert math.isclose(got[i], 2 ** (bits / (len(line) - 1)), rel_tol=1e-9)
    assert len(lines) - 1 not in got


def test_personal_data_by_form_and_by_context(spark):
    seeds = [f"{prose(i, 5)} badge: user{i}@mail.example.com {prose(i + 50, 5)}" for i in range(20)]
    texts = [*seeds, "his badge: user77-at-mail, call +1 (555) 010-9999 now", "4111 1111 1111 1111 or 10.0.0.1, not 10.0.0.300", None, "é" * 3 + " a@b.c", "1" * 50000]
    got = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    places = lambda spans: [(personal_data.KINDS[s["nth"] - 1], s["start"], s["end"]) for s in spans]
    assert places(got[20].seeds) == [("phone", 32, 49)] and places(got[20].spans) == [("email", 11, 25), ("phone", 32, 49)]
    assert places(got[21].spans) == [("card", 0, 19), ("ip", 23, 31)] and got[22].spans == [] and places(got[23].seeds) == [("email", 4, 9)]
    assert len(got) == len(texts) and got[24].spans == []


@pytest.mark.parametrize("empty", [False, True])
def test_odd_and_empty_tables(spark, empty):
    docs = odd(spark).limit(0) if empty else odd(spark)
    n = 0 if empty else 7
    items = spark.createDataFrame([], "item_id string, text string") if empty else spark.createDataFrame([("i", prose(2, 80))], "item_id string, text string")
    assert near_duplicates.near_duplicates(docs).count() == n
    assert quality_rules.judge_quality(docs).count() == n
    assert decontamination.contamination(docs, items).count() == n
    assert sharding.with_shard(docs).count() == n
    assert personal_data.find_personal_data(docs).count() == n
    assert language_model.classify_quality(docs, docs.select("doc_id")).count() == n
    assert token_counts.count_tokens(docs.withColumn("edits", F.lit(None).cast(token_counts.ArrayType(token_counts.EDIT))), token_counts.read_ranks()).count() == n
    assert set(mixing.mix_sources(docs).columns) == set(docs.columns)
    assert mixing.mix_sources(docs).count() >= 0


def test_one_row_of_near_copies_stays_where_ids_repeat(spark):
    a, b, c = (prose(i, 80) for i in range(3))
    rows = [(1, a), (2, a + " more"), (2, b), (3, c), (3, c), (None, c), (4, ""), (4, ""), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], DOCUMENTS)
    out = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert out.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in out.collect()) == Counter([(1, a), (2, b), (3, c), (4, ""), (4, ""), (None, None)])


def test_pipeline_keeps_columns_and_one_copy(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    out = corpus_pipeline.run(spark, folder)
    given = spark.read.parquet(f"{folder}/documents.parquet")
    assert out.columns == [*given.columns, "shard"] and out.count() > 0
    groups = near_duplicates.near_duplicates(out.dropDuplicates(["doc_id"]))
    assert groups.filter("not kept").count() == 0
