"""The corpus operators against brute force on small made-up rows, odd ones included."""

import hashlib
import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyflow.llm import (embeddings, grading, html, lines, mixing, packing, quality, sharding, simhash, substrings)
from tallyflow.llm.components import connected_components

DOCS = "doc_id long, text string, source string, shard string, text2 string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: null and empty texts, exact and near copies, a shared passage, a very long text."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = prose(60), prose(80)
    texts = [None, "", " \t\n", "one", base, base, base.replace(" ", "  ", 3), base + " end", f"{prose(30)}\n{passage}\n{prose(20)}",
             f"{passage}\n{prose(25)}", "ab" * 300, "x\n" * 50, "ünï   çödé " * 30, prose(20_000)]
    texts += [prose(rng.randint(1, 120)) for _ in range(30)]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 5}", "kept?", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).persist()


def texts_of(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def test_permutation_covers_every_place(spark):
    for n in (1, 2, 3, 7, 97, 1000, 1009):
        got = spark.range(n).select(sharding.permuted(F.col("id"), n, seed=3).alias("p")).toPandas()["p"]
        assert sorted(got) == list(range(n))


def test_shards_are_even_and_reproducible(docs):
    got = sharding.shuffle_into_shards(docs, ["doc_id"], 4, seed=1).select("doc_id", "shard", "slot").toPandas()
    again = sharding.shuffle_into_shards(docs.repartition(7), ["doc_id"], 4, seed=1).select("doc_id", "shard", "slot").toPandas()
    assert sorted(map(tuple, got.values)) == sorted(map(tuple, again.values))
    sizes = got.groupby("shard")["slot"].apply(sorted)
    assert all(s == list(range(len(s))) for s in sizes) and max(map(len, sizes)) - min(map(len, sizes)) <= 1
    assert sharding.shuffle_into_shards(docs.limit(0), ["doc_id"], 4).count() == 0


def test_packing_is_an_exact_round_trip(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, longest=64).orderBy("doc_id", "start").collect()
    assert all(r["length"] <= 64 and r["length"] & (r["length"] - 1) == 0 for r in rows)
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for doc_id, text in texts_of(docs).items():
        ids = [i for r in rows if r["doc_id"] == doc_id for i in np.frombuffer(r["tokens"], "<u4").tolist()]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_special_token_text_is_encoded_like_the_tokenizer(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "a <|endoftext|> b"
    rows = packing.pack_documents(spark.createDataFrame([(text,)], "text string")).orderBy("start").collect()
    assert [i for r in rows for i in np.frombuffer(r["tokens"], "<u4").tolist()] == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_mix_meets_capped_targets(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, None: 40}
    rows = [(i, s, n) for i, (s, n) in enumerate((s, 5) for s, total in sizes.items() for _ in range(total // 5))]
    df = spark.createDataFrame(rows + [(9999, "b", 0)], "doc_id long, source string, size long")
    got = mixing.plan_mix(df, "doc_id", [3.0, 1.0, 2.0], shapes=[mixing.RISING, mixing.FALLING, mixing.STEADY]).toPandas()
    got["source"] = got["source"].astype(object).where(got["source"].notna(), None)
    # Waterfilling by hand: weights a 3, b 1, c 2, null 3 over 1.5 times all words, at most twice each.
    target, total, open_ = {}, 1.5 * sum(sizes.values()), {"a": 3, "b": 1, "c": 2, None: 3}
    while True:
        rate = (total - sum(target.values())) / sum(open_.values())
        full = [s for s, w in open_.items() if w * rate > 2 * sizes[s]]
        if not full:
            break
        for s in full:
            target[s] = 2 * sizes[s]
            del open_[s]
    target |= {s: w * rate for s, w in open_.items()}
    for (source, want), mine in ((x, got[[s == x[0] for s in got["source"]]]) for x in target.items()):
        taken = sum(t["words"] for takes in mine["takes"] for t in takes)
        assert abs(mine["target"].iloc[0] - want) < 1e-6 and abs(taken - want) <= 1
        assert all(0 <= t["position"] <= 1 for takes in mine["takes"] for t in takes)
        assert all(sum(t["words"] for t in takes) <= 2 * n for takes, n in zip(mine["takes"], mine["size"]))


def test_sources_without_words_take_nothing(spark):
    df = spark.createDataFrame([(1, "a", 0), (2, "b", 10), (3, None, 0)], "doc_id long, source string, size long")
    got = {r["doc_id"]: r["takes"] for r in mixing.plan_mix(df, "doc_id", [3.0, 1.0]).collect()}
    assert got[1] == got[3] == [] and sum(t["words"] for t in got[2]) == 15


def test_demand_inverse_inverts_the_schedule(spark):
    got = spark.range(101).select(mixing.demand_inverse(F.col("id") / 100, mixing.RISING).alias("t")).toPandas()["t"]
    demand = 0.5 * got + 0.5 * got ** 2  # integral of a weight rising from 0.5 to 1.5
    assert np.allclose(demand, np.arange(101) / 100)


@pytest.mark.parametrize("length", [64, 100])
def test_repeated_strings_equal_brute_force(docs, length):
    got = {r["doc_id"]: r for r in substrings.remove_repeated_strings(docs.filter("doc_id != 13"), "doc_id", length=length).collect()}
    seen = set()
    for doc_id, text in sorted(texts_of(docs.filter("doc_id != 13")).items()):
        data, gone = (text or "").encode(), set()
        for p in range(len(data) - length + 1):
            if data[p:p + length] in seen:
                gone |= set(range(p, p + length))
            seen.add(data[p:p + length])
        assert got[doc_id]["kept"] == bytes(b for i, b in enumerate(data) if i not in gone)
        assert got[doc_id]["n_removed"] == len(gone)
        assert got[doc_id]["n_spans"] == sum(i - 1 not in gone for i in gone)


def without_repeated_runs(texts, min_words):
    """Lines kept and number removed per document, from comparing every run of enough words with all before it."""
    seen, kept = set(), {}
    for doc_id, text in sorted(texts.items()):
        split, gone = (text or "").split("\n"), set()
        for first in range(len(split)):
            for last in range(first, len(split)):
                run = tuple(x.strip() for x in split[first:last + 1])
                if sum(len(x.split()) for x in run) >= min_words:
                    gone |= set(range(first, last + 1)) if run in seen else set()
                    seen.add(run)
        kept[doc_id] = "\n".join(x for i, x in enumerate(split) if i not in gone), len(gone)
    return kept


def test_repeated_lines_equal_brute_force(docs):
    got = {r["doc_id"]: r for r in lines.drop_repeated_lines(docs, "doc_id", min_words=10).collect()}
    texts = texts_of(docs)
    assert {i: (r["text"] or "", r["n_removed"]) for i, r in got.items()} == without_repeated_runs(texts, 10)
    assert got[0]["text"] is None and got[0]["shard"] == "kept?" and got[5]["text"] == ""
    assert got[9]["text"] == texts[9].split("\n")[1]


def test_repeated_lines_go_to_the_end_of_the_passage(spark):
    # Made-up lines of 0 to 12 words; documents are stretches of a few shared ones, cut and joined at random.
    rng = random.Random(8)
    pool = [" ".join(f"w{i}x{j}" for j in range(rng.choice([0, 1, 3, 6, 12]))) for i in range(40)]
    texts = {0: "\n".join(["a " * 12, "b " * 8]), 1: "\n".join(["a " * 12, "b " * 8]), 2: "\n".join(["new", "a " * 12, "b " * 8, "", "end"])}
    for i in range(3, 60):
        cuts = [(at, at + rng.randint(1, 8)) for at in rng.choices(range(40), k=3)]
        texts[i] = "\n".join(x for a, b in cuts for x in pool[a:b])
    got = lines.drop_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), "doc_id", min_words=10).collect()
    assert {r["doc_id"]: (r["text"], r["n_removed"]) for r in got} == without_repeated_runs(texts, 10)
    assert {r["doc_id"]: r["text"] for r in got if r["doc_id"] < 3} == {0: texts[0], 1: "", 2: "new\n\nend"}


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (300, 299), (299, 300)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert all(got[i] == 1 for i in range(1, 61)) and all(got[i] == 100 for i in range(100, 160)) and got[300] == 299


def test_simhash_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(-2 ** 63, 2 ** 63, 12)
    prints = {int(c) for c in centres} | {0, -1}
    for c in centres[:6]:  # chains whose ends are further apart than one link
        at = int(c)
        for _ in range(25):
            for bit in rng.choice(64, rng.integers(1, 6), replace=False):
                at ^= (1 << int(bit)) if bit < 63 else -(1 << 63)
            prints.add(at)
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = {r["fingerprint"]: r["root"] for r in simhash.linked_fingerprints(df, 4).collect()}
    group = {p: {p} for p in prints}
    for a, b in itertools.combinations(prints, 2):
        if bin((a ^ b) & (2 ** 64 - 1)).count("1") <= 4 and group[a] is not group[b]:
            group[a] |= group[b]
            for x in group[b]:
                group[x] = group[a]
    assert got == {p: min(g) for p, g in group.items()}


def test_simhash_counts_shingles_with_repeats(spark, docs):
    import xxhash
    text = "A b c d  a B c d e"
    words = text.lower().split()
    shingles = Counter(" ".join(words[i:i + 4]) for i in range(len(words) - 3))
    hashes = {s: xxhash.xxh64_intdigest(s, 42) for s in shingles}
    want = sum(1 << b for b in range(64) if 2 * sum(n for s, n in shingles.items() if hashes[s] >> b & 1) > len(words) - 3)
    assert simhash.simhash(text, 4) & (2 ** 64 - 1) == want and simhash.simhash(None, 4) == 0
    got = {r["doc_id"]: r["component"] for r in simhash.simhash_groups(docs, "doc_id").collect()}
    assert got[0] == got[1] == got[2] == 0 and got[5] == got[6] == 4


def test_vectors_are_compared_within_every_length(spark):
    near = lambda n: [[1.0] * n, [1.0] * (n - 1) + [1.1], [1.0] * (n - 1) + [0.9]]
    vectors = [*near(3), *near(3), *near(2), *near(5), [1.0]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, v array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component"]) for r in embeddings.near_vectors(df, "vec_id", "v").collect()}
    assert got == {i: (5, 0) if i < 6 else (2, 6) if i < 9 else (2, 9) if i < 12 else (0, 12) for i in range(13)}


def test_near_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 32)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    vectors = [*(centres[i % 6] + rng.normal(size=8) * 0.3 for i in range(200)), centres[0], centres[0], 2 * centres[0]]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [1.0], []]
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate([*vectors, *odd])]
    got = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v").toPandas().set_index("vec_id").sort_index()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    assert got["n_links"].tolist() == [*close.sum(1), *[0] * len(odd)]
    group = embeddings.linked_groups(close)
    want = [i if group[i] < 0 else int(np.flatnonzero(group == group[i])[0]) for i in range(len(vectors))]
    assert got["component"].tolist() == [*want, *range(len(vectors), len(rows))]


def test_links_of_blocks_full_of_near_copies():
    rng = np.random.default_rng(5)
    at = np.concatenate([1 + rng.normal(size=(40, 8)) * 0.3, rng.normal(size=(20, 8))])[rng.permutation(60)]
    at /= np.linalg.norm(at, axis=1, keepdims=True)
    one, other = np.arange(0, 60, 2), np.arange(1, 60, 2)
    for left, right in ((one, one), (one, other)):
        near, close = embeddings.block_links(at, left, right, 0.9)
        got = {(near[i], near[j]) for i, j in np.argwhere(close)}
        pairs = {(i, j) for i in left for j in right if i != j and at[i] @ at[j] >= 0.9}
        assert got == pairs | {(j, i) for i, j in pairs}


def test_rule_statistics_by_hand():
    window = "a b c d e f g h"
    stats = dict(zip(quality.STATISTICS, quality.text_statistics(f"{window}\n{window}\n\n \nX* é|")))
    assert stats == {"n_words": 18, "word_chars": 20, "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": 16,
                     "n_echo_words": 0, "n_capitals": 1}
    assert quality.text_statistics(None) == (0,) * 7


def test_isolation_forest_rejects_odd_documents(spark):
    # Made-up prose and symbol-ridden junk.
    good, junk = "plain words make up this sound little document of prose ", "wo*** rd$$$ ju||| nk### "
    rows = [(i, (junk if i % 10 == 0 else good) + " ".join(f"w{(i + 1) * j}" for j in range(30))) for i in range(400)] + [(400, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = df.select("doc_id", (F.col("doc_id") % 10 != 0).alias("good")).filter("doc_id % 3 != 0")
    stats = quality.rule_statistics(df, "doc_id").persist()
    got = {r["doc_id"]: r["kept"] for r in quality.judge_quality(stats, labels, "doc_id").collect()}
    assert all(got[i] == (i % 10 != 0) for i in range(400)) and got[400] is False
    assert quality.judge_quality(stats, labels.limit(0), "doc_id").filter("kept").count() == 400


def test_isolation_forest_rejects_junk_of_kinds_without_labels(spark):
    # Made-up prose; the labelled junk has symbols, the other junk long random words or a line that returns again and again.
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(500)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    kinds = [lambda: "\n".join(prose(20) for _ in range(5)), lambda: prose(80).replace(" ", "*** "),
             lambda: " ".join(f"{rng.getrandbits(128):032x}" for _ in range(80)),
             lambda: "\n".join(f"{prose(4)}\nread more here" for _ in range(20))]
    rows = [(i, kinds[0 if i % 10 < 7 else i % 10 - 6]()) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = df.filter("doc_id % 10 < 8 and doc_id < 400").select("doc_id", (F.col("doc_id") % 10 < 7).alias("good"))
    stats = quality.rule_statistics(df, "doc_id").persist()
    got = quality.judge_quality(stats, labels, "doc_id").toPandas().set_index("doc_id")
    kind = np.maximum(got.index % 10 - 6, 0)
    assert not got["base_failed"].any() and not got["kept"][kind > 0].any() and got["kept"][kind == 0].mean() > 0.98


def test_grades_of_held_out_documents(spark):
    rng = random.Random(1)
    words = [f"{a}{b}o" for a in "bcdfglmnprst" for b in "aeiou"]
    marks = {0: "vile", 1: "dull***", 2: ""}
    rows = [(i, i % 3, " ".join(rng.choices(words, k=40) + [marks[i % 3]])) for i in range(900)]
    df = spark.createDataFrame([*rows, (900, 2, None)], "doc_id long, grade int, text string")
    labels = df.filter("doc_id < 600").select("doc_id", "grade")
    got = grading.grade_documents(df.drop("grade"), labels, "doc_id").toPandas().set_index("doc_id")
    held_out = got.loc[600:899]
    assert (held_out["kept"] == (held_out.index % 3 == 2)).mean() > 0.98
    assert held_out["expected_grade"].groupby(held_out.index % 3).mean().is_monotonic_increasing
    assert grading.grade_documents(df.drop("grade"), labels.limit(0), "doc_id").filter("kept").count() == 901


def test_main_text_of_marked_pages(spark):
    # Made-up pages with menus, notices, comments and broken markup.
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class=cookie-notice>We use "
            "cookies</div><article><h1>Head {0}</h1><p>First &amp; <b>bold\n text {0}, long enough.<br><p>Second one, also {0}."
            "<aside>Related</aside><form><p>Mail</form></article><div id='comments'><p>Nice!</p></div><footer>&copy; me</footer>")
    rows = [(i, page.replace("{0}", str(i)), "old") for i in range(60)] + [(60, None, ""), (61, "", ""), (62, "<!-- open", ""), (63, "< 5 & > 3", "")]
    got = {r["page_id"]: r["text"] for r in html.extract_text(spark.createDataFrame(rows, "page_id long, html string, text string"), "page_id").collect()}
    assert all(got[i] == f"Head {i}\n\nFirst & bold text {i}, long enough.\n\nSecond one, also {i}." for i in range(60))
    assert got[60] == got[61] == got[62] == "" and got[63] in ("", "< 5 & > 3")


@pytest.mark.parametrize("opening", [
    '<body class="no-sidebar">', "<body><form action=/>", '<body><div style="overflow:hidden">', '<body><div aria-hidden="false">',
    '<body><div class="overflow-hidden">', '<body><div class="has-comments social">', '<body><div id=header-layout><main>'])
def test_wrappers_with_furniture_words_keep_their_article(opening):
    # Made-up pages: plain ones, and ones inside a wrapper whose marks do not speak of the text.
    page = ("<nav><a href=/>Home</a> <a href=/a>About</a></nav><{0}><h1>Head</h1><p>First paragraph of the text.<p>Second paragraph, a longer one."
            "</{0}><div id=comments><p>{1}</div><footer>Some address</footer>")
    chatter = "Nice text, I liked it a lot! " * 10
    plain = [f"<html><body>{page.format(tag, chatter)}" for tag in ("article", "div")] * 30
    wrapped = [f"<html>{opening}{page.format(tag, chatter)}" for tag in ("article", "div")]
    want = "Head\n\nFirst paragraph of the text.\n\nSecond paragraph, a longer one."
    for learned in (plain, wrapped * 30):
        trees = html.fit_trees(learned)
        for source in wrapped:
            read = html.Page(source)
            assert read.text(trees.odds(np.array(read.features(), float)).tolist()) == want


# Made-up pages of one site: menu, advert, article and copyright line, in elements that say so.
SITE_PAGE = ("<!DOCTYPE html><html><head><title>{0}</title><script>var t='</p>'</script></head><body><nav><ul><li><a href=/a>Home {0}</a></li>"
             "<li><a href=/b>News</a></li></ul></nav><div class=ad>Buy {0} new shoes today.</div><article><h1>Head {0}</h1>{1}</article>"
             "<footer>&copy; {0} Site</footer></body></html>")
FIRST = "First paragraph of the article, which is long enough to count. " * 3
SOUND = f"<h1>Head</h1><p>{FIRST}</p><p>Two.</p>"


@pytest.fixture(scope="module")
def page_model():
    rng = random.Random(6)
    body = lambda: "".join(f"<p>{' '.join(rng.choices('abcdefgh', k=rng.randint(3, 90)))}.</p>" for _ in range(rng.randint(1, 9)))
    return html.fit_trees([SITE_PAGE.format(i, body()) for i in range(150)])


@pytest.mark.parametrize("body", [
    f"<article><h1>Head</h1><svg/><p>{FIRST}</p><p>Two.</p></article><footer>x</footer>",
    f"<article><h1>Head</h1><button>Share<p>{FIRST}</p><p>Two.</p></article><footer>x</footer>",
    f"<nav><a href=/>Home</a></nav><article><header><h1>Head</h1></header><p>{FIRST}</p><p>Two.</p></article><footer>x</footer>",
    f"<nav><a href=/>Home</a></nav><div class=post><div class='entry-header'><h1>Head</h1></div><p>{FIRST}</p><p>Two.</p></div><footer>x</footer>",
    f"<article><h1>Head</h1><p class='social-history'>{FIRST}</p><section class='related-work'><p>Two.</p></section></article>",
    f"<article>{SOUND}<div class='comments-area'><p>Nice one!</p></div></article><div id=comments><p>I liked it</p></div>",
    f"<div class=sidebar>Hi there</div><div>{SOUND}</div><div class=cookie-notice>We use cookies.</div><section id=comments><p>I liked it</p></section>",
    f"<div><a href=/a>Home</a> <a href=/b>News</a></div><div>Buy new shoes today.</div><div>{SOUND}</div><div>&copy; 2026 Site</div>"])
def test_main_text_of_pages_unlike_the_sample(page_model, body):
    page = html.Page(f"<!DOCTYPE html><html><head><title>T</title></head><body>{body}</body></html>")
    assert page.text(page_model.odds(np.array(page.features(), float)).tolist()) == f"Head\n\n{FIRST.strip()}\n\nTwo."


def test_main_text_of_held_out_pages_without_telling_names(page_model):
    rng = random.Random(7)
    for i in range(100):
        texts = [" ".join(rng.choices("ijklmnop", k=rng.randint(5, 90))) + "." for _ in range(rng.randint(2, 9))]
        source = SITE_PAGE.format(i, "".join(f"<p>{t}</p>" for t in texts)).replace(" class=ad", "")
        for name in ("nav", "article", "footer"):
            source = source.replace(f"<{name}>", "<div>").replace(f"</{name}>", "</div>")
        page = html.Page(source)
        assert page.text(page_model.odds(np.array(page.features(), float)).tolist()) == "\n\n".join([f"Head {i}", *texts])


def test_recurring_text_teaches_pages_without_article_elements():
    rng = random.Random(9)
    page = "<div><a href=/>Home</a></div><div class=x1>{0}</div><div class=x2>Call us any time.</div>"
    text = lambda: "".join(f"<p>{' '.join(rng.choices('abcdefgh', k=30))}.</p>" for _ in range(3))
    model = html.fit_trees([page.format(text()) for _ in range(60)])
    for body in (text() for _ in range(20)):
        read = html.Page(page.format(body))
        assert read.text(model.odds(np.array(read.features(), float)).tolist()) == body.replace("</p><p>", "\n\n")[3:-4]


def test_hidden_is_an_attribute_of_its_own():
    assert "hidden" in html.mark_words("div", " id=a hidden") and "hidden" in html.mark_words("div", ' HIDDEN="" id="a"')
    for other in ('style="overflow:hidden"', 'aria-hidden="false"', 'title="hidden"', 'class="overflow-x-hidden"', "data-hidden"):
        assert "hidden" not in html.mark_words("div", " " + other)


def test_operators_accept_empty_tables(spark, docs):
    none = docs.limit(0)
    assert substrings.remove_repeated_strings(none, "doc_id").count() == 0
    assert lines.drop_repeated_lines(none, "doc_id").count() == 0
    assert simhash.simhash_groups(none, "doc_id").count() == 0
    assert packing.pack_documents(none).count() == 0
    assert quality.rule_statistics(none, "doc_id").count() == 0
    assert html.extract_text(none.select("doc_id", F.col("text").alias("html")), "doc_id").count() == 0
    assert embeddings.near_vectors(none.select("doc_id", F.array(F.lit(1.0)).alias("v")), "doc_id", "v").count() == 0
    sized = none.select("doc_id", "source", F.lit(1).cast("long").alias("size"))
    assert mixing.plan_mix(sized, "doc_id", [1.0]).count() == 0
