"""The text operators against brute-force versions on small rows. All texts are made up for the tests."""

import hashlib
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest

from retentio.llm import decontamination, embedding_links, html_text, jaccard_join, language_id, packing, prefix_trees, suffix_sorting, toxicity, url_rules
from retentio.llm.tokens import Tokens

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def make_texts(seed=3):
    """Random words with shared passages, copies, repeated lines, and odd rows at the end."""
    rng = random.Random(seed)
    words = [f"w{i}é" if i % 7 == 0 else f"Word{i}" for i in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, line = prose(45), prose(12)
    texts = [prose(rng.randint(1, 150)) for _ in range(30)]
    texts += [f"{prose(20)}\n{passage} {prose(rng.randint(0, 30))}" for _ in range(6)]
    texts += [texts[3], texts[3], "\n".join([line] * 9), "a" * 700, texts[5] + " end", texts[31].replace("Word1 ", "other ")]
    return texts + [None, "", "   \n", "!!! ...", "x", "日本語 " * 60]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(make_texts())]
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, n_words string")  # one row is stored twice


def test_cut_repeats_equals_counting_all_windows(spark, docs):
    texts = dict(enumerate(make_texts()))
    split = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in texts.items()}
    seen = Counter(tuple(w[i : i + 35]) for w in split.values() for i in range(len(w) - 34))
    got = {r.doc_id: r for r in prefix_trees.cut_repeats(docs, plain=True).collect()}
    assert got.keys() == texts.keys()
    for doc, words in split.items():
        gone = {j for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert (got[doc].n_words, got[doc].n_removed) == (len(words), len(gone))
        assert got[doc].text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_cut_repeats_keeps_the_layout_of_what_is_left(spark, docs):
    got = {r.doc_id: r for r in prefix_trees.cut_repeats(docs).collect()}
    for doc, text in enumerate(make_texts()):
        if got[doc].n_removed == 0:
            assert got[doc].text == text


@pytest.mark.parametrize("wide", [suffix_sorting.WIDE_GROUP, 1])
def test_cut_earlier_strings_equals_a_set_of_all_strings(spark, docs, wide, monkeypatch):
    monkeypatch.setattr(suffix_sorting, "WIDE_GROUP", wide)
    got = {r.doc_id: r for r in suffix_sorting.cut_earlier_strings(docs, length=100).collect()}
    seen = set()
    for doc, text in enumerate(make_texts()):
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        row = got[doc]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), len(gone), sum(i - 1 not in gone for i in gone))
        assert bytes(row.kept) == bytes(b for i, b in enumerate(data) if i not in gone)


@pytest.mark.parametrize("block", [jaccard_join.BLOCK, 3])
def test_near_duplicates_equal_all_pairs(spark, docs, block, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    sets = {}
    for doc, text in enumerate(make_texts()):
        words = ALNUM.findall((text or "").translate(LOWER))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    links = {a: {b for b in sets if b != a and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    once = docs.dropDuplicates(["doc_id"])
    got = {r.doc_id: r for r in jaccard_join.near_duplicates(once).collect()}
    for doc in sets:
        reached, todo = {doc}, [doc]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        assert (got[doc].class_id, got[doc].n_links) == (min(reached), len(links[doc]))


@pytest.mark.parametrize("at_once", [decontamination.MAX_WINDOWS, 20])
def test_decontamination_equals_a_search_for_every_window(spark, docs, at_once, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_WINDOWS", at_once)
    texts = make_texts()
    items = {1: texts[31][150:420], 2: "日本語 日本語", 3: None, 4: "...", 5: texts[0].upper(), 10: texts[31][150:420], 6: "x"}
    got = {r.doc_id: r for r in decontamination.mark(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()}
    for doc, text in enumerate(texts):
        words, hit, found = ALNUM.findall((text or "").translate(LOWER)), set(), set()
        for item, content in items.items():
            wanted = ALNUM.findall((content or "").translate(LOWER))
            size = min(13, len(wanted))
            windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if size and tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item))
        assert (got[doc].n_words, got[doc].n_hit, got[doc]["items"]) == (len(words), len(hit), sorted(found))
        assert got[doc].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_cut_hits_leaves_the_other_words(spark):
    docs = spark.createDataFrame([(1, "before one two three after"), (2, None)], "doc_id long, text string")
    marked = decontamination.mark(docs, spark.createDataFrame([(1, "One, two three!")], "item_id long, text string"))
    assert {r.doc_id: (r.text or "").split() for r in decontamination.cut_hits(marked).collect()} == {1: ["before", "after"], 2: []}


@pytest.mark.parametrize("cell", [embedding_links.CELL, 50])
def test_embedding_links_equal_all_cosines(spark, cell):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 64))
    base[200:] = base[:100] + rng.normal(size=(100, 64)) * 0.15
    rows = [(i, v.tolist(), int(i % 100) % 2) for i, v in enumerate(base)]
    rows += [(900, None, 1), (901, [0.0] * 64, 1), (902, [None] + [1.0] * 63, 1), (903, [float("nan")] * 64, 0), (904, base[7].tolist(), None), (905, (base[7] * 9).tolist(), 1), (906, [1.0, 2.0], 1)]
    got = {r.vec_id: r for r in embedding_links.link(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), cell=cell).collect()}
    usable = [r for r in rows if r[0] < 900 or r[0] == 905]
    unit = np.array([r[1] for r in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in usable])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :]) & ~np.eye(len(usable), dtype=bool)
    found = sum(got[r[0]].n_links for r in usable)
    assert near.sum() >= 200 and 0.95 * near.sum() <= found <= near.sum()
    assert got[905].component_id == 7 and not got[905].kept
    assert all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902, 903, 904, 906))


def test_equal_vectors_are_links_and_repeated_rows_are_not(spark):
    rng = np.random.default_rng(2)
    one, other = rng.normal(size=(2, 64))
    rows = [(i, one.tolist(), 1) for i in range(10, 40)] + [(5, (one + 0.01 * other).tolist(), 1)] + [(50, other.tolist(), 1), (60, other.tolist(), 2)]
    got = embedding_links.link(spark.createDataFrame(rows + rows[-4:], "vec_id long, embedding array<float>, label int")).collect()
    assert len(got) == len(rows) + 4
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got}
    assert found == {5: (30, 5, True), 50: (0, 50, True), 60: (0, 60, True)} | {i: (30, 5, False) for i in range(10, 40)}


def test_pieces_put_together_are_the_documents(spark, docs):
    import os

    tokens = Tokens(os.environ["TOKENIZER_DIR"])
    texts = make_texts() + ["<|endoftext|> two  spaces \n it's", "word " * 5000]
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)).collect()
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tokens.encode(text or "") == ids[:-1].tobytes()
        at = 0
        for r in sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, (0,))[0]
        sequences[r.sequence_id] = (r.offset + r.length, r.sequence_length)
    assert sum(used != size for used, size in sequences.values()) <= 1


def test_longest_rule_decides(spark):
    rules = [url_rules.Rule("block", "net"), url_rules.Rule("allow", "example.net", "/en/"), url_rules.Rule("block", "com", "/a"), url_rules.Rule("allow", "com", "/a")]
    cases = {
        "http://WWW.Example.net/en/x?q": ("www.example.net", "/en/x", "example.net/en/", "allow"), "http://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"), "http://x.com/about": ("x.com", "/about", "com/a", "block"),
        "http://x.net": ("x.net", "", None, "allow"), "x.net/en/": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    got = url_rules.judge(spark.createDataFrame([(u, "old") for u in cases], "url string, verdict string"), rules).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == cases


@pytest.mark.parametrize("block", [url_rules.BLOCK, 7])
def test_url_rules_equal_trying_each_rule(spark, block):
    rng = random.Random(6)
    hosts, ends = ["a", "b.a", "B.a", "c.b.a", "bb.a", ""], ["", "/", "/x", "/x/", "/x/y", "/xy", "//"]
    rules = [url_rules.Rule(rng.choice(["allow", "block"]), rng.choice(hosts[:5]), rng.choice(ends)) for _ in range(40)]
    urls = [f"{scheme}{host}{end}{rest}" for scheme in ("http://", "x") for host in hosts for end in ends for rest in ("", "?/x", "#a", "z")] + [None, ""]
    pages = spark.createDataFrame(list(enumerate(urls)) * 2, "page_id long, url string")
    got = url_rules.judge(pages, rules, block=block).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        fit = [x for x in rules if f".{r.host}".endswith(f".{x.host.lower()}") and r.path.startswith(x.path)]
        best = max(fit, key=lambda x: (len(x.text), len(x.host), x.verdict), default=None)
        assert ((r.rule or "").lower(), r.verdict) == ((best.text.lower(), best.verdict) if best else ("", "allow"))


def test_main_text_of_odd_pages(spark):
    article = "<h1>Title</h1><p>First &amp; <b>bold</b>\n words of some length here<br>next<p>Second, with a <a href=x>link</a> in it"
    page = f"<html><body class='with-sidebar'><header>Site</header><div class='menu'><p>Menu</p></div><div class='post-{{}}'>{article}<div class=comments><p>Nice!</p></div></div><aside>Side</aside><form>Mail</form><footer>Foot</footer></body></html>"
    text = "Title\n\nFirst & bold words of some length here next\n\nSecond, with a link in it"
    rows = [(i, "http://a.org/x", page.format(i)) for i in range(4)] + [(10, None, page.format(1)), (11, "http://b.org", None), (12, "http://b.org", ""), (13, "http://a.org/", "<p>Only this"), (14, "http://c.org", "<article><p>cut off </p")]
    got = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: text, 1: text, 2: text, 3: text, 10: text, 11: "", 12: "", 13: "Only this", 14: "cut off"}


def own_text(page):
    return html_text.text_under(html_text.blocks(page), None)


@pytest.mark.parametrize("layout", ["class='content-with-sidebar'", "id=page class=has-sidebar", "class='layout-sidebar'", "class=comments-open", "class='page-header-fixed'"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_layouts_named_after_what_stands_beside_the_article(layout, tag):
    article = "<h1>Title</h1><p>The article says something.</p><h2 id=related-work>Related work</h2><p id=search>More.</p><h3><span id=Search>Search</span></h3><p>End.</p>"
    beside = "<div class=sidebar><p>About the author of this</p></div><div class=comments><article><p>A reply that is very much longer than all of the article and its headings, as it happens on some pages</p></article></div>"
    text = "Title\n\nThe article says something.\n\nRelated work\n\nMore.\n\nSearch\n\nEnd."
    assert own_text(f"<body><div {layout}><{tag}>{article}</{tag}>{beside}</div></body>") == text
    assert own_text(f"<body><div {layout}><{tag}>{article}{beside}</{tag}></div></body>") == text
    assert own_text(f"<body><div {layout}><{tag}>{article}</{tag}></div>{beside}</body>") == text


def test_articles_split_over_containers_are_whole(spark):
    body = "<p>The body of page {0} holds most of its text, and all of it stands in one container.</p>"
    parts = f"<h1>Title {{0}}</h1><p>Lead {{0}}</p><div class=body>{body}</div><section class=more><p>More {{0}}</p></section>"
    links = "<div class=list><a href=a>Another page {0}</a> <a href=b>And another</a></div>"
    slogan = "<div class=bottom>The same words on all pages</div>"
    layouts = {
        "a.org": f"<body><article>{parts}</article>{links}{slogan}</body>", "b.org": f"<body><main>{parts}</main>{links}{slogan}</body>",
        "c.org": f"<body><div class=page>{parts}</div>{links}{slogan}</body>", "d.org": f"<body>{parts}</body>", "e.org": parts,
    }
    rows = [(10 * i + n, f"http://{host}/{n}", layout.format(n)) for i, (host, layout) in enumerate(layouts.items()) for n in range(3)]
    got = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {r[0]: f"Title {n}\n\nLead {n}\n\n{body[3:-4].format(n)}\n\nMore {n}" for r in rows for n in [r[0] % 10]}


@pytest.mark.parametrize("tag", ['<p class="a"">', "<p title=Bob's>", "<p title=5\">", '<p "class=a>', "<p title = 'a > b' x='>'>", '<p title="a > b">', "<p title=>"])
def test_tags_with_stray_quotes_end_at_their_own_bracket(tag):
    # broken markup, made up for the test
    page = f"<article>{tag}First</p><p>Second, it's</p><p class=\"b\" title='c'>Third</p></article>"
    assert own_text(page) == "First\n\nSecond, it's\n\nThird"


PARTS_OF_A_SENTENCE = {
    "<em class='ad-hoc'>it</em>": " it", "<span class='search-term'>it</span>": " it", "<code class=x><span class='comment'># it</span></code>": " # it",
    "</p><p class='menu-item'>it": "\n\nit", "<math><mi>x</mi><mo>=</mo><mn>1</mn></math>": " x=1", "<button>it": " it", "<button><div>Share</div></button>": "",
    "<script src=https://c.example/>if (a<b) it();</script>": "", "<video src=it>": "", "<video><p>old browser</p></video>": "", "<svg/>it": " it", "<svg><text>it</text></svg>": "",
    "<span class='ad'>Buy <span>it</span> now</span>": "", "<b class=ad-banner>Buy it</b>": "",
}


@pytest.mark.parametrize("part", PARTS_OF_A_SENTENCE)
def test_names_of_parts_of_a_sentence_remove_only_adverts(part):
    page = f"<body><article><h1>Title</h1><p>The article says {part} and goes on.</p><p>End.</p></article><p>Not this</p></body>"
    assert own_text(page) == f"Title\n\nThe article says{PARTS_OF_A_SENTENCE[part]} and goes on.\n\nEnd."


def test_a_text_is_the_same_with_more_pages_of_its_site(spark):
    page = "<body><div class=text><div class=lead>The same opening on all pages.</div><p>Page {} says something longer of its own after that.</p></div></body>"
    for count in (1, 2, 5):
        rows = [(i, "http://a.org/", page.format(i)) for i in range(count)]
        got = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).where("page_id = 0").first()
        assert got.text == "The same opening on all pages.\n\nPage 0 says something longer of its own after that."


@pytest.mark.parametrize("tag", ["<div>", "<div class=sidebar>", "<article>", "<button>", "<span class=ad>", "<p><b>"])
def test_thousands_of_unclosed_elements_take_no_longer_than_their_text(tag):
    start = time.process_time()
    own_text(f"{tag}x" * 20_000)
    assert time.process_time() - start < 5


def test_a_sidebar_may_be_longer_than_the_article():
    assert own_text("<div class=page><h1>Title</h1><p>Short</p></div><div class=sidebar><p>About the author, at greater length</p></div>") == "Title\n\nShort"
    assert own_text("<div class=page><h1>Title</h1><div class='text share-enabled'><p>All of the article is here</p></div></div>") == "Title\n\nAll of the article is here"


def test_an_advert_is_no_text_of_an_empty_article():
    assert own_text("<body><div class=ad>Buy this</div><article></article></body>") == ""


def test_classifiers_are_right_on_unseen_rows(spark):
    rng = random.Random(5)
    tongues = {"aa": "ba be bi bo".split(), "bb": "ku ko ki ka".split()}
    rows = []
    for i in range(400):
        lang, toxic = ("aa", "bb")[i % 2], int(i % 5 == 0)
        words = ["".join(rng.choice(tongues[lang]) for _ in range(3)) for _ in range(20)]
        rows.append((i, " ".join(words + ["nastyword"] * toxic), lang, toxic))
    schema = "doc_id long, text string, lang string, toxic int"
    train, test = spark.createDataFrame(rows[:300], schema), spark.createDataFrame([*rows[300:], (900, None, None, None), (901, "12 !", None, None)], schema)
    found = {r.doc_id: r for r in language_id.predict(test, language_id.train(train)).collect()}
    assert all(found[r[0]].lang_pred == r[2] and 0 <= found[r[0]].score <= 1 for r in rows[300:])
    assert found[900].lang_pred == found[901].lang_pred == "und"
    scored = {r.doc_id: r for r in toxicity.score(test, toxicity.train(train)).collect()}
    assert all(scored[r[0]].predicted == r[3] for r in rows[300:]) and scored[900].predicted == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, embedding array<float>, label int, url string, html string, item_id long")
    for result in (
        prefix_trees.cut_repeats(none), suffix_sorting.cut_earlier_strings(none), jaccard_join.near_duplicates(none), decontamination.mark(none, none),
        embedding_links.link(none, id_col="doc_id"), html_text.extract(none), packing.pack(none), url_rules.judge(none, []), toxicity.score(none, toxicity.train(none, label_col="label")),
    ):
        assert result.count() == 0


def test_languages_without_labelled_text(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    for table in (docs, docs.limit(0)):
        found = language_id.predict(docs, language_id.train(table)).collect()
        assert [(r.lang_pred, r.score, r.trusted) for r in found] == [("und", 0.0, False)] * 2
        assert language_id.predict(docs.limit(0), language_id.train(table)).count() == 0
