"""Token counts, token alignment and ranked search against plain versions. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from retentio.llm import jobs, ranked_search, token_alignment, token_counts

LOWER = {c: c + 32 for c in range(65, 91)}
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [
    None, "", " ", "\n", "x", "...!?", "it's 'so' ''s DON'T we'll're", "a  b ", "  lead", "trail ", "a▁b", "<s> <|endoftext|>x<|startoftext|>", "1234 12a3 ½Ⅷ", "日本語 テキスト。はい",
    "\x00 é  \n\n  z", "a" * 3000, "ab" * 2000, "ΣΑΣ ΟΔΟΣ İ é ́x", "😀😀 👩‍👩‍👧 \U0001ccf0", "ﬁ a　b \xa0c", "Ᲊ newer letter",
]


def folder():
    return os.environ["TOKENIZER_DIR"]


def make_texts(seed=11, n=60):
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeinorstéLM") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    texts = [" ".join(rng.choices(words, weights, k=rng.randint(1, 120))) for _ in range(n)]
    return texts + [texts[3], texts[3], texts[5] + ".\n" + texts[6]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "kept", "old") for i, t in enumerate(make_texts() + ODD)], "doc_id long, text string, source string, n_tokens string").repartition(3)


def test_token_counts_equal_the_library(spark, docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(folder(), token_counts.VOCABULARY))
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, limit=100).collect()}
    for i, text in enumerate(make_texts() + ODD):
        count = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit, got[i].source) == (count, len((text or "").encode()), count > 100, "kept"), text


def test_token_counts_of_random_signs_and_of_long_texts_in_pieces(monkeypatch, spark):
    from tokenizers import Tokenizer

    path = os.path.join(folder(), token_counts.VOCABULARY)
    library, rng = Tokenizer.from_file(path), random.Random(2)
    texts = ["".join(rng.choice("aaabtthhee nis'tre'll\"1.!éΣ日\n") for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert token_counts.count_texts(texts, path).tolist() == want
    whole = " ".join(make_texts())
    parts = list(token_counts.pieces(whole, 500))
    assert len(parts) > 10 and "".join(parts) == whole
    assert token_counts.count_texts(parts, path).sum() == len(library.encode(whole, add_special_tokens=False).ids)


def plain_search(docs, items, count):
    found = {i: Counter(TERM.findall((t or "").translate(LOWER))) for i, t in docs}
    size = {i: sum(c.values()) for i, c in found.items()}
    n, total = sum(s > 0 for s in size.values()), sum(size.values())
    held = Counter(w for c in found.values() for w in c)
    out = []
    for item, text in items:
        weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) for w in set(TERM.findall((text or "").translate(LOWER)))}
        score = {i: sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * (50 + 50 * size[i] * n // total))) for t, w in weight.items() if c[t]) for i, c in found.items()}
        best = sorted((-s, i) for i, s in score.items() if s > 0)[:count]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return out


@pytest.mark.parametrize("limits", [{}, {"TREE_DOCUMENTS": 7, "STEP": 2, "QUERY_BYTES": 300, "WAITING_NODES": 50}])
def test_search_equals_scoring_every_document(spark, docs, limits, monkeypatch):
    for name, value in limits.items():
        monkeypatch.setattr(ranked_search, name, value)
    texts = make_texts() + ODD
    items = [(i, t) for i, t in enumerate(make_texts(seed=12, n=7) + texts[3:5] + ["nothing-like-it", None, "", "日本語"])]
    table = spark.createDataFrame([*items, items[0]], "item_id int, text string")  # one item is stored twice
    got = ranked_search.search(docs, table, count=5)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(plain_search(list(enumerate(texts)), items, 5))


def plain_links(texts):
    """Tokens, groups and links of every text, token by token; None where a text has no tokens."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(folder(), "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder(), token_alignment.PIECES))
    b_bytes = lambda p: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
    sizes = {i: len(t) for t, i in a.get_vocab().items()}  # one printable letter stands for each byte
    for text in texts:
        whole = f" {text}".encode()
        b_ids = b.encode(text or "")
        if not text or b"".join(b_bytes(b.id_to_piece(i)) for i in b_ids) != whole:
            yield None
            continue
        a_ids = a.encode(f" {text}", add_special_tokens=False).ids
        ends = [np.cumsum([sizes[i] for i in a_ids]).tolist(), np.cumsum([len(b_bytes(b.id_to_piece(i))) for i in b_ids]).tolist()]
        groups, at = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append(tuple([i for i, e in zip(ids, own) if at < e <= end] for ids, own in zip((a_ids, b_ids), ends)))
            at = end
        yield len(a_ids), len(b_ids), groups


@pytest.mark.parametrize("limits", [{}, {"PART_PAIRS": 50, "BLOCK_PARTS": 3, "HELD_PAIRS": 100, "SEGMENT": 16}])
def test_token_links_equal_walking_through_both_lists(spark, docs, limits, monkeypatch):
    for name, value in limits.items():
        monkeypatch.setattr(token_alignment, name, value)
    want = list(plain_links(make_texts() + ODD))
    links = [[(x, y) for a, b in w[2] for x in a for y in b] if w else [] for w in want]
    count = Counter(pair for own in links for pair in set(own))
    best = Counter()
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    got = {r.doc_id: r for r in token_alignment.link_tokens(docs).collect()}
    assert len(got) == len(want) and sum(w is None for w in want) == 3
    for i, w in enumerate(want):
        spelled = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in w[2]) if w else ""
        assert (got[i].n_a, got[i].n_b, got[i].n_groups, got[i].n_links) == ((*w[:2], len(w[2]), len(links[i])) if w else (0, 0, 0, 0))
        assert got[i].groups == (hashlib.sha256(spelled.encode()).hexdigest() if w else "")
        assert (got[i].n_best, got[i].count_sum) == (sum(count[p] == best[p[0]] for p in links[i]), sum(count[p] for p in links[i]))
        assert got[i].source == "kept"


def test_perfect_hash_numbers_all_keys_and_no_others():
    keys = np.random.default_rng(1).choice(1 << 31, 5000, replace=False)
    part = token_alignment.part_of(keys, 3)
    made = [token_alignment.PairNumbers.fields(keys[part == p]) for p in range(3)]
    numbers = token_alignment.PairNumbers([m[0] for m in made], [m[1] for m in made], np.concatenate([m[2] for m in made]))
    assert sorted(numbers.find(keys, part).tolist()) == list(range(5000))
    others = np.setdiff1d(np.arange(20000), keys)
    assert (numbers.find(others, token_alignment.part_of(others, 3)) == -1).all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, item_id long")
    some = spark.createDataFrame([(1, "a text", 1)], none.schema)
    assert token_counts.count_tokens(none).count() == token_alignment.link_tokens(none).count() == 0
    assert ranked_search.search(none, some).count() == ranked_search.search(some, none).count() == ranked_search.search(none, none).count() == 0


def test_jobs_over_a_data_folder(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()]
    assert sorted(map(tuple, jobs.benchmark_matches(spark, data_dir).collect())) == sorted(plain_search(docs.items(), items, 50))
    counts = {r.doc_id: r for r in jobs.document_token_counts(spark, data_dir).collect()}
    assert counts.keys() == docs.keys() and all(r.over_limit == (r.n_tokens > 2048) for r in counts.values())
    linked = jobs.linked_tokens(spark, data_dir)
    assert linked.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"] and linked.count() == len(docs)
