"""Ranked search, license notices and spelling variants against brute-force versions, on rows built here."""

import collections
import math
import random
import re

import numpy as np
import pytest

from skyledger.llm import lexical, licenses, variants
from skyledger.llm.licenses import Notice

DOCS = "doc_id long, text string, id string, row string, n_words string, score string, run string"


def documents(rows, texts):
    return rows([(i, t, *["clash"] * 5) for i, t in texts], DOCS)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def passage(seed, n, vocabulary):
    draw = random.Random(seed)
    return " ".join(f"w{min(draw.randrange(1, vocabulary), draw.randrange(1, vocabulary))}" for _ in range(n))


# ---------------------------------------------------------------- ranked search

def ranked(texts, query, best):
    counts = [(i, collections.Counter(words(t))) for i, t in texts]
    sizes = [sum(c.values()) for _, c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    found = []
    for (i, tf), size in zip(counts, sizes):
        m = 75 + 25 * size * n // total if total else 0
        score = 0
        for term in words(query):
            df = sum(term in c for _, c in counts)
            if tf[term]:
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * tf[term] // (1000 * tf[term] + 12 * m))
        if score > 0 and i is not None:
            found.append((-score, i))
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:best], 1)]


@pytest.mark.parametrize("block_chars", [1_000_000, 40])
def test_search_equals_brute_force(rows, block_chars):
    texts = [(i, passage(i, 5 + i % 60, 80)) for i in range(300)]
    texts += [(1000 - i, "Rare Été w1 rare") for i in range(40)] + [(2000, None), (2001, ""), (2002, "..."), (None, "rare rare"), (7, "rare")]
    texts += [(3000, "w5 " * 30_000)]
    queries = [(1, "w1 w2 w70 W70 w75"), (2, "été RARE"), (3, None), (4, "unheard of"), (5, passage(9, 60, 80)), (None, "w5")]
    got = lexical.search(documents(rows, texts), rows(queries, "item_id long, text string"), best=5, block_chars=block_chars).collect()
    for item, query in queries:
        own = sorted((r["rank"], r["doc_id"], r["score"]) for r in got if r["item_id"] == item)
        assert own == ranked(texts, query, 5)


def test_search_stops_taking_up_documents():
    """Once ten documents hold the rare term, those that hold only the common one are not scored."""
    parsed = lexical.parse_queries(["rare common"])
    rare = int(np.flatnonzero(parsed.vocabulary == lexical.parse_queries(["rare"]).vocabulary[0])[0])
    weights = np.full(2, 10, np.int64)
    weights[rare] = 9000
    scorer = lexical.Scorer(parsed, weights, 1000, 100_000, 10)
    first, second = (np.arange(10), np.full(10, 5)), (np.arange(1000), np.full(1000, 1))
    found, scores = scorer._score([first, second], np.array([5, 1]), 1000, np.zeros(0, np.int64))
    assert found.tolist() == list(range(10)) and set(scores.tolist()) == {6}


def test_search_of_empty_tables(rows):
    docs, queries = documents(rows, [(1, "a b")]), rows([(1, "a")], "item_id long, text string")
    assert lexical.search(docs.limit(0), queries).count() == 0
    assert lexical.search(docs, queries.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    assert lexical.search(docs, queries.limit(0)).count() == 0


# ---------------------------------------------------------------- license notices

def test_phrases_equal_brute_force(rows):
    pieces = ["MIT License", "mit", "license", "apache-license", "General Public", "license.", "public license", "x", "é", "\n"]
    draw = random.Random(3)
    texts = [(i, " ".join(draw.choice(pieces) for _ in range(draw.randrange(25)))) for i in range(60)]
    texts += [(1, "mit license"), (1, "mit license"), (None, "the MIT license"), (99, None), (100, ""), (101, "?!"), (102, "mit license " * 5000)]
    got = licenses.find_licenses(documents(rows, texts), licenses.PHRASES).collect()
    found = collections.Counter((r["doc_id"], r["n_words"], tuple((f["label"], f["start"], f["stop"]) for f in r["found"])) for r in got)
    want = collections.Counter()
    for i, text in texts:
        own = words(text)
        places = [(n.label, k, k + len(n.text.split())) for n in licenses.PHRASES for k in range(len(own)) if own[k:k + len(n.text.split())] == n.text.split()]
        want[i, len(own), tuple(sorted(places))] += 1
    assert found == want


def test_notices_with_inserted_and_missing_words(rows):
    notice = next(n for n in licenses.NOTICES if n.label == "mit")
    own = notice.text.split()
    changed = own[:9] + ["hereby", "also"] + own[9:]
    texts = [(1, "x y " + notice.text.upper() + " z"), (2, " ".join(changed)), (3, " ".join(own[:6] + own[7:])), (4, " ".join(own[:8])),
             (5, " ".join(reversed(own))), (6, notice.text + " and again " + notice.text)]
    got = {r["doc_id"]: r["found"] for r in licenses.find_licenses(documents(rows, texts), [notice]).collect()}
    assert [(f["start"], f["stop"], f["score"]) for f in got[1]] == [(2, 2 + len(words(notice.text)), 1.0)]
    assert len(got[2]) == len(got[3]) == 1 and got[3][0]["score"] < 1
    assert got[4] == got[5] == []
    assert len(got[6]) == 2


def test_licenses_of_empty_tables_and_short_notices(rows):
    docs = documents(rows, [(1, "mit")])
    assert licenses.find_licenses(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        licenses.find_licenses(docs, [Notice("mit", "mit", True)])


# ---------------------------------------------------------------- spelling variants

def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("filter_bytes", [variants.FILTER_BYTES, 16])
def test_variants_equal_all_pairs(rows, filter_bytes):
    draw = random.Random(5)
    counts = {"".join(draw.choice("abé") for _ in range(draw.randrange(2, 7))): draw.choice([1, 2, 3, 10, 11, 60, 400]) for _ in range(150)}
    counts |= {"naïveté": 2, "naivete": 9, "𝒳aaa": 3, "aaaa": 20, "z" * 3000: 2, "z" * 2999: 12}
    data = [(w, "clash", "clash") for w, n in counts.items() for _ in range(n)] + [(None, "", ""), ("", "", "")]
    got = variants.group_variants(rows(data, "word string, n string, form string"), least_length=3, least_count=2, filter_bytes=filter_bytes).collect()
    kept = {w: n for w, n in counts.items() if len(w) >= 3 and n >= 2}
    close = {w: [x for x in kept if near(w, x)] for w in kept}
    forms = {w: min(c, key=lambda x: (-kept[x], x)) for w, c in close.items() if c}
    forms = {w: f for w, f in forms.items() if kept[f] >= 5 * kept[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    want = {(w, forms.get(w), root(w), n, len(close[w]), kept.get(forms.get(w))) for w, n in kept.items()}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert any(root(w) != f for w, f in forms.items())


def test_variants_of_no_words(rows):
    assert variants.group_variants(rows([("abcdefg",)], "word string")).count() == 0
    assert variants.group_variants(rows([], "word string")).count() == 0
