"""Text operators against brute-force versions, exact round trips and held-out accuracy, on rows built here."""

import collections
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import contamination, language, mixing, near_duplicates, personal_data, secrets
from skyledger.llm.tagger import Tagger, character_codes

DOCS = "doc_id long, text string, lang string, source string, n_words string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def passage(seed, n, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


# ---------------------------------------------------------------- benchmark passages

def covered_words(text, items):
    """(words, hit words, item ids) by comparing every window with every place."""
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        parts = words(item_text)
        size = min(13, len(parts))
        windows = {tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)} if parts else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block_chars", [1_000_000, 150])
def test_passages_equal_brute_force(spark, rows, block_chars):
    items = [(1, passage(1, 20)), (2, passage(1, 20)), (3, "Été; À bientôt"), (4, ""), (5, None), (6, passage(2, 13)), (7, passage(3, 12)), (7, "one two")]
    texts = [passage(1, 20), "x " + passage(1, 20)[:-5] + " y", "so Été À; bientôt!", "", None, "...", passage(2, 13).upper() + "." + passage(2, 13),
             passage(4, 30) + " " + passage(1, 20) + passage(5, 4000), passage(3, 12), "One", "two", "ONE\ntwo one two", passage(2, 12)]
    docs = rows([(i, t, "en", "s", "clash") for i, t in enumerate(texts + texts[:2])], DOCS)
    got = contamination.find_passages(docs, rows(items, "item_id long, text string"), block_chars=block_chars).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        want = covered_words(row["text"], [x for x in items if x[1]])
        assert (row["passages"]["n_words"], row["passages"]["n_hit"], row["passages"]["items"]) == want
        assert row["n_words"] == "clash"


def test_passages_of_empty_tables(rows):
    items, docs = rows([], "item_id long, text string"), rows([(1, "a b", "en", "s", "")], DOCS)
    assert contamination.find_passages(docs, items).first()["passages"]["n_hit"] == 0
    assert contamination.find_passages(docs.limit(0), items).count() == 0
    assert contamination.drop_contaminated(docs, rows([(1, "A, b")], "item_id long, text string")).count() == 0


# ---------------------------------------------------------------- near duplicates

def shingle_counts(text):
    own = words(text)
    return collections.Counter([tuple(own)] if 0 < len(own) < 5 else [tuple(own[i:i + 5]) for i in range(len(own) - 4)])


def classes_by_pairs(docs):
    top = {i: i for i, _ in docs}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    for (a, s), (b, t) in itertools.combinations([d for d in docs if d[1] is not None], 2):
        one, other = shingle_counts(s), shingle_counts(t)
        union = (one | other).total()
        if s == t or (union and (one & other).total() >= 0.8 * union):
            a, b = find(a), find(b)
            top[max(a, b)] = min(a, b)
    return {i: find(i) for i, _ in docs}


def test_near_duplicate_classes_equal_all_pairs(rows):
    draw, texts = random.Random(4), ["", "", None, None, "...", "!", "one two", "One, two!", "one two three", "a a a a a a a a a", "a a a a a a a a a a"]
    for group in range(12):
        base = passage(group, 60 + 40 * group).split()
        texts += [" ".join(base), " ".join(base)]
        for _ in range(14):
            changed = list(base)
            for _ in range(draw.randrange(1 + len(base) // 18)):
                changed[draw.randrange(len(changed))] = f"n{draw.randrange(10 ** 6)}"
            texts.append(" ".join(changed))
    docs = list(enumerate(texts))
    frame = rows([(i, t, "en", "s", "") for i, t in docs], DOCS)
    got = near_duplicates.near_duplicate_classes(frame).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == classes_by_pairs(docs)
    assert sum(1 / r["class_size"] for r in got) == pytest.approx(len({r["class_id"] for r in got}))
    kept = near_duplicates.keep_one_of_each(frame)
    assert kept.columns == frame.columns and kept.count() == len({r["class_id"] for r in got})
    assert near_duplicates.near_duplicate_classes(frame.limit(0)).count() == 0


def test_one_row_stays_of_repeated_rows_and_ids(rows):
    one, other, near = passage(1, 60), passage(2, 60), passage(1, 60) + " more"
    made = [(1, one), (1, one), (1, near), (1, other), (2, other), (None, one), (None, passage(3, 60)), (None, passage(3, 60)), (5, None), (None, None)]
    kept = near_duplicates.keep_one_of_each(rows([(i, t, "en", "s", "") for i, t in made], DOCS)).collect()
    kept = sorted(((r["doc_id"], r["text"]) for r in kept), key=str)
    assert kept in [sorted([(1, first), (1, other), (None, passage(3, 60)), (5, None), (None, None)], key=str) for first in (one, near)]


def test_signatures_estimate_weighted_similarity():
    one, other = {i: 1 + i % 7 for i in range(80)}, {i: 1 + i % 5 for i in range(30, 120)}
    true = sum(min(one.get(i, 0), other.get(i, 0)) for i in range(120)) / sum(max(one.get(i, 0), other.get(i, 0)) for i in range(120))
    shingle = np.array([*one, *other], np.uint64) + np.uint64(99)
    owner, counts = np.repeat([0, 1], [len(one), len(other)]), np.array([*one.values(), *other.values()])
    found = near_duplicates.signatures(shingle, owner, counts, 2, 20_000)
    assert (found[0] == found[1]).mean() == pytest.approx(true, abs=0.015)


def test_large_bands_are_compared_in_blocks(rows, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PAIRED_TEXTS", 2)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 3)
    base = passage(9, 60).split()
    docs = [(k, " ".join(base[:k] + [f"x{k}"] + base[k + 1:k + 20] + [f"y{k}"] + base[k + 21:])) for k in range(0, 39)]
    got = near_duplicates.near_duplicate_classes(rows([(i, t, "", "", "") for i, t in docs], DOCS)).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == classes_by_pairs(docs)


# ---------------------------------------------------------------- language

SAMPLES = {"en": "the weather in this town is often better than what people say about it when they come here",
           "de": "das wetter in dieser stadt ist oft besser als das was die leute sagen wenn sie zu uns kommen",
           "fr": "le temps dans cette ville est souvent meilleur que ce que les gens disent quand ils viennent ici"}


def test_language_on_held_out_texts(rows):
    draw = random.Random(8)
    made = [(i, " ".join(draw.choices(SAMPLES[lang].split(), k=12)), lang, "s", "") for i, lang in enumerate(["en", "de", "fr"] * 40)]
    model = language.fit_language_model(rows(made[:90] + [(900, None, "en", "", ""), (901, "text", None, "", "")], DOCS))
    odd = [(200, None, None, None, None), (201, "", "en", "", ""), (202, "123 !?", "en", "", "")]
    got = {r["doc_id"]: r for r in language.identify_language(rows(made[90:] + odd, DOCS), model).collect()}
    assert np.mean([got[i]["language"]["lang"] == lang for i, _, lang, *_ in made[90:]]) >= 0.95
    assert all(0 <= r["language"]["score"] <= 1 for r in got.values())
    assert [got[i]["language"]["lang"] for i in (200, 201, 202)] == ["und"] * 3


def test_texts_in_an_unlearned_language_are_dropped(rows):
    draw = random.Random(9)
    made = [(i, " ".join(draw.choices(SAMPLES[lang].split(), k=25)), lang, "s", "") for i, lang in enumerate(["en", "de", "fr"] * 100)]
    other = ["tänään sää on täällä usein parempi kuin mitä ihmiset siitä sanovat kun he tulevat meidän kaupunkiimme kesällä",
             "погода в этом городе часто лучше чем то что люди говорят о ней когда приезжают сюда летом", "xq zvk wjx qpz kkv zxj vvq wqk jjx pzq"]
    docs = rows(made + [(900 + i, text, None, "", "") for i, text in enumerate(other)] + [(990, None, "en", "", "")], DOCS)
    kept = {r["doc_id"] for r in language.keep_identified(docs).collect()}
    assert not kept & {900, 901, 902, 990} and len(kept) >= 0.95 * len(made)


def test_language_model_and_its_thresholds_come_from_all_texts(rows):
    draw = random.Random(10)
    made = [(i, " ".join(draw.choices(SAMPLES[lang].split(), k=6)), lang, "s", "") for i, lang in enumerate(["en", "de", "fr"] * 2500)]
    docs = rows(made, DOCS)
    model = language.fit_language_model(docs)
    labels, scores = model.predict([text for _, text, *_ in made])
    right = collections.defaultdict(list)
    for (_, _, lang, *_), found, score in zip(made, labels, scores):
        if found == lang:
            right[lang].append(score)
    want = {lang: np.quantile(of, 0.3, method="inverted_cdf") for lang, of in right.items()}
    assert language.lowest_scores(docs, model, quantile=0.3) == pytest.approx(want, abs=1e-6)
    moments = model.moments([text for _, text, *_ in made], [lang for _, _, lang, *_ in made], dict.fromkeys(SAMPLES, 1 / 2500))
    learned = model.weights.copy()
    model.solve(moments)
    assert np.allclose(model.weights, learned, rtol=1e-3, atol=1e-3)


def test_language_without_labels(rows):
    docs = rows([(1, "some text", None, "", "")], DOCS)
    assert language.identify_language(docs, language.fit_language_model(docs)).first()["language"]["lang"] == "und"


# ---------------------------------------------------------------- personal data (all made up for the tests)

def plain_matches(text):
    found = []
    for kind, pattern in enumerate((r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                                    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == 1 and max(int(x) for x in m[0].split(".")) > 255 or kind == 3 and not 8 <= len(digits) <= 15:
                continue
            if kind != 2 or 16 <= len(digits) <= 19 and personal_data.passes_luhn(digits):
                found.append((kind, m.start(), m.end()))
    return found


def test_pattern_spans_equal_plain_patterns():
    draw = random.Random(2)
    pieces = ["a", "é", "@", ".", "b.c", "-", " ", "+", "1", "255", "0256", "4785380592391139", "1.2.3.4", "x@y.z", "(", ")", "+1 (523) 555-1055"]
    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=draw.randrange(14)))
        assert personal_data.pattern_spans(text) == plain_matches(text), text


def test_long_runs_take_linear_time():
    assert personal_data.pattern_spans("a" * 300_000 + " " + "1" * 300_000 + "." * 1000 + "@" * 1000) == []


def test_tagger_adds_other_forms_and_keeps_patterns(rows):
    draw = random.Random(3)

    def card():
        start = "4" + "".join(str(draw.randrange(10)) for _ in range(14))
        return next(start + str(d) for d in range(10) if personal_data.passes_luhn(start + str(d)))

    made = [f"{passage(i, 8)} " + draw.choice([f"jo.{i}@mail{i % 9}.example.com", f"10.{i % 200}.3.{i % 90}", card(),
                                               f"+1 ({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}"]) + f" {passage(-i, 6)}" for i in range(300)]
    docs = rows([(i, t, "", "", "") for i, t in enumerate(made)], DOCS)
    tagger = personal_data.train_tagger(docs)
    _, found = personal_data.all_spans([f"w1 w2 (212) 555-{1000 + i} w3 w4" for i in range(50)], tagger)
    assert np.mean([(3, 6, 20) in spans for spans in found]) >= 0.8
    checked = personal_data.find_personal_data(rows([(1, made[0], "", "", ""), (2, None, "", "", ""), (3, "", "", "", "")], DOCS), tagger).collect()
    assert [len(r["personal"]["base"]) for r in checked] == [1, 0, 0]
    assert all(set(map(tuple, r["personal"]["base"])) <= set(map(tuple, r["personal"]["all"])) for r in checked)
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.where(F.col("text").rlike("@|555-")).count() == 0


def test_long_rewritten_addresses_are_found_whole(rows):
    docs = rows([(i, f"{passage(i, 8)} jo{i}.{passage(i, 1)}@mail{i % 9}.example.com {passage(-i, 6)}", "", "", "") for i in range(400)], DOCS)
    tagger = personal_data.train_tagger(docs)
    address = "maximiliane-josephine.featherstonehaugh.montgomery @ correspondence-department.example.org"
    texts = ["w1 " * 12 + "x" * offset + " " + address + " w2 w3 w4 w5" for offset in range(64)]
    _, found = personal_data.all_spans(texts, tagger)
    assert all((0, text.index(address), text.index(address) + len(address)) in spans for text, spans in zip(texts, found))


def test_tagger_decodes_the_best_of_all_tag_sequences():
    tagger, draw = Tagger(3), np.random.default_rng(1)
    tagger.w = {name: draw.normal(0, 1, value.shape) for name, value in tagger.w.items()}
    windows = ["a@b.1", "99 .x", "     "]
    scores = tagger._emissions(character_codes(windows))[1]
    for i, found in enumerate(tagger.decode(windows).tolist()):
        def total(tags):
            return sum(scores[t, i, tag] for t, tag in enumerate(tags)) + sum(tagger.w["next"][a, b] for a, b in zip(tags, tags[1:]))
        assert tuple(found) == max(itertools.product(range(3), repeat=5), key=total)


def test_training_windows_come_from_the_whole_text():
    text = " ".join(f"n{i}" for i in range(5000)) + " a.b@mail.example.org"  # made up
    windows, tags = personal_data.training_windows([text], windows_per_text=10)
    assert len(windows) == 20 and tags[:10].any() and tags[10:].any()
    places = [text.find(w.strip()) for w in windows[:10]]
    assert min(places) < len(text) / 2 < max(places)


def test_tagger_gradients():
    tagger, draw = Tagger(5), np.random.default_rng(0)
    tagger.w = {k: v.astype(np.float64) for k, v in tagger.w.items()}
    codes, tags = draw.integers(0, 97, (3, 7)), draw.integers(0, 5, (3, 7))
    slopes = tagger._gradients(codes, tags)[1]
    for name, at in (("input", (0, codes[0, 2], 5)), ("state", (1, 2, 50)), ("out", (20, 2)), ("next", (tags[0, 0], 2))):
        losses = []
        for step in (1e-3, -2e-3):
            tagger.w[name][at] += step
            losses.append(tagger._gradients(codes, tags)[0])
        tagger.w[name][at] += 1e-3
        assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-3, abs=1e-3)


def test_texts_without_personal_data(rows):
    docs = rows([(1, "nothing here", "", "", ""), (2, None, "", "", "")], DOCS)
    assert personal_data.train_tagger(docs) is None
    assert personal_data.mask_personal_data(docs).where("text is not null").first()["text"] == "nothing here"


# ---------------------------------------------------------------- mixture

def test_shortages_go_to_siblings_first(rows):
    leaves = rows([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "top string, leaf string, tokens long")
    got = {r["leaf"]: r["budget"] for r in mixing.source_budgets(leaves, ("top", "leaf"), {}, 400.0, 1).collect()}
    assert got == {"x": 10.0, "y": 190.0, "z": 200.0}
    got = {r["leaf"]: r["budget"] for r in mixing.source_budgets(leaves, ("top", "leaf"), {"b": 3.0, "a/y": 0.0}, 1500.0, 1).collect()}
    assert got == {"x": 10.0, "y": 0.0, "z": 1000.0} or got["x"] == 10.0 and got["z"] == 1000.0
    got = {r["leaf"]: r["budget"] for r in mixing.source_budgets(leaves, ("top", "leaf"), {}, 9e9, 2).collect()}
    assert got == {"x": 20.0, "y": 2000.0, "z": 2000.0}


def test_mixture_takes_whole_passes_and_a_prefix(rows):
    docs = rows([(i, passage(i, 10), "en", None if i % 2 else "src1", "") for i in range(200)] + [(900, None, None, None, None), (901, " ", "en", "src1", "")], DOCS)
    got = mixing.mix_documents(docs, {"source": F.col("source")}, {"src1": 3.0}, budget_share=1.0).collect()
    used = collections.Counter()
    for r in got:
        used[r["source"]] += r["tokens"] * r["epochs"]
    assert len(got) == 202 and used == {"src1": 1500, "": 500}
    assert {r["epochs"] for r in got if r["source"] == "src1" and r["tokens"]} == {1, 2}
    assert mixing.mix_documents(docs.limit(0), mixing.default_levels(), {}).count() == 0
    assert mixing.apply_mixture(docs).columns == docs.columns + ["epochs"]
    assert mixing.apply_mixture(rows([(None, "a b", "en", "src1", "")], DOCS)).count() == 1


# ---------------------------------------------------------------- quality


def word_logarithm(texts, text):
    """Sum of the logarithms of the probabilities of a text's words and its end, with all counts in dictionaries."""
    marked = [["<", "<", *t.split(), ">"] for t in texts]
    counts = {3: collections.Counter(tuple(t[i:i + 3]) for t in marked for i in range(len(t) - 2))}
    for size in (2, 1):
        counts[size] = collections.Counter(run[1:] for run in counts[size + 1])
    taken = {}
    for size, table in counts.items():
        of = [max(sum(n == k for n in table.values()), 1) for k in range(1, 5)]
        rate = of[0] / (of[0] + 2 * of[1])
        taken[size] = [min(max(k - (k + 1) * rate * of[k] / of[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]

    def probability(run):
        own = {k: n for k, n in counts[len(run)].items() if k[:-1] == run[:-1]}
        off = {k: taken[len(run)][min(n, 3) - 1] for k, n in own.items()}
        lower = probability(run[1:]) if len(run) > 1 else 0.0
        return (own.get(run, 0) - off.get(run, 0) + sum(off.values()) * lower) / sum(own.values()) if own else lower

    marks = ["<", "<", *text.split(), ">"]
    return sum(np.log(probability(tuple(marks[i:i + 3]))) for i in range(len(marks) - 2))


# ---------------------------------------------------------------- secrets (made up for the tests)

def test_forest_tells_secrets_from_long_words(rows):
    draw = random.Random(6)
    key = lambda: "".join(draw.choices("0123456789abcdef", k=40))
    texts = [f'w1 token = "{key()}" w2' for _ in range(40)] + [f"w1 {'schkeitung' * 2}{'e' * (i % 4)} w2" for i in range(40)] + [None, "", "short words only"]
    findings = secrets.find_candidates(rows([(i, t, "", None, "") for i, t in enumerate(texts)], DOCS))
    assert findings.count() == 80 and findings.where("doc_id < 40").select("before").distinct().collect()[0][0] == '"'
    judged = secrets.judge_findings(findings, findings.withColumn("label", secrets.label_by_rule()))
    assert {r["doc_id"] for r in judged.where("is_secret").collect()} == set(range(40))
    bare = secrets.find_candidates(rows([(1, f"w1 w2 {key()} w3", "", "", "")], DOCS))
    assert secrets.judge_findings(bare, findings.withColumn("label", secrets.label_by_rule())).first()["is_secret"]
    assert secrets.judge_findings(findings, findings.withColumn("label", F.lit(None).cast("double"))).where("probability is null").count() == 80


def test_assigned_values_of_any_length_are_judged(rows):
    draw = random.Random(7)
    short = lambda: "".join(draw.choices("abcdefgh", k=5)).title() + f"{draw.randrange(1000, 9999)}!"
    texts = [f'w1 password = "{short()}" w2' for _ in range(40)] + [f"w1 {'schkeitung' * 2}{'e' * (i % 4)} w2" for i in range(40)]
    texts += ['w1 password = "Winter2024!" w2', 'see {"db_password":"a#1","token":"b c2"} now', "auth_token: x$9", "PASSWORD='' w1", "the password is long"]
    findings = secrets.find_candidates(rows([(i, t, "", None, "") for i, t in enumerate(texts)], DOCS))
    got = sorted((r["doc_id"], r["word"], r["value"], r["before"], r["beside"]) for r in findings.where("doc_id >= 80").collect())
    assert got == [(80, 3, "Winter2024!", '"', "password = w2"), (81, 1, "a#1", '{"db_password":"', "see c2\"}"),
                   (81, 1, "b c2", '{"db_password":"a#1","token":"', "see now"), (82, 1, "x$9", "", "auth_token:")]
    judged = secrets.judge_findings(findings, findings.where("doc_id < 80").withColumn("label", secrets.label_by_rule()))
    assert {r["doc_id"] for r in judged.where("is_secret").collect()} >= {*range(40), 80}


def test_forest_learns_from_reviews_that_contradict_the_rule(rows):
    """Made-up findings: names of program parts assigned to a token are harmless, and bare keys are secrets."""
    draw = random.Random(8)
    known = ["account", "number", "window", "letter", "market", "winter", "people", "garden"]
    names = ["".join(w.title() for w in draw.sample(known, 3)) + str(draw.randrange(10)) for _ in range(80)]
    keys = ["".join(draw.choice("abcdefghijkmnpqrstuvwxyzABCDEFGH") for _ in range(20)) + str(draw.randrange(10)) for _ in range(80)]
    texts = [f"set token = {name} here" for name in names] + [f"found {key} here" for key in keys] + [" ".join(known)] * 2 + [None, ""]
    docs = rows([(i, t, "", None, "") for i, t in enumerate(texts)], DOCS)
    words = secrets.common_words(docs)
    assert {r["piece"] for r in words.collect()} == {*known, "set", "token", "here", "found"}
    findings = secrets.add_coverage(secrets.find_candidates(docs), words).withColumn("truth", (F.col("doc_id") >= 80).cast("double"))
    assert findings.count() == 160 and findings.where("doc_id < 80").agg(F.min("known")).first()[0] > 0.9
    assert findings.where(secrets.label_by_rule() == F.col("truth")).count() == 0
    reviewed = findings.where("doc_id % 2 = 0").withColumnRenamed("truth", "label")
    judged = secrets.judge_findings(findings.where("doc_id % 2 = 1"), reviewed)
    assert judged.where("is_secret = (truth = 1)").count() >= 76
