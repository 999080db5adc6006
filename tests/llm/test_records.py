"""Vectors, web archives, chats and the pipeline, on rows built here."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.llm import archives, chat, nearest
from skyledger.llm.components import connected_components


def test_components_of_a_chain_and_a_star(rows):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    got = {r["key"]: r["label"] for r in connected_components(rows(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200}
    assert connected_components(rows([], "a long, b long")).count() == 0


def test_neighbours_against_all_pairs(rows):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(600, 16)).astype(np.float32)
    vectors[300:400] = vectors[7]  # equal vectors: ties go to the smaller id
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [float("inf")] * 16)]
    table = rows([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    got = nearest.search_nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    exact, hits = vectors.astype(float), 0
    for query in range(0, 600, 20):
        scores = (exact * exact[query]).sum(axis=1)
        scores[query] = -np.inf
        want, found = np.lexsort((np.arange(600), -scores))[:20], [r for r in got if r["query_id"] == query]
        assert [r["rank"] for r in found] == list(range(1, 21)) and query not in {r["vec_id"] for r in found}
        assert all(r["score"] == pytest.approx(scores[r["vec_id"]]) for r in found)
        hits += len({r["vec_id"] for r in found} & set(want.tolist()))
        if query in range(300, 400):
            assert [r["vec_id"] for r in found] == want.tolist()
    assert hits / 600 >= 0.9
    assert nearest.search_nearest(table.where("vec_id >= 900"), F.lit(True)).count() == 0
    assert nearest.search_nearest(table.where("vec_id < 3"), F.lit(True)).count() == 6


def test_pages_survive_the_archive(spark, rows, scratch):
    long = "é" * 70_000 + "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" + "x" * 50_000
    pages = [(1, "http://a.example/\r\n", "<p>short</p>"), (2, None, "<p>short</p>"), (3, "u", None), (4, "u", ""), (5, "u", "y" * 1000), (6, "u", "y" * 1000),
             (7, "u", "y" * 1000), (8, "u", long), (9, "u", long), (10, "u", "z" * 32_768), (11, "u", "WARC/1.1\r\n")]
    archives.write_archives(rows(pages, "page_id long, url string, html string"), f"{scratch}/out")
    found = archives.join_segments(archives.read_records(spark, f"{scratch}/out")).collect()
    got = {int(r["record_id"][10:-1]): r for r in found}
    assert len(found) == len(pages) and all(r["complete"] for r in found)
    assert {k: r["refers_to"] for k, r in got.items() if r["type"] == "revisit"} == {5: "<urn:page:7>", 6: "<urn:page:7>", 8: "<urn:page:9>"}
    for number, _, html in pages:
        data = (html or "").encode()
        payload, declared = archives.decode_response(got[number]["content"])
        assert (declared == len(data) and payload == b"") if got[number]["type"] == "revisit" else payload == data
        assert got[number]["digest"] == "sha1:" + hashlib.sha1(data).hexdigest()


def test_long_pages_that_share_an_id_or_have_none_stay_apart(spark, rows, scratch):
    long = ["".join(f"{k} {i} " for i in range(9_000)) for k in "abcd"]
    pages = [(1, "u", long[0]), (1, "u", long[0]), (2, "u", long[1]), (2, "u", long[2]), (None, "u", long[1] + "x"), (None, "u", long[3]), (None, "u", long[3])]
    archives.write_archives(rows(pages, "page_id long, url string, html string"), f"{scratch}/out")
    found = archives.join_segments(archives.read_records(spark, f"{scratch}/out")).collect()
    assert len({r["record_id"] for r in found}) == len(found) == len(pages) and all(r["complete"] for r in found)
    assert sorted(archives.decode_response(r["content"])[0].decode() for r in found) == sorted(html for *_, html in pages)


def test_broken_records_are_marked(rows):
    record = "type string, record_id string, uri string, digest string, refers_to string, segment string, origin string, total string, content binary"
    parts = [("response", "<a>", None, None, None, "1", None, None, b"12"), ("continuation", "<a:3>", None, None, None, "3", "<a>", "4", b"34"),
             ("response", "<b>", None, None, None, "1", None, None, b"12"), ("continuation", "<b:2>", None, None, None, "2", "<b>", "4", b"34"),
             ("continuation", "<b:2>", None, None, None, "2", "<b>", "4", b"34")]
    got = {r["record_id"]: r["content"] for r in archives.join_segments(rows(parts, record)).collect()}
    assert got == {"<a>": None, "<b>": b"1234"}
    assert archives.decode_response(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5\r\nabc")[0] is None


def test_chats_read_back_as_they_were(rows):
    # Made-up turns that hold the template's own control strings.
    hostile = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\s> [\\ROLE:", "[SYS]<s>", "", "a\\b"]
    turns = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(hostile * 2)] + [
        (2, 0, "system", "s"), (2, 1, "tool]%</s>", None), (3, 0, None, "x"), (None, None, "assistant", "y"), (None, 1, "assistant", "y"), (None, 1, "assistant", "y")]
    examples = chat.expand_replies(rows(turns, "conv_id long, turn long, role string, text string"))
    assert examples.where("conv_id = 1 and reply is not null").count() == 5
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in examples.where("last").select(
        "conv_id", chat.read_turns(F.concat("prompt", F.coalesce(F.concat("reply", F.lit("</s>")), F.lit("")))).alias("turns")).collect()}
    want = {}
    for conv, _, role, text in turns:
        want.setdefault(conv, []).append((role or "", text or ""))
    assert got == want
    digest = {r["conv_id"]: r for r in chat.chat_digests(examples).collect()}
    replies = "".join(t for _, _, role, t in turns[:10] if role == "assistant")
    assert digest[1]["loss_chars"] == len(replies) and digest[1]["loss_sha256"] == hashlib.sha256(replies.encode()).hexdigest()
    assert digest[2]["loss_chars"] == 0 and digest[None]["n_turns"] == 3


def test_pipeline_stages_keep_columns_and_clean_documents(spark, rows, scratch):
    sentence = "the weather in this town is often better than what people say about it"
    made = [(i, " ".join(f"{w} {w[::-1]}{i}" for w in sentence.split()), "en", "src1", 1) for i in range(30)]
    made += [(30, made[0][1], "en", "src1", 1), (31, sentence, "en", "src2", 1), (32, None, None, None, None), (33, made[1][1] + " mail jo.1@mail.example.com now", "en", "src1", 1)]
    rows(made, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    rows([(1, sentence)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(got) <= set(range(30)) | {33} and len(got) >= 29
    assert all("@" not in r["text"] for r in got.values())
