"""Corpus operators against brute force, on small built rows.

All texts are made up for the tests.  ``DOCS`` has odd rows on purpose: null
and empty texts, a null id, copies, a long text, and columns whose names the
operators use themselves.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from daybook.llm import (decontamination, elias_fano, exact_duplicates, language, line_templates,
                         near_duplicates, repeated_passages, resampling, sentencepiece_codec,
                         token_files, url_filter)
from daybook.llm.components import components
from daybook.llm.shared import new_folder

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdefghijklmnoprstu", k=RNG.randint(2, 8))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RNG.choices(VOCABULARY, k=n))


PASSAGE, BASE = prose(70), prose(300)
ITEM = prose(30)
TEXTS = [BASE, BASE, BASE.replace(" ", "\n", 3), BASE + " end", prose(60) + " " + PASSAGE + " " + prose(40),
         PASSAGE, prose(20) + " " + PASSAGE, None, "", " \t ", "one", "two words", "x " * 60 + "y", "x " * 90,
         prose(5000), prose(30) + " " + ITEM.upper().replace(" ", ", ") + " " + prose(500), ITEM[:60],
         "ünï cödé 日本 😀\x00 <|endoftext|>  double  spaces \n"] + [prose(80) for _ in range(12)]
ROWS = [(i * 3, t) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "a", 1, 2) for i, t in ROWS] + [(None, BASE, "b", 1, 2)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, keep_id string, fp long, n int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}


def test_elias_fano_round_trip():
    rng = np.random.default_rng(1)
    for n, top in [(0, 1), (1, 1), (1, 10 ** 12), (700, 3), (700, 10 ** 9)]:
        values = np.sort(rng.integers(0, top, n))
        coded = elias_fano.EliasFano(elias_fano.encode(values))
        assert (coded.all() == values).all()
        assert [coded.select(i) for i in range(n)] == values.tolist()


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, empty):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        spec = file.read()
    manifest = token_files.write_token_files(docs, new_folder(spark, "t"), spec, 2)
    got, start = by_id(token_files.read_token_files(manifest)), 0
    for doc_id, text in [(None, BASE), *ROWS]:
        ids = np.array(Tokenizer.from_str(spec).encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        row = got[doc_id]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    shard = token_files.Shard(manifest.where("docs > 1").first()["path"])
    assert shard.document(1)[-1] == 2
    assert token_files.read_token_files(
        token_files.write_token_files(empty, new_folder(spark, "t"), spec, 2)).count() == 0


def test_contamination_equals_brute_force(spark, docs, empty):
    items = [(1, ITEM), (2, ITEM), (3, prose(25)), (4, None), (5, ""), (6, "two words"), (7, PASSAGE)]
    bench = spark.createDataFrame(items, "item_id long, text string")

    def grams(text):
        w = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}

    due = {(d, i) for d, t in ROWS for i, x in items
           if grams(x) and len(grams(x) & grams(t)) >= 0.8 * len(grams(x))}
    got = decontamination.find_contamination(docs, bench)
    assert sorted((r["doc_id"], r["item_id"]) for r in got.collect()) == sorted(due)
    assert len(due) >= 5
    # A short item is found although a long one has the same id.
    twice = bench.unionByName(bench.where("item_id = 1").selectExpr("item_id", f"'{prose(900)}' AS text"))
    again = decontamination.find_contamination(docs, twice)
    assert sorted((r["doc_id"], r["item_id"]) for r in again.collect()) == sorted(due)
    assert decontamination.find_contamination(empty, bench).count() == 0
    assert decontamination.find_contamination(docs, bench.limit(0)).count() == 0


def test_sentencepiece_parity_and_round_trip(docs, empty):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    rows = by_id(sentencepiece_codec.encode_documents(docs, model))
    assert len(rows) == len(ROWS) + 1 and all(r["parity"] and r["round_trip"] for r in rows.values())
    texts = [t or "" for _, t in ROWS]
    assert sentencepiece_codec.Codec(model).decode_batch([rows[i]["ids"] for i, _ in ROWS]) == texts
    coded = sentencepiece_codec.encode_documents(docs, model).selectExpr(
        "doc_id", "IF(n_tokens = 0, NULL, ids) AS ids", "'x' AS text")
    back = by_id(sentencepiece_codec.decode_documents(coded, model))
    assert len(back) == len(rows) and [back[i]["text"] for i, _ in ROWS] == texts
    assert sentencepiece_codec.decode_documents(coded.limit(0), model).count() == 0
    assert sentencepiece_codec.encode_documents(empty, model).count() == 0


def test_template_lines_go_from_all_but_the_first_document(spark, empty):
    # Invented page footers with a number and a name that vary.
    rows = [(i, f"{prose(12)}\nPrinted by page {i} of the shop for {VOCABULARY[i]}\n{prose(9)}") for i in range(12)]
    rows += [(50, None), (51, ""), (None, rows[0][1])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = by_id(line_templates.drop_template_lines(frame, min_docs=10))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        gone = doc_id is not None and 0 < doc_id < 12
        assert got[doc_id]["n_dropped"] == gone
        assert got[doc_id]["text"] == ("\n".join([lines[0], lines[2]]) if gone else text)
    assert line_templates.drop_template_lines(empty).count() == 0


def test_a_line_that_two_documents_share_stays_in_the_first_only(spark):
    shared, own = prose(12), [prose(12) for _ in range(4)]
    rows = [(1, f"{own[0]}\n{shared}\n{shared}"), (2, f"{shared}\n\n{own[1]}\n{own[1]}"),
            (3, own[2]), (4, f"{own[3]}\n  {shared}"), (None, shared)]
    got = by_id(line_templates.drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["text"] for i, r in got.items()} == {
        **dict(rows), 2: f"\n{own[1]}\n{own[1]}", 4: own[3]}
    assert {i: r["n_dropped"] for i, r in got.items()} == {1: 0, 2: 1, 3: 0, 4: 1, None: 0}


def test_lines_of_mostly_numbers_go_only_if_they_are_equal(spark):
    rows = [(i, f"Updated 12/03/2024 14:05\nUpdated 12/03/2024 15:{i}") for i in range(10, 22)]
    got = by_id(line_templates.drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["text"] for i, r in got.items()} == {
        i: text if i == 10 else f"Updated 12/03/2024 15:{i}" for i, text in rows}


def simhash(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(docs, empty):
    got = by_id(near_duplicates.near_duplicates(docs))
    prints = {i: simhash(t) for i, t in ROWS}
    for i in prints:
        reached, new = {i}, [i]
        while new:
            at = new.pop()
            near = {j for j in prints if bin(prints[j] ^ prints[at]).count("1") <= 3} - reached
            reached |= near
            new += near
        assert (got[i]["fingerprint"], got[i]["component_id"]) == (f"{prints[i]:016x}", min(reached))
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_thresholds_cover_every_pair():
    for costs in ([[1.0] * 4] * 2, [[5.0, 9.0, 99.0, 999.0]] * 4):
        assert sum(t + 1 for t in near_duplicates.allocate(costs, 3)[1]) == 4


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = dict(map(tuple, components(edges).collect()))
    assert roots == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_repeated_passages_equal_brute_force(docs, empty):
    got = by_id(repeated_passages.remove_repeated_passages(docs))
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in ROWS}
    first = {}
    for i, w in words.items():
        for j in range(len(w) - 49):
            first.setdefault(tuple(w[j:j + 50]), i)
    for i, w in words.items():
        gone = {j + k for j in range(len(w) - 49) if first[tuple(w[j:j + 50])] < i for k in range(50)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_sha256"]) == (
            len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("digest", [exact_duplicates.sha256,
                                    lambda t: F.unhex(F.lpad(F.hex(F.length(t) % 3), 2, "0"))])
def test_exact_duplicates_even_when_digests_clash(docs, empty, digest):
    got, groups = by_id(exact_duplicates.exact_duplicates(docs, digest=digest)), defaultdict(list)
    for i, t in [*ROWS, (None, BASE)]:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    for text, ids in groups.items():
        keep = min(i for i in ids if i is not None)
        for i in ids:
            assert tuple(got[i])[1:5] == (keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest())
    assert exact_duplicates.exact_duplicates(empty).count() == 0


def test_language_on_held_out_rows(spark, data_root, docs, empty):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(table.where(~held), rows_per_language=200)
    got = language.predict(table.where(held), model).join(table.select("doc_id", "lang"), "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95
    odd = by_id(language.predict(docs, model))
    assert all(odd[i]["lang_pred"] == "und" for i, t in ROWS if not re.search(r"[^\W\d_]", t or ""))
    nothing = language.train(empty.withColumn("lang", F.lit("en")))
    assert {r["lang_pred"] for r in language.predict(docs, nothing).collect()} == {"und"}


@pytest.mark.parametrize("labels", ["CAST(NULL AS string)", "'und'", "IF(doc_id % 2 = 0, 'en', 'fr')"])
def test_texts_with_a_letter_stay_whatever_their_labels(spark, docs, labels):
    kept = corpus_pipeline.known_language(spark, docs.withColumn("lang", F.expr(labels)), "")
    assert {r["doc_id"] for r in kept.collect()} == {
        None, *(i for i, t in ROWS if re.search(r"[^\W\d_]", t or ""))}


def test_url_rules_and_trees(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    cases = {"https://A.Example.NET/en/1?x=1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
             "http://x.net/en/": ("x.net", "/en/", "net/", "block"), "http://x.net": ("x.net", "", None, "allow"),
             "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
             "http://example.com/de/?a#b": ("example.com", "/de/", "example.com/de/", "block"),
             "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    bad = [(f"http://win-{i}.example.com/a/b/c/{i}{i}{i}?p=1&q=2&r=3", True) for i in range(300)]
    good = [(f"http://www.example.org/{VOCABULARY[i]}", False) for i in range(300)]
    labelled = spark.createDataFrame(bad + good, "url string, blocked boolean")
    for known in (labelled, labelled.limit(0)):
        got = {r["page_id"]: r for r in url_filter.judge(pages, rules, known).collect()}
        for i, (url, due) in enumerate(cases.items()):
            row = got[i]
            assert (row["host"], row["path"], row["rule"]) == due[:3]
            assert due[2] is None and known is labelled or row["verdict"] == due[3]
    fresh = spark.createDataFrame([(1, "http://win-x.example.com/q/w/e/123456?p=1&q=2&r=3"),
                                   (2, "http://www.example.org/hello")], "page_id long, url string")
    assert {r["page_id"]: r["verdict"] for r in url_filter.judge(fresh, {}, labelled).collect()} == {
        1: "block", 2: "allow"}


def test_resampling_prefers_texts_like_the_target(spark, empty):
    other = [w[::-1] + "q" for w in VOCABULARY]
    rows = [(i, prose(200)) for i in range(60)] + [(i, " ".join(RNG.choices(other, k=200))) for i in range(60, 120)]
    rows += [(120, None), (121, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([(prose(200),) for _ in range(60)], "text string")
    got = by_id(resampling.resample(frame, target, 0.4))
    kept = {i for i, r in got.items() if r["kept"]}
    assert len(got) == 122 and len(kept) == 49 and not kept & set(range(60, 120))
    assert resampling.resample(empty, target, 0.4).count() == 0


def test_digits_and_fractions_are_no_letters(spark):
    texts = ["\u00bd \u00b2 12", None, "", "_ 3", "\u2163 7", "\u65e5 1", "a", "1 \u00e9"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r["doc_id"] for r in language.without_letter(docs).collect()) == [0, 1, 2, 3, 4]
    assert [language.has_letter(t) for t in texts] == [False] * 5 + [True] * 3
