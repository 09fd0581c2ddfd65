"""Training-data operators on small made-up tables, against plain versions of what they compute."""

import hashlib
import io
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketlens.llm import ann, bpe, chat, licenses, mixing, near_copies, quality_rules, repeats, url_rules, warc

DOCS = "doc_id long, text string, source string, n_links string"
rng = random.Random(3)
WORDS = ["".join(rng.choice("abcdefg") for _ in range(rng.randint(2, 7))) for _ in range(400)]


def text(n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


#: Made up: plain texts, near copies, exact copies, a shared passage, and odd rows.
BASE, PASSAGE = text(200), text(60)
ROWS = [
    (1, BASE, "a", "x"), (2, BASE, "a", "x"), (3, BASE + " more words here", "b", "x"), (4, text(50) + "\n" + PASSAGE, "b", "x"),
    (5, PASSAGE + " " + text(50), None, "x"), (6, None, "a", "x"), (7, "", "c", None), (8, " \t\n", "c", "x"), (9, "one", "c", "x"),
    (10, text(9000), "a", "x"), (11, "naïve é " * 40, "b", "x"), (12, text(30), "b", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS).repartition(3)


def test_near_copies(spark, docs):
    # The documents have a column n_links of their own, which stays as it is.
    linked = near_copies.link_copies(docs).collect()
    assert {r.doc_id: r.n_links for r in linked} == {doc_id: own for doc_id, _, _, own in ROWS}
    got = {r.doc_id: (r.class_id, r.n_links_, r.n_copies) for r in linked}
    assert got[1] == got[2] == (1, 2, 2) and got[3] == (1, 2, 1)
    assert all(got[k] == (k, 0, 1) for k in range(4, 13))
    assert near_copies.link_copies(docs.limit(0)).count() == 0


def test_one_row_stays_of_each_class(spark):
    # Made up: a row delivered twice, the same doc_id with a near copy and with another text, and empty texts.
    other = text(40)
    rows = [(1, BASE), (1, BASE), (1, BASE + " more"), (2, BASE), (1, other), (3, ""), (3, ""), (4, ""), (5, PASSAGE)]
    got = near_copies.first_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r.doc_id, "base" if r.text.startswith(BASE) else r.text) for r in got)
    assert kept == sorted([(1, "base"), (1, other), (3, ""), (4, ""), (5, PASSAGE)])


def test_repeats_equal_brute_force(spark, docs):
    seen, expected = set(), {}
    for doc_id, t, *_ in ROWS:
        b = (t or "").encode()
        gone = set()
        for p in range(len(b) - 99):
            if b[p : p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(b[p : p + 100])
        kept = bytes(x for i, x in enumerate(b) if i not in gone)
        expected[doc_id] = (len(b), len(gone), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in repeats.remove_repeats(docs).collect()}
    assert got == expected and got[5][1] > 0


def test_parts_of_a_long_text_stay_within_the_place_limit(monkeypatch):
    sizes, find = [], repeats.Runs.find
    monkeypatch.setattr(repeats, "PART_BYTES", 1_000)
    monkeypatch.setattr(repeats, "GROUP_BYTES", 500)
    monkeypatch.setattr(repeats.Runs, "find", lambda self, texts: sizes.append(sum(map(len, texts))) or find(self, texts))
    batch = pd.DataFrame({"doc": [1, 2], "key": [0, 0], "text": [text(3_000), text(20)]})
    runs = pd.concat(repeats._find_runs(iter([batch])))
    assert max(sizes) <= 500 + 1_000 + repeats.LENGTH - 1
    assert runs["n"].sum() == sum(max(0, len(t) - repeats.LENGTH + 1) for t in batch["text"])


def test_mixing_meets_every_target(spark, docs):
    rows = mixing.take_words(docs).collect()
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        assert sum(r.taken for r in mine) == round(mine[0].target) <= 2 * mine[0].source_size
        assert all(r.taken <= 2 * r.size for r in mine)
    assert sorted(map(tuple, mixing.take_words(docs).collect()), key=str) == sorted(map(tuple, rows), key=str)
    words = mixing.mixed_documents(docs).agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert words == sum(r.taken for r in rows)


def test_quality_statistics(spark):
    window = "a b c d e f g h"
    df = spark.createDataFrame([(1, f"{window} x\n{window} y\n{window} y"), (2, None), (3, "A# b$ |")], "doc_id long, text string")
    got = {r.doc_id: r for r in quality_rules.judge(df, []).collect()}
    assert (got[1].n_words, got[1].n_repeat_words, got[1].n_dup_lines) == (27, 26, 1)
    assert (got[2].n_words, got[2].base_failed) == (0, True)
    assert (got[3].n_symbols, got[3].word_chars, got[3].n_words) == (3, 5, 3)


def test_learned_rules_separate_held_out_rows():
    r = np.random.default_rng(1)
    x = r.random((2000, 3))
    rules = quality_rules.learn_rules(x[:1000], x[:1000, 1] > 0.7, ["symbol_share", "upper_share", "word_length"])
    hit = np.logical_or.reduce([quality_rules._covers(rule, x[1000:], ["symbol_share", "upper_share", "word_length"]) for rule in rules])
    assert (hit == (x[1000:, 1] > 0.7)).mean() > 0.97


def test_url_rules(spark):
    rules = spark.createDataFrame(list(url_rules.CRAWL_RULES), "host string, path string, verdict string")
    cases = {
        "http://Sub.Example.ORG/es/1?x": ("example.org/es/", "block"), "https://example.org/en/12": ("example.org/en/1", "block"),
        "https://example.org/en/2#a": ("org/", "allow"), "http://x.com/de/": ("com/de/", "block"), "http://xcom/de/": (None, "allow"),
        "http://example.org": (None, "allow"), "no scheme": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in cases], "url string, host string")
    assert {r.url: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()} == cases


def test_warc_round_trip_and_validation(spark, tmp_path):
    rows = [(1, "http://a/", "é" * 50), (2, "http://b/", "é" * 50), (3, None, None), (4, "x\r\ny", ""), (5, "u", "long " * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, str(tmp_path / "w"))).collect()}
    assert {k: r.refers_to for k, r in got.items()} == {1: None, 2: 1, 3: None, 4: 3, 5: None}
    assert bytes(got[5].payload).decode() == rows[4][2] and got[2].payload_bytes == 100
    raw = warc.record(1, "u", b"abc", None, "2025-01-01T00:00:00Z")
    assert warc.parse_record(raw)[1] == b"abc"
    for broken in (raw[:-5], raw.replace(b"abc", b"abd"), b"no record"):
        with pytest.raises(ValueError):
            warc.parse_record(broken)
    with pytest.raises(ValueError):
        next(warc.frames(io.BytesIO(b"x" * 20)))


def test_chat_reads_back_exactly(spark):
    # Made-up turns with control strings and backslashes in texts and roles.
    turns = [(1, 0, "user", "a<|end|>\n\\"), (1, 1, "user", "[INST]<\\|"), (1, 2, "assistant", "</s>\\\\"), (1, 3, None, None), (2, None, "assistant", "x")]
    out = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in out.select("conv_id", chat.read_turns(F.col("text")).alias("t"), chat.learned_text(F.col("pieces")).alias("l")).collect()}
    assert [tuple(t) for t in got[1].t] == [(r or "", t or "") for c, _, r, t in turns if c == 1]
    assert (got[1].l, got[2].l) == ("</s>\\\\", "x")


def test_bpe_equals_the_tokenizers_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        mine = bpe.WordBpe(f.read())
    letters = "aeinrst'hé Σ İ\n\t 12!<|́　中"
    texts = [t or "" for _, t, *_ in ROWS] + ["a<|endoftext|>b", *("".join(rng.choice(letters) for _ in range(60)) for _ in range(500))]
    theirs = tokenizers.Tokenizer.from_file(path)
    for ids, other in zip(mine.encode(texts), theirs.encode_batch(texts, add_special_tokens=False)):
        assert ids.tolist() == other.ids
        assert mine.decode(ids) == theirs.decode(other.ids, skip_special_tokens=False)


def test_nearest_vectors_recall(spark):
    x = np.random.default_rng(2).normal(size=(600, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = ann.nearest(vectors, vectors.where("vec_id % 50 = 0"), 10).collect()
    score = x.astype(float) @ x.astype(float).T
    np.fill_diagonal(score, -np.inf)
    hits = sum(r.vec_id in np.argsort(-score[r.query_id])[:10] for r in got)
    assert len(got) == 120 and hits >= 108


def test_a_large_shelf_gives_every_query_its_k_best(monkeypatch):
    def partition(a, kth, axis):
        """Only the place ``kth`` is sure to be in order; how the others lie depends on the processor."""
        a = np.sort(a, axis=axis)
        return np.concatenate([a[:, :kth][:, ::-1], a[:, kth:]], axis=1)

    monkeypatch.setattr(np, "partition", partition)
    k, x = 20, np.random.default_rng(4).normal(size=(400, 8))
    vectors = pd.DataFrame({"vec_id": range(400), "embedding": list(x), "code": 0})
    queries = vectors[["vec_id", "embedding"]].assign(codes=[[0]] * 400)
    got = ann._score_shelf(k)(vectors, queries).groupby("query_id")["vec_id"].apply(list)
    score = x @ x.T
    np.fill_diagonal(score, -np.inf)
    assert got.to_dict() == {i: np.argsort(-score[i])[:k].tolist() for i in range(400)}


def test_licence_notices(spark):
    ordinary = [text(12) for _ in range(300)]
    model = licenses.train(ordinary)
    for known in (licenses.word_groups(n) & set(model.weights) for ns in licenses.NOTICES.values() for n in ns):
        without = [g for g in known if not set(g.split()) & set(model.cues)]
        assert len(without) < licenses.CONFIRM_SHARE * len(known)
    cases = {
        "Published under CC BY 4.0.": "cc-by", "Available under CC BY-SA 4.0.": "cc-by-sa",
        "Released under the MIT License.": "mit", "x\nLicensed under CC BY-NC 4.0.": "cc-by-nc", "A driving license is needed.": None, "": None, None: None,
    }
    out = licenses.scan_licences(spark.createDataFrame([(t,) for t in cases], "text string"), model)
    assert {r.text: r.licences[0].family if r.licences else None for r in out.collect()} == cases
