"""Operators that look at one text at a time, and near-duplicates, on small made-up rows."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_known_languages
from starforge.llm import bpe, decontaminate, language, nearest, quality, secret_scan, simhash

#: Made up for the tests; none of these is a real credential.
PIECES = ["password", "Token", "api_key", "apikey", '"', "'", " ", "=", ":", "AKIA", "ABCDEFGH12345678", "deadbeef" * 3, "é", "İ", "K", "x"]


def test_secret_spans_equal_full_pattern_scans():
    draw = random.Random(2)
    for _ in range(5_000):
        text = "".join(draw.choices(PIECES, k=draw.randint(0, 14)))
        spans = [("assign", m.start(), m.end()) for m in secret_scan.ASSIGN.finditer(text) if len(m[2]) >= 6]
        spans += [("access", m.start(), m.end()) for m in secret_scan.ACCESS.finditer(text) if len(m[0]) >= 20]
        spans += [("hex", m.start(), m.end()) for m in secret_scan.HEX.finditer(text) if len(m[0]) >= 24]
        assert secret_scan.find_spans(text) == sorted(spans, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


def test_checksummed_tokens_and_redaction(make_docs):
    body = "made0up0for0this0test000000000"  # a made-up token body
    value = zlib.crc32(body.encode())
    check = "".join(secret_scan.BASE62[value // 62**place % 62] for place in range(5, -1, -1))
    assert secret_scan.find_spans(f"ghp_{body}{check}.") == [("github", 0, 40)]
    assert secret_scan.find_spans(f"ghp_{body[1:]}0{check}.") == []
    docs = make_docs([None, "", "my password = hunter2000 stays secret", "plain"])
    rows = secret_scan.redact_secrets(docs).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [None, "", "my [SECRET] stays secret", "plain"]
    assert rows[2]["n_chars"] == len(rows[2]["text"])


def test_tokens_equal_the_tokenizers_library(make_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, draw = Tokenizer.from_file(path), random.Random(3)
    texts = [None, "", " ", "aaaa aaa aa", "DON'T ΣΑΣ é \x1c 12 🙂🙂", "a<|endoftext|>b", "x" * 5_000]
    texts += ["".join(draw.choices("aabeht ino!s'", k=40)) for _ in range(500)]
    for row in bpe.encode_texts(make_docs(texts), path).collect():
        ids = plain.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], np.uint32).tolist() == ids
        assert row["decoded"] == plain.decode(ids, skip_special_tokens=False)


def test_near_duplicates_lose_no_link():
    draw = np.random.default_rng(1)
    for print_ in draw.integers(0, 1 << 63, 300, dtype=np.uint64):
        other = print_ ^ np.uint64(sum(1 << int(b) for b in draw.choice(64, draw.integers(0, 5), replace=False)))
        assert ((print_ & simhash.MASKS) == (other & simhash.MASKS)).any()


def test_near_duplicate_components(make_docs):
    draw = random.Random(5)
    text = " ".join(draw.choice("abcdefgh") * draw.randint(1, 6) for _ in range(3_000))
    other = " ".join(draw.choice("klmnop") * draw.randint(1, 6) for _ in range(50))
    rows = simhash.near_duplicates(make_docs([None, text, "", other, text + " end", text.upper(), " "])).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {0: 0, 2: 0, 6: 0, 1: 1, 4: 1, 5: 1, 3: 3}


def test_nearest_neighbours_against_all_pairs(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(600, 32)).tolist()
    vectors[7], vectors[9], vectors[11], vectors[40] = None, [0.0] * 32, [float("nan")] * 32, vectors[41]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    rows = nearest.nearest_neighbours(table.where("vec_id % 20 = 0"), table, 5).collect()
    usable = [i for i in range(600) if i not in (7, 9, 11)]
    hits = 0
    for query in range(0, 600, 20):
        exact = sorted((-float(np.dot(vectors[i], vectors[query])), i) for i in usable if i != query)[:5]
        found = [r["vec_id"] for r in sorted(rows, key=lambda r: r["rank"]) if r["query_id"] == query]
        hits += len(set(found) & {i for _, i in exact})
    assert hits >= 0.9 * 30 * 5


@pytest.mark.parametrize("texts", [[], [None, "", "12 !", "½ ² ① Ⅷ"]])
def test_language_without_letters(make_docs, texts):
    model = language.fit_pieces(make_docs(texts), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert {r["lang_pred"] for r in language.identify_language(make_docs(texts), model).collect()} <= {"und"}


def test_texts_stay_when_no_language_is_known(spark, make_docs):
    docs = make_docs([None, "", "12 !", "a plain text", "ein Text"])
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r["doc_id"] for r in keep_known_languages(spark, unlabelled, "").collect()} == {3, 4}
    assert {r["doc_id"] for r in keep_known_languages(spark, docs, "").collect()} == {3, 4}


def test_most_frequent_word_is_counted_in_the_whole_text():
    top = quality.STATISTICS.index("top_word")
    table = [w for n in range(300) for w in (f"cell{n}", "|")]
    assert quality.text_statistics(" ".join(table))[top] == 0.5
    late = [f"word{n}" for n in range(500)] + ["again"] * 500
    assert quality.text_statistics(" ".join(late))[top] == 0.5


def test_isotonic_pools_falls():
    assert quality.isotonic(np.array([0.0, 2.0, 1.0, 3.0]), np.ones(4)).tolist() == [0.0, 1.5, 1.5, 3.0]


def test_leaks_and_paraphrases(spark, make_docs):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(900)]
    item = draw.choices(words, k=30)
    changed = [w if n % 8 else "other" for n, w in enumerate(item)]
    texts = [" ".join(draw.choices(words, k=200)) for _ in range(60)]
    texts[3] += " " + " ".join(item) + " " + texts[4]
    texts[5] += " " + " ".join(changed)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(make_docs([*texts, None, ""]), benchmark).collect()}
    assert found == {(3, 1), (5, 1)}


def test_each_model_predicts_only_its_own_languages(spark):
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for turn in range(12):  # workers outlive models, whose memory addresses are used again
        rows = [(n, f"{word} " * 5, f"{word}-{turn}") for n, word in enumerate(["water", "maison"])]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        found = language.identify_language(docs, language.fit_pieces(docs, pieces)).collect()
        assert {r["doc_id"]: r["lang_pred"] for r in found} == {n: lang for n, _, lang in rows}
