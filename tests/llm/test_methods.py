"""The methods behind the corpus operators against plain versions, on small made-up rows."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from starforge.llm import decontaminate, language, nearest, quality, secret_scan, sharding, simhash


def plain_fingerprint(text):
    """Bit by bit: words in lower case, runs of four of them, and the majority of their hashes."""
    words = "".join(c.lower() if c.isascii() else c for c in text)
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[n : n + 4]) for n in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components_equal_all_pairs(make_docs):
    draw = random.Random(21)
    texts = [None, "", "One", "ÀB\x0bc d É", "a b c"]
    for _ in range(40):
        words = ["".join(draw.choices("abcdE", k=3)) for _ in range(draw.randint(1, 200))]
        texts += [" ".join(words), " ".join([*words, "more"]), " ".join(words[: len(words) // 2])]
    prints = [plain_fingerprint(t or "") for t in texts]
    least = list(range(len(texts)))
    near = [(a, b) for a, b in combinations(least, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    for _ in texts:
        for a, b in near:
            least[a] = least[b] = min(least[a], least[b])
    rows = simhash.near_duplicates(make_docs(texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in rows} == dict(enumerate(zip(prints, least, strict=True)))


def test_word_scores_sum_over_all_segmentations():
    chances = {"▁": [0.1, 0.2], "▁a": [0.2, 0.1], "a": [0.05, 0.1], "ab": [0.1, 0.3], "b": [0.2, 0.02], "▁ab": [0.01, 0.2], "bab": [0.3, 0.01]}
    other = [0.001, 0.002]
    model = language.PieceModel(["x", "y"], [0.5, 0.5], chances, other)
    words = ["a", "ab", "abab", "cab", "bbbab"]
    for word, scores in zip(words, model.score_words(words), strict=True):
        marked, total = "▁" + word, [0.0, 0.0]
        for cuts in range(1 << (len(marked) - 1)):
            bounds = [0, *(n for n in range(1, len(marked)) if cuts >> (n - 1) & 1), len(marked)]
            pieces = [marked[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
            for k in range(2):
                total[k] += math.prod(chances[p][k] if p in chances else other[k] if len(p) == 1 else 0.0 for p in pieces)
        assert np.allclose(np.exp(scores), total)


def test_ridge_scores_equal_a_direct_solution(spark):
    draw = np.random.default_rng(4)
    stats = draw.normal(size=(900, len(quality.STATISTICS)))
    labels = (stats[:, 0] * stats[:, 1] > 0).astype(int)  # no straight line tells these apart
    rows = [(n, s.tolist(), int(y)) for n, (s, y) in enumerate(zip(stats, labels, strict=True))]
    table = spark.createDataFrame(rows, "doc_id long, stats array<double>, label int")
    model = quality.fit_quality(table.where("doc_id < 600"))
    share = "pmod(xxhash64('fit', doc_id), 1000000) < 800000"
    used = sorted(r["doc_id"] for r in table.where(f"doc_id < 600 AND {share}").collect())
    made = model.features(stats[used])
    direct = np.linalg.lstsq(
        np.vstack([made, np.sqrt(quality.RIDGE) * np.eye(made.shape[1])]), np.concatenate([labels[used], np.zeros(made.shape[1])]), rcond=None
    )[0]
    assert np.allclose(made @ model.weights, made @ direct, atol=1e-6)
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(table, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[n] >= 0.5) == labels[n] for n in range(600, 900)]) > 0.7


@pytest.mark.parametrize("rows", [[], [(1, [0.0] * 14, None)], [(1, [0.0] * 14, 1)]])
def test_quality_without_labels_of_both_kinds(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, stats array<double>, label int")
    found = quality.score_quality(table, quality.fit_quality(table)).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)


def test_a_changed_weight_moves_rows_only_into_its_subtrees(spark):
    tree = sharding.uniform_tree(2, 2, 2)
    heavier = {**tree, "region0": {**tree["region0"], "rack0.0": {0: 3.0, 1: 1.0}}}
    keys = spark.range(8_000)
    rows = keys.select(sharding.choose_shard(keys["id"], tree).alias("old"), sharding.choose_shard(keys["id"], heavier).alias("new")).collect()
    own, rack, region = (lambda s: s == 0), (lambda s: s < 2), (lambda s: s < 4)
    for inside in (rack, region):  # nothing leaves a subtree that has become heavier
        assert all(inside(r["new"]) for r in rows if inside(r["old"]))
    assert all(own(r["new"]) for r in rows if own(r["old"]))
    # a row that moves enters the changed path where its old and new places part
    moved = [(r["old"], r["new"]) for r in rows if r["old"] != r["new"]]
    assert all(own(new) if rack(old) else rack(new) if region(old) else region(new) for old, new in moved)
    # region 0 weighs 6 of 10, its first rack 4 of 6 and shard 0 three quarters of that
    assert abs(sum(own(r["new"]) for r in rows) / len(rows) - 0.3) < 0.03


def test_shards_keep_columns_of_any_name(spark):
    names = ["doc_id", "_b", "_n", "_shard", "_bucket", "_before", "row", "key", "bucket", "before", "number", "count", "a.b", "shard"]
    rows = spark.createDataFrame([(n, *range(1, len(names))) for n in range(50)] * 2, names)
    found = sharding.assign_shards(rows, sharding.uniform_tree(1, 1, 3))
    assert found.columns == [*names[:-1], "shard", "slot"]
    taken = found.collect()
    assert len(taken) == 100 and all(r[1 : len(names) - 1] == tuple(range(1, len(names) - 1)) for r in taken)
    for shard in range(3):
        slots = sorted(r["slot"] for r in taken if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(rows.limit(0), sharding.uniform_tree(1, 1, 3)).collect() == []


def test_nearest_scores_ranks_and_ties(spark):
    draw = np.random.default_rng(8)
    vectors = np.round(draw.normal(size=(120, 16)), 2)
    vectors[30:60] = vectors[:30]  # ties
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = nearest.nearest_neighbours(table.where("vec_id % 20 = 0"), table, 200).collect()
    for query in range(0, 120, 20):
        found = sorted((r["rank"], r["vec_id"], r["score"]) for r in rows if r["query_id"] == query)
        assert [f[0] for f in found] == list(range(1, 120))
        assert np.allclose([f[2] for f in found], [vectors[f[1]] @ vectors[query] for f in found], atol=1e-12)
        assert [f[1] for f in found] == [v for _, v in sorted((-f[2], f[1]) for f in found)]
    assert nearest.nearest_neighbours(table.limit(0), table.limit(0)).collect() == []


def test_redaction_without_a_length_column(spark):
    docs = spark.createDataFrame([(1, "my password = hunter2000 stays secret")], "doc_id long, text string")  # made up
    assert [tuple(r) for r in secret_scan.redact_secrets(docs).collect()] == [(1, "my [SECRET] stays secret")]


def test_common_subsequence_equals_the_table_method():
    draw = random.Random(9)
    for _ in range(300):
        a, b = (draw.choices(range(5), k=draw.randint(1, 30)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert decontaminate.common_subsequence(a, b) == best[-1][-1]


def test_leaks_of_empty_and_repeated_rows(spark, make_docs):
    item = " ".join(f"word{n}" for n in range(40))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert decontaminate.find_leaks(make_docs([]), benchmark).collect() == []
    assert decontaminate.find_leaks(make_docs([item]), benchmark.limit(0)).collect() == []
    docs = make_docs([item, "other words only", None])
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs.unionAll(docs), benchmark).collect()} == {(0, 1)}
    assert [r["doc_id"] for r in decontaminate.drop_leaks(docs, benchmark).orderBy("doc_id").collect()] == [1, 2]
