"""Operators on documents and vectors against brute-force versions, on small and odd rows."""

import collections
import random
import re
import string

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rentscope.llm import bottom_k, language, mixing, neighbours, quality, secrets, sharding, simhash
from rentscope.llm.components import connected_components


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_simhash_is_the_majority_of_the_shingle_hashes():
    text = "One two\tTWO three  four É five"
    words = ["one", "two", "two", "three", "four", "É", "five"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(5)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert simhash.simhash_of(text) == signed(expected)
    assert simhash.simhash_of("One") == signed(xxhash.xxh64_intdigest("one", 42))


def groups(fingerprints):
    """Brute force: the smallest fingerprint reachable over links of at most three bits."""
    values = np.array(fingerprints, np.int64)
    near = np.bitwise_count(values.view(np.uint64)[:, None] ^ values.view(np.uint64)) <= 3
    labels = values.copy()
    while (new := np.where(near, labels, np.iinfo(np.int64).max).min(1)).tolist() != labels.tolist():
        labels = new
    return dict(zip(values.tolist(), labels.tolist()))


@pytest.mark.parametrize("crowd", [300, 2])
def test_near_fingerprints_are_grouped(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    pick, values = random.Random(1), set()
    for _ in range(40):
        value = pick.getrandbits(64)
        for _ in range(pick.randint(1, 6)):
            values.add(signed(value))
            for bit in pick.sample(range(64), pick.choice([1, 2, 3, 3, 4])):
                value ^= 1 << bit
        values.add(signed(value))
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: roots.get(v, v) for v in values} == groups(sorted(values))


def test_components_of_a_long_chain(spark):
    order = random.Random(2).sample(range(200), 200)
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {(r.node, r.root) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 200)}


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = simhash.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 5, 6]
    assert simhash.keep_one_per_group(no_docs).count() == 0


def test_unlike_documents_of_one_id_stay(spark, tmp_path):
    texts = [" ".join(f"w{i * 100 + j}" for j in range(30)) for i in range(6)]
    rows = [(i, text) for i, text in zip([1, 1, 1, None, None, None], texts)]
    spark.createDataFrame(rows + rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    kept = simhash.keep_one_per_group(spark.read.parquet(str(tmp_path / "docs"))).collect()
    assert sorted(r.text for r in kept) == sorted(texts)


def test_rows_are_found_again_when_files_are_split_anew(spark, tmp_path):
    rows = [(i, " ".join(f"w{i * 100 + j}" for j in range(30)), "a") for i in range(64)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(16).write.parquet(str(tmp_path / "docs"))
    docs, setting = spark.read.parquet(str(tmp_path / "docs")), "spark.sql.files.maxPartitionBytes"
    kept, mixed = simhash.keep_one_per_group(docs), mixing.mix_documents(docs)
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1k")
    try:
        assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in mixed.collect()) == list(range(64))
    finally:
        spark.conf.set(setting, before)


ASSIGN = re.compile(secrets.ASSIGN, re.ASCII)


def known(text):
    found = [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return {(kind, start, end) for start, kind, end in found}


def test_known_secrets_equal_a_plain_search(spark):
    pick = random.Random(3)
    bits = ["token", "API_KEY", "ſecret", "=", ": ", '"', "AKIA", "AB12CD34EF56GH78", "0a1b2c3d4e5f", " ", "é😀", "word", "x"]
    texts = ["".join(pick.choice(bits) for _ in range(pick.randint(0, 25))) for _ in range(500)]  # made up
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", secrets.known_secrets(F.col("text")).alias("s"))
    for row in rows.collect():
        assert {(secrets.KINDS[s.kind], s.start, s.end) for s in row.s} == known(row.text)


def test_random_strings_are_found_among_words(spark, no_docs, odd_docs):
    pick = random.Random(4)
    keys = ["".join(pick.choice(string.ascii_letters + string.digits) for _ in range(40)) for _ in range(300)]  # made up
    words = ["".join(pick.choice(["heit", "ung", "ver", "sch"]) for _ in range(12)) for _ in range(300)]
    docs = spark.createDataFrame([(f"a {k} b {w}",) for k, w in zip(keys, words)], "text string")
    found = {s.found for row in secrets.find_secrets(docs).collect() for s in row.random}
    assert len(found & set(keys)) > 250 and len(found - set(keys)) < 15
    masked = secrets.mask_secrets(docs.withColumn("known", F.lit(1)))
    assert masked.columns == ["text", "known"] and masked.filter(F.col("text").startswith("a [secret] b ")).count() > 250
    assert secrets.mask_secrets(no_docs).count() == 0 and secrets.mask_secrets(odd_docs).count() == odd_docs.count()


def made_up_keys(seed, count, length, characters=string.ascii_letters + string.digits):
    pick = random.Random(seed)
    return ["".join(pick.choice(characters) for _ in range(length)) for _ in range(count)]


def random_strings(spark, texts):
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    return {s.found for row in secrets.find_secrets(docs).collect() for s in row.random}


def test_random_values_are_found_after_their_names(spark):
    keys, short = made_up_keys(10, 300, 40), made_up_keys(11, 300, 18)
    forms = ["aws_secret_access_key={}", "https://example.org/?sig={}&v=1", "AccountKey={}==;"]
    texts = [forms[i % 3].format(key) + f" {'=' * 30} {other}==" for i, (key, other) in enumerate(zip(keys, short))]
    found = random_strings(spark, texts)
    assert len({f.rstrip("=") for f in found} & set(keys)) > 250 and len({f[:-2] for f in found} & set(short)) > 250
    assert not any("=" in f.rstrip("=") for f in found)


def test_random_strings_of_a_rare_length_are_found(spark):
    common, rare = made_up_keys(12, 300, 40), made_up_keys(13, 12, 90)
    assert len(random_strings(spark, common + rare) & set(rare)) >= 10


def test_words_of_a_length_without_keys_have_no_low_threshold():
    counts = np.zeros((secrets.LENGTH_CLASSES, secrets.P_STEPS + 1))
    counts[2] = 100
    counts[4, :30] = 1000 // np.arange(1, 31)
    found = secrets._thresholds(counts)
    assert found[2] == 0.01 and found[4] >= 0.25


@pytest.mark.parametrize("characters", [string.ascii_uppercase + string.digits, string.ascii_uppercase])
def test_random_capitals_are_found(spark, characters):
    keys = made_up_keys(14, 300, 64, characters)
    assert len(random_strings(spark, keys) & set(keys)) > 280


def targets(sizes, weights=(5, 2, 1)):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weight, full, total = {n: weights[i % 3] for i, n in enumerate(names)}, set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[n] for n in full)
        share = {n: rest * weight[n] / sum(weight[m] for m in names if m not in full) for n in names if n not in full}
        over = {n for n in share if share[n] > 3 * sizes[n]}
        if not over:
            return share | {n: 3 * sizes[n] for n in full}
        full |= over


def test_sources_get_their_targets(spark, tmp_path, no_docs):
    pick = random.Random(5)
    rows = [(i, "word " * pick.randint(0, 30), pick.choice(["a", "a", "a", "b", "b", "c", None, "d" if i < 20 else "a"]))
            for i in range(3000)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    sizes = collections.Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    expected, taken = targets(sizes), collections.Counter()
    queue = mixing.fair_queue(docs).collect()
    for row in queue:
        assert row.target == pytest.approx(expected[row.source]) and len(row.times) <= 3
        taken[row.source] += len(row.times) * row.size
    assert all(abs(taken[s] - expected[s]) <= 60 for s in sizes)
    assert sorted(map(str, queue)) == sorted(map(str, mixing.fair_queue(docs).collect()))
    assert mixing.mix_documents(docs).count() == sum(len(r.times) for r in queue)
    assert mixing.fair_queue(no_docs).count() == 0


def test_shards_are_even_and_stable(odd_docs, no_docs):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.shard_table(names, 1009), sharding.shard_table(names[:-1], 1009)
    assert max(collections.Counter(before).values()) - min(collections.Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.2 * 1009
    placed = sharding.assign_shards(odd_docs.withColumn("shard", F.lit("old")), ["doc_id", "text"])
    assert placed.count() == odd_docs.count() and placed.filter("shard IS NULL").count() == 0
    assert sharding.assign_shards(no_docs, ["doc_id"]).count() == 0
    with pytest.raises(ValueError):
        sharding.shard_table(names, 1000)


def test_sketches_estimate_and_merge(spark, odd_docs):
    words = [f"w{i}" for i in range(3000)]
    a, b = " ".join(words[:2000]), " ".join(words[1000:])
    row = spark.createDataFrame([(a, b, f"{a} {' '.join(words[2000:])}")], "a string, b string, both string").select(
        *[bottom_k.sketch(F.col(c)).alias(c) for c in ("a", "b", "both")])
    found = row.select(bottom_k.resemblance(F.col("a"), F.col("b")), bottom_k.containment(F.col("a"), F.col("b")),
                       bottom_k.distinct_shingles(F.col("a"))).first()
    assert found[0] == pytest.approx(1 / 3, abs=0.1) and found[1] == pytest.approx(0.5, abs=0.13)
    assert found[2] == pytest.approx(1996, rel=0.2)
    parts = row.select(F.explode(F.array("a", "b")).alias("sketch"), F.lit(1).alias("key"))
    assert bottom_k.merge_sketches(parts, ["key"]).first().sketch == row.first().both
    assert odd_docs.select(bottom_k.sketch(F.col("text")).alias("s")).filter("size(s) = 0").count() == 3


def test_languages_are_told_apart(spark, odd_docs, no_docs):
    pick = random.Random(6)
    parts = {"aa": ["the", "ing", "and", "er"], "bb": ["ção", "que", "é", "os"]}
    rows = [(i, lang, "".join(pick.choice(parts[lang]) + pick.choice(["", " "]) for _ in range(60)))
            for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    profiles = language.learn_profiles(docs.filter("doc_id < 60"))
    found = docs.filter("doc_id >= 60").select("lang", language.identify(F.col("text"), profiles).alias("f")).collect()
    assert all(r.lang == r.f.language and 0 <= r.f.score <= 1 for r in found)
    odd = odd_docs.select("doc_id", language.identify(F.col("text"), profiles)["language"].alias("l")).collect()
    assert {r.doc_id for r in odd if r.l == "und"} == {None, 3, 4, 6}
    assert language.learn_profiles(no_docs) == {}


def test_network_learns_and_its_gradients_are_right():
    pick = random.Random(8)
    good = [" ".join(pick.choice(["sun", "tree", "house", "river"]) for _ in range(pick.randint(5, 400))) for _ in range(200)]
    bad = [text.replace(" ", " %% ") for text in good]
    network = quality.train([quality.training_chunks(t) for t in good[:150] + bad[:150]], [1] * 150 + [0] * 150, 0.5)
    right = [network.score(t) >= 0.5 for t in good[150:]] + [network.score(t) < 0.5 for t in bad[150:]]
    assert sum(right) >= 95 and 0 <= network.score(None) <= 1 and network.score("") == network.score(None)
    rng = np.random.default_rng(0)
    small = quality.Network.random(rng)
    data, chunks, labels = rng.integers(97, 123, (3, 2, 60), np.uint8), np.array([[1, 1], [1, 0], [1, 1]], bool), np.array([1, 0, 1])

    def loss():
        peaks = np.maximum(small.responses(data.reshape(6, -1)).max(1), 0).reshape(3, 2, -1)
        pooled = (peaks * chunks[..., None]).sum(1) / chunks.sum(1, keepdims=True)
        p = 1 / (1 + np.exp(-(pooled @ small.weights + small.bias)))
        return -np.mean(np.log(np.where(labels == 1, p, 1 - p)))

    for values, gradient in zip(small.parameters(), small.gradients(data, chunks, labels)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before, old = loss(), values[at]
        values[at] += 0.01
        assert loss() - before == pytest.approx(0.01 * gradient[at], rel=0.2)
        values[at] = old


def test_neighbours_are_found(spark):
    rng = np.random.default_rng(9)
    vectors = rng.standard_normal((3000, 16)).astype(np.float32) * rng.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    vectors[100:200] = vectors[100]
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    odd = [(5000, None), (5020, []), (5040, [0.0] * 16), (5060, [float("nan")] * 16), (5080, [None] * 16), rows[0]]
    table = neighbours.usable_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    graphs = neighbours.build_graphs(table, shard_vectors=1000)
    found = collections.defaultdict(list)
    for r in neighbours.search_graphs(graphs, table.filter("vec_id % 20 = 0").distinct()).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    exact, hits = vectors.astype(np.float64), 0
    for query in range(0, 3000, 20):
        scores = (exact * exact[query]).sum(1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        assert len(found[query]) == 20 and all(score == pytest.approx(scores[i]) for i, score in found[query])
        hits += len(set(best.tolist()) & {i for i, _ in found[query]})
    assert len(found) == 150 and hits >= 0.9 * 20 * 150
    assert [i for i, _ in found[100]] == list(range(101, 121))
    assert neighbours.search_graphs(neighbours.build_graphs(table.limit(0)), table.limit(0)).count() == 0


def test_many_neighbours_are_found(spark):
    vectors = np.random.default_rng(15).standard_normal((400, 8)).tolist()
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = neighbours.search_graphs(neighbours.build_graphs(table, 150), table.filter("vec_id < 3"), 150)
    assert {r.query_id: r["count"] for r in found.groupBy("query_id").count().collect()} == {0: 150, 1: 150, 2: 150}


def test_sketches_hold_the_smallest_shingle_hashes(monkeypatch):
    def plain(text, width, size):
        words = (text or "").encode().split()
        width = min(width, len(words))
        shingles = {b" ".join(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()
        return sorted({xxhash.xxh64_intdigest(s) >> 1 for s in shingles})[:size]

    texts = [None, "", " \t\n", "one", "two  words", "a b\x0bc\x0cd\u00a0e f", "again " * 50, " ".join(f"é{i % 90}" for i in range(400))]
    for block in (7, bottom_k.SHINGLE_BLOCK):
        monkeypatch.setattr(bottom_k, "SHINGLE_BLOCK", block)
        for width, size in ((1, 5), (5, 20), (5, 256)):
            assert [bottom_k.sketch_of(t, width, size).tolist() for t in texts] == [plain(t, width, size) for t in texts]


def test_resemblance_merges_sketches_once(spark, capsys):
    rows = [([], []), ([1, 2], []), ([1, 2, 3], [2, 3, 4]), ([5], [5]), (None, [1]), (None, None)]
    likeness = spark.createDataFrame(rows, "a array<long>, b array<long>").select(bottom_k.resemblance(F.col("a"), F.col("b"), 3))
    assert [r[0] for r in likeness.collect()] == [1, 0, 2 / 3, 1, None, None]
    likeness.explain("codegen")
    assert capsys.readouterr().out.count("Arrays.parallelSort") == 1
