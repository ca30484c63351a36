"""The queries over whole tables, column by column against plain versions, and the pipeline from end to end."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from rentscope.llm import byte_bpe, language, mixing, neighbours, quality, secrets, sharding, simhash, token_files

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def texts(spark, small):
    rows = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "source", "lang").collect()
    return {r.doc_id: r for r in rows}


def found(df):
    return {r.doc_id: r for r in df.collect()}


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def test_token_file_contents(spark, small, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    start, rows = 0, found(token_files.token_file_contents(spark, small))
    assert len(rows) == len(texts)
    for doc_id in sorted(texts):
        ids = [*library.encode(texts[doc_id].text or "", add_special_tokens=False).ids, 1]
        assert tuple(rows[doc_id]) == (doc_id, start, len(ids), zlib.crc32(as_bytes(ids)))
        start += len(ids)


def test_encoded_digests(spark, small, texts):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    library = tiktoken.Encoding("expected", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = found(byte_bpe.encoded_digests(spark, small))
    for doc_id, row in texts.items():
        ids, text = library.encode_ordinary(row.text or ""), (row.text or "").encode()
        assert tuple(rows[doc_id]) == (doc_id, len(ids), hashlib.sha256(as_bytes(ids)).hexdigest(), hashlib.sha256(text).hexdigest())


def test_secret_spans(spark, small, texts):
    rows = found(secrets.secret_spans(spark, small))
    for doc_id, row in texts.items():
        text = row.text or ""
        spans = [(m.start(), 0, m.end()) for m in re.finditer(secrets.ASSIGN, text, re.ASCII) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = ",".join(f"{secrets.KINDS[kind]}:{a}:{b}" for a, kind, b in sorted(spans))
        expected = [sum(kind == k for _, kind, _ in spans) for k in range(3)]
        assert [rows[doc_id][c] for c in ("n_assign", "n_access", "n_hex")] == expected
        assert rows[doc_id].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(rows[doc_id].spans.split(","))


def test_many_secrets_in_one_text_are_masked(spark):
    # Made-up strings: known forms, one within another's reach, and text before, between and after them.
    text = "é😀 " + " x ".join(f"{i:030x}" for i in range(5000)) + " token=" + "ab" * 20 + " end"
    masked = secrets.mask_secrets(spark.createDataFrame([(text,)], "text string")).first().text
    assert masked == re.sub("token=[0-9a-f]+|[0-9a-f]{24,}", "[secret]", text)


def test_simhash_groups(spark, small, texts):
    rows = found(simhash.simhash_groups(spark, small))
    prints = {i: simhash.simhash_of(r.text) % (1 << 64) for i, r in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if new == group:
            break
        group = new
    assert {i: (r.fingerprint, r.component_id) for i, r in rows.items()} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_mixed_documents(spark, small, texts):
    rows = found(mixing.mixed_documents(spark, small))
    size = {i: len((r.text or "").encode().split()) for i, r in texts.items()}
    sources = sorted({r.source for r in texts.values()}, key=lambda s: (s is None, s))
    own = {s: sum(size[i] for i, r in texts.items() if r.source == s) for s in sources}
    weight, target, left = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}, {}, sum(size.values())
    while over := [s for s in weight if left * weight[s] / sum(weight.values()) > 3 * own[s]]:
        for s in over:
            target[s] = 3 * own[s]
        left -= sum(target[s] for s in over)
        weight = {s: w for s, w in weight.items() if s not in over}
    target |= {s: left * w / sum(weight.values()) for s, w in weight.items()}
    for i, row in rows.items():
        source = texts[i].source
        assert (row["size"], row.source_size) == (size[i], own[source]) and row.target == pytest.approx(target[source])
        assert row.taken % max(row["size"], 1) == 0 and row.taken <= 3 * row["size"]
    for s in sources:
        assert abs(sum(r.taken for i, r in rows.items() if texts[i].source == s) - target[s]) <= 2 * max(size.values())


def test_quality_is_that_of_a_plain_loop_over_chunks():
    network = quality.Network.random(np.random.default_rng(2))
    for text in ["", "short", "naïve " * 700]:
        data = np.frombuffer(text.encode(), np.uint8)
        blocks = max(2, -(-len(data) // quality.BLOCK))
        padded = np.concatenate([data, np.zeros(blocks * quality.BLOCK + quality.WIDTH - len(data), np.uint8)])
        pooled = []
        for start in range(0, (blocks - 1) * quality.BLOCK, quality.BLOCK):
            places = range(start, start + 2 * quality.BLOCK, quality.STRIDE)
            answers = [network.embedding[padded[p:p + quality.WIDTH]].ravel() @ network.filters + network.offsets for p in places]
            pooled.append(np.maximum(np.max(answers, axis=0), 0))
        expected = 1 / (1 + np.exp(-(np.mean(pooled, axis=0) @ network.weights + network.bias[0])))
        assert network.score(text) == pytest.approx(expected, rel=1e-4)


def test_training_sees_chunks_of_all_parts_of_a_text():
    assert quality.training_chunks("") == [b""]
    short = "naïve " * 500
    data, chunks = short.encode(), quality.training_chunks(short)
    assert b"".join(chunk[:quality.BLOCK] for chunk in chunks[:-1]) + chunks[-1] == data
    long = " ".join(map(str, range(200_000)))
    chunks = quality.training_chunks(long)
    assert len(set(chunks)) == quality.CHUNKS_SENT and all(chunk in long.encode() for chunk in chunks)
    assert max(map(long.encode().index, chunks)) > len(long) // 2 and chunks == quality.training_chunks(long)


def test_held_out_rows_and_predictions(spark, small, texts):
    scored, named = found(quality.document_quality(spark, small)), found(language.document_languages(spark, small))
    crc = {i: zlib.crc32(str(i).encode()) for i in texts}
    assert {i: r.held_out for i, r in scored.items()} == {i: c % 3 == 1 for i, c in crc.items()}
    assert {i: r.held_out for i, r in named.items()} == {i: c % 5 == 0 for i, c in crc.items()}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored.values())
    asked = [i for i, r in named.items() if r.held_out and texts[i].lang and re.search(r"[^\W\d_]", texts[i].text or "")]
    assert sum(named[i].lang_pred == texts[i].lang for i in asked) >= 0.9 * len(asked) > 0


def test_nearest_language_by_plain_distance():
    lists = {"x": ["a", "b", "ab"], "y": ["b", "c", "cb"]}
    number = lambda gram: sum(ord(c) << (21 * (len(gram) - 1 - i)) for i, c in enumerate(gram))
    profiles = {}
    for name, grams in lists.items():
        order = sorted(range(len(grams)), key=lambda i: number(grams[i]))
        profiles[name] = np.array([number(grams[i]) for i in order]), np.array(order)
    own = language.ranked(*language.letter_ngrams("ab abc b")).tolist()
    known = {name: [number(g) for g in grams] for name, grams in lists.items()}
    distance = {name: sum(abs(ranks.index(g) - i) if g in ranks else language.PROFILE_SIZE for i, g in enumerate(own))
                for name, ranks in known.items()}
    best = min(distance, key=distance.get)
    assert language.nearest_language("ab abc b", profiles) == (best, pytest.approx(1 - distance[best] / (language.PROFILE_SIZE * len(own))))


def test_embedding_neighbours(spark, small):
    rows = spark.read.parquet(f"{small}/embeddings.parquet").collect()
    vectors, ids = np.array([r.embedding for r in rows], float), np.array([r.vec_id for r in rows])
    hits = total = 0
    by_query = {}
    for r in neighbours.embedding_neighbours(spark, small).collect():
        by_query.setdefault(r.query_id, []).append(r)
    assert set(by_query) == {i for i in ids.tolist() if i % 20 == 0}
    for query, answers in by_query.items():
        scores = vectors @ vectors[ids == query][0]
        score = dict(zip(ids.tolist(), scores))
        answers.sort(key=lambda r: r.rank)
        assert [r.rank for r in answers] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in answers] == sorted((-r.score, r.vec_id) for r in answers)
        assert all(r.score == pytest.approx(score[r.vec_id]) and r.vec_id != query for r in answers)
        best = sorted((i for i in score if i != query), key=lambda i: (-score[i], i))[:20]
        hits, total = hits + len({r.vec_id for r in answers} & set(best)), total + 20
    assert hits >= 0.9 * total


def test_document_shards(spark, small, texts):
    table = sharding.shard_table([f"shard-{i}" for i in range(sharding.SHARDS)])
    rows = found(sharding.document_shards(spark, small))
    assert set(rows) == set(texts) and all(table[r.slot] == r.shard for r in rows.values())


def test_pipeline(spark, small, texts, tmp_path):
    tokens = corpus_pipeline.run(spark, small)
    rows = tokens.orderBy("position").collect()
    assert {r.doc_id for r in rows} <= set(texts) and len({r.doc_id for r in rows}) > len(texts) / 4
    assert all(r.ids and r.source == texts[r.doc_id].source for r in rows)
    # By position, every part of the mix has the sources in about the same shares.
    share = lambda part: np.mean([r.source == rows[0].source for r in part])
    assert abs(share(rows[:len(rows) // 2]) - share(rows[len(rows) // 2:])) < 0.35
    for name in ("documents", "labels"):
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_token_ids_keep_the_order_of_the_mix(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    mixed = mixing.mix_documents(docs)
    expected = [r.doc_id for r in mixed.collect()]
    mixed.write.parquet(str(tmp_path / "mixed"))
    tokens = corpus_pipeline.encode(spark, spark.read.parquet(str(tmp_path / "mixed")), small)
    assert [r.doc_id for r in tokens.orderBy("position").collect()] == expected
