"""The document jobs against brute force, on small made-up rows with nulls, repeats, ties and empty tables."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from compoundry.llm import bpe, decontamination, embeddings, passages, quality, sharding, simhash, training_order, url_rules
from compoundry.llm.components import connected_components

WORDS = [a + b for a in "ka lo mi ru te sha no vé".split() for b in "n s ra li to! 7 'll mu".split()]
DOCS = "doc_id long, text string, Text_ string, doc string, shard string, score int"


def made_up_texts(seed: int = 3, n: int = 150) -> list[tuple]:
    """Invented texts: exact and near copies, shared passages, empty, null, one-word and long ones."""
    r = random.Random(seed)
    sentence = lambda k: " ".join(r.choice(WORDS) for _ in range(k))
    shared = [sentence(25), sentence(14), "é" * 60]
    texts = [None, "", " \n\t", "a", "a", None]
    while len(texts) < n:
        kind = r.random()
        if kind < 0.15:
            texts.append(r.choice(texts))
        elif kind < 0.3 and (old := r.choice(texts)):
            texts.append(old.replace("ka", "ko", 1) + " x")
        elif kind < 0.5:
            texts.append(f"{sentence(r.randint(0, 20))} {r.choice(shared)}{r.choice(['', ' '])}{sentence(r.randint(0, 20))}")
        else:
            texts.append(sentence(r.choice([1, 2, 5, 30, 80, 400])))
    rows = [(i * 7 % 1009, t, None, "x", "y", None) for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


def roots(n, links):
    up = list(range(n))

    def find(i):
        while up[i] != i:
            i = up[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        up[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def test_components_of_long_chains_and_stars(spark):
    r = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(r.randint(200, 299), r.randint(200, 299)) for _ in range(60)]
    links += [(None, 5), (7, 7), (3, 2)]
    got = {x.node: x.root for x in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = roots(300, [x for x in links if None not in x])
    assert got == {i: expected[i] for i in {i for a, b in links if a is not None and a != b for i in (a, b)}}
    assert not connected_components(spark.createDataFrame([], "a long, b long")).count()


def simple_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    votes = Counter(k for s in shingles for k in range(64) if xxhash.xxh64_intdigest(s, 42) >> k & 1)
    return sum(1 << k for k, n in votes.items() if 2 * n > len(shingles))


@pytest.mark.parametrize("radius, tile", [(2, 4096), (9, 8)])
def test_simhash_groups_match_all_pairs(spark, docs, rows, radius, tile):
    prints = [simple_fingerprint(r[1]) for r in rows]
    close = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= radius]
    root = roots(len(rows), close)
    least = defaultdict(lambda: 10**9)
    for i, r in enumerate(rows):
        least[root[i]] = min(least[root[i]], r[0])
    assert len(set(root)) < len(rows) - 10
    if tile == 4096:
        got = {x.id: (x.print % 2**64, x.component_id) for x in simhash.near_duplicates(docs, "doc_id", "text", 3, radius).collect()}
        assert got == {r[0]: (prints[i], least[root[i]]) for i, r in enumerate(rows)}
        kept = simhash.one_of_each_group(docs.union(docs.where("doc_id < 70")), "doc_id", "text", 3, radius)
        assert kept.columns == docs.columns and sorted(x.doc_id for x in kept.collect()) == sorted(set(least.values()))
    else:  # buckets larger than a tile
        table = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "print long")
        found = {x.print % 2**64: x.component % 2**64 for x in simhash.simhash_components(table, radius, tile).collect()}
        assert all((found[p] == found[q]) == (root[i] == root[j]) for i, p in enumerate(prints) for j, q in enumerate(prints[:i]))


@pytest.mark.parametrize("bucket_rows, tile", [(1024, 4096), (30, 16)])
def test_embedding_links_match_all_pairs(spark, bucket_rows, tile):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 16))
    x = [(centres[i % 30] + rng.standard_normal(16) * (0.05 if i % 3 else 0.2)).astype(np.float32).tolist() for i in range(240)]
    x += [x[0], x[0], [2 * v for v in x[1]]]
    odd = [None, [], [0.0] * 16, [float("nan")] + x[3][1:], [None] + x[3][1:], [float("inf")] + x[3][1:], [1.0, 0.0], [1.0, 0.01]]
    table = spark.createDataFrame([(i, v, "k") for i, v in enumerate(x + odd)], "vec_id long, embedding array<float>, key string")
    got = {r.id: r for r in embeddings.cosine_links(table, "vec_id", "embedding", 0.9, recall=0.9999, bucket_rows=bucket_rows, tile=tile).collect()}
    m = np.array(x, np.float64)
    m /= np.linalg.norm(m, axis=1)[:, None]
    links = [(i, j) for i, j in np.argwhere(m @ m.T >= 0.9) if i > j] + [(len(x) + 7, len(x) + 6)]
    n, root = Counter(i for p in links for i in p), roots(len(x) + 8, links)
    found = sum(r.n_links for r in got.values())
    assert len(got) == len(x) + 8 and all(r.n_links <= n[i] for i, r in got.items())
    assert found >= 0.995 * 2 * len(links)
    if bucket_rows == 1024:
        assert {i: (r.n_links, r.component_id) for i, r in got.items()} == {i: (n[i], root[i]) for i in got}


def test_embedding_recall_is_planned():
    for n in (10, 10**5, 10**9):
        bits, tables = embeddings.hash_plan(n, 0.9, 0.95, 1024)
        assert 1 - (1 - (1 - np.arccos(0.9) / np.pi) ** bits) ** tables >= 0.95 and n / 2**bits <= 1024


def without_earlier(rows, length=50):
    first = {}
    for i, t in rows:
        for k in range(len(t) - length + 1):
            first[t[k : k + length]] = min(i, first.get(t[k : k + length], i))
    for i, t in rows:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            if first[t[k : k + length]] < i:
                gone[k : k + length] = True
        runs = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
        yield i, (bytes(np.frombuffer(t, np.uint8)[~gone]), int(gone.sum()), runs)


@pytest.mark.parametrize("hot", [False, True])
def test_repeated_passages_match_brute_force(docs, rows, hot, monkeypatch):
    if hot:  # every frequent string is passed on and compared by its own hash
        run = passages.sorted_buckets

        def small(batches, length):
            passages.HOT_BYTES = 2000
            return run(batches, length)

        monkeypatch.setattr(passages, "sorted_buckets", small)
    left = passages.without_repeats(docs, "doc_id", "text", 50)
    assert left.columns == [*docs.columns, "kept", "n_removed", "n_spans"]
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in left.collect()}
    assert got == dict(without_earlier([(r[0], (r[1] or "").encode()) for r in rows])) and sum(x[1] for x in got.values()) > 5000


def test_tokens_match_the_library_and_decode(spark, docs, rows):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = bpe.read_ranks(bpe.default_ranks())
    split = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=split, mergeable_ranks=ranks, special_tokens={})
    got = bpe.decoded(bpe.encoded(docs, "doc_id", "text", ranks), ranks).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    assert {r.id: (list(r.ids), bytes(r.bytes).decode()) for r in got} == {i: (library.encode_ordinary(t), t) for i, t in texts.items()}
    r = random.Random(4)
    parts = ["'", "s", "t", "re", "ve", "ll", "d", "m", " ", "  ", "\n", "\t", " ", "é", "1", "²", "!", "..", "a", "漢字", "　", "\0", "😀", "'S"]
    odd = ["".join(r.choice(parts) for _ in range(r.randint(0, 30))) for _ in range(4000)] + ["x" * 3000, "ab" * 900]
    ids, at = bpe.Encoder(ranks).encode(odd)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [library.encode_ordinary(t) for t in odd]


def test_shards_are_exact_and_uniform(spark, docs, rows):
    got = sharding.shuffled_into_shards(docs, 7, lane_rows=5).collect()
    assert got[0].__fields__ == [c for c in docs.columns if c != "shard"] + ["shard", "slot"]
    assert sorted((r.doc_id, r.text or "") for r in got) == sorted((r[0], r[1] or "") for r in rows)
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert len(shards) == 7 and {len(s) for s in shards.values()} <= {len(rows) // 7, len(rows) // 7 + 1}
    assert not sharding.shuffled_into_shards(docs.limit(0), 7).count()
    counts, room = np.array([5, 0, 9, 6]), np.array([7, 7, 6])
    drawn = np.array([[sharding.matrix_row(counts, room, p, s) for p in range(4)] for s in range(3000)])
    assert (drawn.sum(1) == room).all() and (drawn.sum(2) == counts).all()
    assert np.allclose(drawn.mean(0), np.outer(counts, room) / 20, atol=0.1)
    assert abs(drawn[:, 2, 0].var() - 9 * 0.35 * 0.65 * 11 / 19) < 0.12


def test_url_rules(spark):
    urls = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "https://M.Example.NET/en/1?q=/de/": ("m.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.com/de/#/x": ("example.com", "/de/", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://b.org/fr/é": ("b.org", "/fr/é", "org/fr/", "allow"),
        "http://b.org/fr?x=://a.net/": ("b.org", "/fr", None, "allow"),
        "http://" + "a." * 60_000 + "net/x": ("a." * 60_000 + "net", "/x", "net/", "block"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate([*urls, *urls])], "page_id long, url string, host string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    got = {r.id: tuple(r)[1:] for r in url_rules.judged(pages, "page_id", "url", rules).collect()}
    assert got == dict(enumerate([*urls.values(), *urls.values()]))


def test_quality_model_learns_an_interaction_and_scores_held_out_rows(spark, docs):
    rng = np.random.default_rng(5)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.4)).astype(float)
    model = quality.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95 and (0, 1) in model.pairs
    r = random.Random(6)
    made = [(i, " ".join(r.choice(WORDS) + "#" * (i % 2) for _ in range(r.randint(3, 60)))) for i in range(600)]
    table = spark.createDataFrame(made, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i, _ in made] + [(None, 1, 0), (1, None, 0)], "doc_id long, quality int, id int")
    model = quality.trained(table, labels, "doc_id", "text", "quality")
    got = quality.scored_rows(table, model, "text").collect()
    held = [g for g in got if zlib.crc32(str(g.doc_id).encode()) % 5 == 0]
    assert len(got) == 600 and np.mean([(g.score >= 0.5) == (g.doc_id % 2 == 0) for g in held]) > 0.95
    scores = quality.scored_rows(docs, model, "text")
    assert scores.columns == docs.columns and scores.where("score between 0 and 1").count() == docs.count()
    assert quality.scored_rows(docs, quality.trained(table, labels.limit(0), "doc_id", "text", "quality"), "text").count() == docs.count()


def test_contained_items_match_brute_force(spark, docs, rows, monkeypatch):
    r = random.Random(8)
    long_texts = [t for _, t, *_ in rows if t and len(t.split()) > 20]
    items = [(i, " ".join(t.split()[k : k + n]), "v") for i, (t, k, n) in enumerate((r.choice(long_texts), r.randint(0, 9), r.choice([2, 5, 9, 30])) for _ in range(60))]
    items += [(100, None, ""), (101, "", ""), (102, "unheard of", ""), (103, items[0][1].upper(), "")]
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1500)
    table = spark.createDataFrame(items, "item_id long, text string, id string")
    got = {(x.id, x.item): (x.shingles, x.shared) for x in decontamination.contained_items(docs, "doc_id", "text", table, "item_id", "text").collect()}
    expected = {}
    cut = lambda words, w: {tuple(words[i : i + w]) for i in range(len(words) - w + 1)}
    for item, text, _ in items:
        words = decontamination.words_of(text)
        if words:
            wanted = cut(words, min(5, len(words)))
            for doc, t, *_ in rows:
                both = len(wanted & cut(decontamination.words_of(t), min(5, len(words))))
                if both >= 0.8 * len(wanted):
                    expected[doc, item] = (len(wanted), both)
    assert got == expected and len(got) > 60


def test_training_order_is_a_permutation_and_files_hold_every_sequence(spark, docs, rows, tmp_path):
    for n in (1, 2, 5, 64, 1000, 4097):
        slots = training_order.permuted(np.arange(n), n, 3)
        assert sorted(slots) == list(range(n)) and (n < 60 or np.abs(np.corrcoef(slots, np.arange(n))[0, 1]) < 0.3)
    ranks = bpe.read_ranks(bpe.default_ranks())
    texts = {r[0]: r[1] or "" for r in rows}
    got = training_order.written_in_training_order(docs, "doc_id", "text", ranks, str(tmp_path), stride=64, shard_bytes=9000).collect()
    assert sorted(r.slot for r in got) == list(range(len(rows))) and len({r.shard for r in got}) > 3
    encoder, end = bpe.Encoder(ranks), max(ranks.values()) + 1
    for r in got:
        first, last = r.first_token // 64, (r.first_token + r.n_tokens) // 64
        tokens = training_order.read_rows(str(tmp_path), r.shard, first, last - first + 1, 64).ravel()[r.first_token % 64 :]
        assert tokens[: r.n_tokens].tolist() == encoder.encode([texts[r.id]])[0].tolist() and tokens[r.n_tokens] == end
    assert not [f for f in os.listdir(tmp_path) if f.endswith(".part")]


def test_empty_tables(spark, docs):
    none, ranks = docs.limit(0), bpe.read_ranks(bpe.default_ranks())
    assert not simhash.near_duplicates(none, "doc_id", "text").count()
    assert not passages.without_repeats(none, "doc_id", "text").count()
    assert not bpe.decoded(bpe.encoded(none, "doc_id", "text", ranks), ranks).count()
    assert not decontamination.contained_items(docs, "doc_id", "text", none, "doc_id", "text").count()
    assert not embeddings.cosine_links(spark.createDataFrame([], "vec_id long, embedding array<float>"), "vec_id", "embedding").count()


def test_rows_without_an_id_or_with_equal_ids_keep_their_own_texts(spark, tmp_path):
    texts = [" ".join(random.Random(k).choices(WORDS, k=60)) for k in range(7)]
    ids = [None, None, None, 4, 4, 9, None]
    rows = [*zip(ids, texts), (None, texts[0]), (4, texts[3]), (2, texts[5]), (None, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    expected = [*zip(ids[:5], texts), (2, texts[5]), (None, texts[6])]
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert Counter(tuple(r) for r in kept.collect()) == Counter(expected)
    spark.createDataFrame([(1, texts[1][:200]), (2, texts[4][:200])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, kept, str(tmp_path))
    assert Counter(tuple(r) for r in clean.collect()) == Counter(r for r in expected if r[1] not in (texts[1], texts[4]))
