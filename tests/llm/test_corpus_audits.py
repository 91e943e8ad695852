"""Token alignment, source audit and host rules against brute force, on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from compoundry.llm import host_rules, source_audit, token_alignment

WORDS = [a + b for a in "ka Lo mi ru te sha no vé 漢 don't".split() for b in "n s ra li to! 7 ## mu".split()]
DOCS = "doc_id long, text string, lang string, source string, Text_ string, n_words int, term string, batch int"


def made_up_texts(seed: int, n: int = 260) -> list[tuple]:
    """Invented texts in three languages and a few sources, one of them holding a third; nulls, repeats, odd and long ones."""
    r = random.Random(seed)
    odd = [None, "", " \n\t", "a", "=" * 300, "x\n\nx\nx \n", "▁ mark", "<|endoftext|> <s>", "a\0b", "\x85 　é\x0b", "z" * 5000, "no end " * 900, " " * 30_000 + "b"]
    texts = odd + [" ".join(r.choice(WORDS[:r.choice([3, 20, 80])]) + r.choice(["", "", "\n", " "]) for _ in range(r.choice([1, 4, 60, 300]))) for _ in range(n)]
    texts += r.choices(texts, k=40)
    return [(i, t, r.choice(["en", "en", "de", None]), r.choice(["s0", "s0", "s1", "s2", "é", "", None]), "x", 1, "y", 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts(5)


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


def simple_alignment(text, a, b, bytes_a, bytes_b):
    """Groups of (ids of a, ids of b), cut at every byte where tokens of both end."""
    if not text:
        return []
    ids, sides = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)), []
    for own, table in zip(ids, (bytes_a, bytes_b)):
        if b"".join(table[i] for i in own) != (" " + text).encode():
            return []
        end, ends = 0, []
        for i in own:
            end += len(table[i])
            ends.append(end)
        sides.append(ends)
    groups, i, j = [], 0, 0
    for end in sorted(set(sides[0]) & set(sides[1])):
        k, m = sides[0].index(end, i) + 1, sides[1].index(end, j) + 1
        groups.append((ids[0][i:k], ids[1][j:m]))
        i, j = k, m
    return groups


@pytest.mark.parametrize("batch_bytes, part_chars, known", [(16 << 20, 1 << 20, 300_000), (20_000, 500, 50)])
def test_alignment_matches_brute_force(docs, rows, monkeypatch, batch_bytes, part_chars, known):
    tokenizers = pytest.importorskip("tokenizers")
    import sentencepiece

    folder = os.environ["TOKENIZER_DIR"]
    vocabulary, pieces = (open(os.path.join(folder, f), "rb").read() for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    if part_chars < 1000:  # long texts in many parts, many batches, a full store of windows
        run = token_alignment._aligner

        def small(shared):
            token_alignment.PART_CHARS, token_alignment.BATCH_BYTES, token_alignment.KNOWN_WINDOWS = part_chars, batch_bytes, known
            return run(shared)

        monkeypatch.setattr(token_alignment, "_aligner", small)
    found = token_alignment.token_alignment(docs, "doc_id", "text", vocabulary, pieces)
    a, b = tokenizers.Tokenizer.from_str(vocabulary.decode()), sentencepiece.SentencePieceProcessor(model_proto=pieces)
    a.encode_special_tokens = True
    bytes_a = {i: t for t, i in token_alignment.byte_level_ranks(vocabulary).items()}
    bytes_b = {i: bytes([i - 3]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in range(b.vocab_size())}
    groups = {i: simple_alignment(t, a, b, bytes_a, bytes_b) for i, t, *_ in rows}
    links = {i: Counter((x, y) for own, other in g for x in own for y in other) for i, g in groups.items()}
    docs_of = Counter(p for own in links.values() for p in own)
    most = defaultdict(int)
    for (x, _), n in docs_of.items():
        most[x] = max(most[x], n)
    expected = {}
    for i, g in groups.items():
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g)
        sums = sum(n for p, n in links[i].items() if docs_of[p] == most[p[0]]), sum(n * docs_of[p] for p, n in links[i].items())
        expected[i] = (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(links[i].values()), text, *sums)
    got = {r.id: tuple(r)[1:] for r in found.documents.collect()}
    assert got == expected and sum(not g for g in groups.values()) >= 3
    assert {(r.a, r.b): (r.n_docs, r.best) for r in found.pairs.collect()} == {p: (n, n == most[p[0]]) for p, n in docs_of.items()}
    digests = token_alignment.token_alignment(docs, "doc_id", "text", vocabulary, pieces, digest=True).documents
    assert {r.id: r.groups for r in digests.collect()} == {i: e[4] and hashlib.sha256(e[4].encode()).hexdigest() for i, e in expected.items()}


def simple_divergence(rows, min_docs, top):
    docs, counts, out = defaultdict(Counter), defaultdict(Counter), []
    for _, *fields in rows:
        text, lang, source = (x or "" for x in fields[:3])
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        docs[lang].update(set(words))
        counts[lang, source].update(words)
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in {k for k, _ in counts}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        shares = lambda c: [1 + 10**9 * (c[t] + 2) // (sum(c[t] for t in kept) + 2 * len(kept)) for t in kept]
        own = {s: c for (k, s), c in counts.items() if k == lang}
        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = sorted((-sum(map(apart, p[s], p[o])), o.encode(), o) for o in own if o != s)
            terms = sorted((-apart(x, y), t.encode(), t) for t, x, y in zip(kept, p[s], q) if own[s][t] and x > y)[:top]
            out += [(lang, s, part, item, -v, i + 1) for part, found in (("pair", pairs), ("term", terms)) for i, (v, _, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("min_docs, top, cells", [(10, 10, 2 << 20), (2, 3, 40), (1000, 10, 2 << 20)])
def test_divergence_matches_brute_force(docs, rows, monkeypatch, min_docs, top, cells):
    monkeypatch.setattr(source_audit, "MATRIX_CELLS", cells)
    got = source_audit.divergence(docs, "text", "lang", "source", min_docs, top)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == simple_divergence(rows, min_docs, top)


def test_long_texts_are_counted_in_blocks(monkeypatch):
    monkeypatch.setattr(source_audit, "BLOCK_BYTES", 7)
    text = "One two-three é FOUR" * 9 + "x" * 40
    assert [w for part in source_audit.terms_of(text) for w in part] == re.findall(rb"[a-z\x80-\xff]+", text.encode().lower())


def test_shares_are_exact_for_large_counts():
    import numpy as np

    counts = [0, 1, 7, 10**13, 99_999_999_999_999]
    got = source_audit._shares(np.array(counts), np.full(5, 2 * 10**14 + 7))
    assert got.tolist() == [1 + 10**9 * (c + 2) // (2 * 10**14 + 7) for c in counts]


def simple_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    n = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_measures_match_brute_force(docs, rows):
    got = {r.id: r for r in host_rules.judged(docs, "doc_id", "text", "source").collect()}
    for i, text, *_ in rows:
        own = simple_measures(text)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == own, ascii(text)[:80]
        assert r.base_failed == (own[0] < 50 or 100 * own[4] > 50 * own[0]) and not (r.kept and r.base_failed)
    assert len(got) == len(rows)


def test_documents_of_bad_hosts_go_and_small_hosts_get_the_benefit(spark):
    r = random.Random(9)
    good = lambda: " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(80))
    hosts = {"fine": (400, 0.05), "bad": (300, 0.9), "new": (1, 1.0), None: (20, 0.9), **{f"h{k}": (60, 0.1) for k in range(30)}}
    made = [(h, "short" if k < n * share else good()) for h, (n, share) in hosts.items() for k in range(n)] + [("new", good())]
    rows = spark.createDataFrame([(None if i % 7 == 0 else i, t, h) for i, (h, t) in enumerate(made)], "id long, text string, host string")
    got = host_rules.judged(rows, "id", "text", "host")
    assert {x.host for x in got.where("host_failed").collect()} == {"bad"} and got.count() == len(made)
    assert got.where("kept").count() == sum(t != "short" and h != "bad" for h, t in made)


def test_audits_of_empty_tables(docs):
    none = docs.limit(0)
    assert not source_audit.divergence(none, "text", "lang", "source").count()
    assert not host_rules.judged(none, "doc_id", "text", "source").count()
    folder = os.environ["TOKENIZER_DIR"]
    files = [open(os.path.join(folder, f), "rb").read() for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = token_alignment.token_alignment(none, "doc_id", "text", *files)
    assert not found.documents.count() and not found.pairs.count()
