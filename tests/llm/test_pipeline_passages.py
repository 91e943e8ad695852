"""Cutting repeated passages from made-up documents: rows with equal or null ids, and texts of wide characters."""

import random
from collections import Counter

import corpus_pipeline
from compoundry.llm.passages import joined_spans, whole_characters

LETTERS = "абвгдежзиклмнопрстуфхцчшэюя"


def sentence(seed: int, words: int = 40) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(LETTERS, k=6)) for _ in range(words))


def test_rows_keep_their_own_cuts(spark):
    shared = sentence(1)
    made = [(1, f"{shared} {sentence(2)}"), (2, f"{sentence(3)} {shared}"), (2, sentence(4)), (None, sentence(5)), (None, f"{sentence(6)} {shared}")]
    docs = spark.createDataFrame([(i, t, "ru", len(t)) for i, t in made], "doc_id long, text string, Kept string, n_chars long")
    got = corpus_pipeline.cut_repeated_passages(spark, docs.coalesce(1), "").collect()
    texts = Counter(r.text for r in got)
    assert len(got) == 5 and texts[sentence(4)] == texts[sentence(5)] == 1
    assert sum(shared in t for t in texts) == 1 and all(r.n_chars == len(r.text) for r in got)


def test_cuts_leave_whole_characters(spark):
    shared = sentence(7)
    # The character before the passage shares its last byte, so a cut by bytes would split it.
    made = [(k, f"{sentence(10 + k)}{c}{shared}{d}{sentence(40 + k)}") for k, (c, d) in enumerate(zip("аса漢с语", "рѐрррѐ"))]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got[0] == made[0][1]
    for k, text in made[1:]:
        assert "�" not in got[k] and shared not in got[k]
        assert got[k].startswith(sentence(10 + k)) and got[k].endswith(sentence(40 + k))


def test_spans_are_joined_and_narrowed():
    assert joined_spans([(0, 5), (3, 4), (5, 7), (9, 12)]) == [(0, 7), (9, 12)]
    text = "aéб漢".encode()
    assert whole_characters(text, [(0, 2), (4, 7)]) == [(0, 1)] and whole_characters(text, [(2, 8)]) == [(3, 8)]
