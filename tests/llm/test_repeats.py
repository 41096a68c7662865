import random

from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import repeats


def plain_runs(words, least, times):
    """Every maximal repetition, by trying all periods at all places."""
    found = []
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if length >= max(least, times * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def runs_of(texts, least, times):
    codes = repeats.word_codes([[w.encode() for w in words] for words in texts])
    return [tuple(map(int, r)) for r in repeats.find_runs(codes, least, times)]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(3, 5), st.integers(1, 12))
def test_runs_equal_those_of_trying_all_periods(words, times, least):
    assert runs_of([words], least, times) == plain_runs(words, least, times)


def test_runs_of_longer_periods_and_of_texts_side_by_side():
    rng = random.Random(1)
    for _ in range(60):
        passage = [rng.choice("abcdefgh") for _ in range(rng.randint(1, 40))]
        noise = [rng.choice("abcdefgh") for _ in range(rng.randint(0, 30))]
        text = noise + (passage * 7)[:rng.randint(1, 7 * len(passage))] + noise
        want = plain_runs(text, 6, 3)
        assert runs_of([text], 6, 3) == want
        shifted = [(s + len(text), n, p) for s, n, p in want]
        assert runs_of([text, text], 6, 3) == want + shifted


def test_collapsed_texts(spark):
    # Made-up texts: none, empty, a run inside, two runs that overlap, a copy of a row, other white space.
    chorus = "la " * 30
    rows = [(1, None), (2, ""), (3, f"so it goes {chorus}and ends"), (3, f"so it goes {chorus}and ends"),
            (None, "a b c\td\n" * 9), (5, "one two three " * 5), (6, "x " * 40 + "y x " * 20)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "1 as runs", "2 as collapsed", "3 as start")
    got = repeats.collapse_runs(docs).withColumn("best", repeats.strongest()).collect()
    assert [(r.doc_id, r.collapsed) for r in got] == [
        (1, ""), (2, ""), (3, "so it goes la and ends"), (3, "so it goes la and ends"),
        (None, "a b c d"), (5, " ".join(["one two three"] * 5)), (6, "x y")]
    assert got[2].best == (3, 30, 1) and got[0].best is None
    assert [tuple(r) for r in got[6].runs] == [(0, 40, 1), (39, 41, 2)]
    assert repeats.collapse_runs(docs.limit(0)).count() == 0


def test_blocks_do_not_change_the_result(spark, documents, monkeypatch):
    whole = sorted(repeats.collapse_runs(documents).collect(), key=repr)
    texts = [r.text for r in documents.collect()]
    monkeypatch.setattr(repeats, "BLOCK_WORDS", 50)
    counts, _, kept = repeats._search(texts, 24, 3)
    assert sorted(kept) == sorted(r.collapsed for r in whole) and counts.sum() == sum(len(r.runs) for r in whole)
