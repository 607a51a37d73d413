import random
from collections import Counter
from itertools import combinations

from activity_lake.llm.spelling_variants import near_words, pivots, spelling_variants, word_counts
from llm.odd_documents import frame, rows


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def made_up(n):
    """Words over few letters, so that many are near each other and grams repeat within a word."""
    random.seed(8)
    words = {"".join(random.choice("abé") for _ in range(random.randint(5, 8))) for _ in range(n)}
    return {w: random.choice([1, 2, 3, 3, 4, 6, 8, 9, 20, 60, 200]) for w in words} | {"aaaaa": 5, "aaaaaa": 9, "tiny": 50}


def test_near_words_equal_all_pairs(spark):
    words = [w for w in made_up(400) if len(w) >= 5]
    found = [tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if near(a, b)}


def test_forms_and_roots_by_hand(spark):
    counts = made_up(300)
    split = [(w, part) for w, n in counts.items() for part in ([n - 1, 1] if n > 1 else [n])]
    got = spelling_variants(spark.createDataFrame([*split, (None, 4), ("nocount", None)], "word string, n long"))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    form, around = {}, {}
    for w, n in words.items():
        around[w] = [o for o in words if near(w, o)]
        best = min(around[w], key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 2 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    expected = {w: (n, form[w], words.get(form[w]), root(w), len(around[w])) for w, n in words.items()}
    assert {r.word: (r.n, r.form, r.form_n, r.root, r.n_near) for r in got.collect()} == expected
    assert any(form[f] for f in form.values() if f)


def test_pivots_are_the_lightest_disjoint_pair():
    random.seed(2)
    for _ in range(200):
        grams = [(random.randrange(50), at) for at in random.sample(range(9), 3)]
        pairs = [(g[0] + h[0]) for g, h in combinations(grams, 2) if abs(g[1] - h[1]) >= 2]
        chosen = pivots(grams)
        assert sum(g[0] for g in grams if g[1] in chosen) == min(pairs) and abs(chosen[0] - chosen[1]) >= 2


def test_words_of_odd_documents(spark):
    import re
    data = [*rows(), (50, "Ärger ÄRGER naïve×x x÷y Straße Ábc-Ōsaka", 0, "", 0, "de", "s")]
    got = Counter()
    for r in word_counts(frame(spark, data)).collect():
        got[r.doc_id, r.word] += r.n
    expected = Counter((d, re.sub("[A-Z]", lambda m: m[0].lower(), w)) for d, t, *_ in data
                       for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert got == expected


def test_empty_table(spark):
    assert spelling_variants(word_counts(frame(spark, []))).collect() == []
