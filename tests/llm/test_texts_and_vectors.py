"""Token alignment, hard negatives and quality rules against plain versions of themselves.

All texts and vectors are invented for the tests.
"""

import math
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from rulecast.llm import alignment
from rulecast.llm.negatives import hard_negatives
from rulecast.llm.rules import COUNTS, FEATURES, apply_rules, boosted_trees, fit_rules

TEXTS = [
    None, "", " ", "plain words here", "plain words here", "  two  blanks \n\n and\ttabs", "é中文 \U0001f600 ﬁ x y", "<|endoftext|> <s> [INST]",
    "x" * 3000, "no. 12,345.67 isn't it's", "\n\n\n", "▁under▁lined", "a b c d e f g " * 400, "nul \x00 and \x7f",
]
FILES = Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], None, None), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, groups string, n_words int")


@pytest.fixture(scope="module")
def files():
    return (FILES / "byte_bpe_50k.json").read_text(encoding="utf-8"), (FILES / "piece_bpe_32k.model").read_bytes()


def test_alignment_equals_a_walk_over_both_token_lists(docs, files):
    from tokenizers import Tokenizer

    slow = Tokenizer.from_str(files[0])
    slow.encode_special_tokens = True
    first, second = alignment.tokenizers(*files)
    links = alignment.aligned_tokens(docs, *files).cache()
    got = {r.doc_id: r for r in alignment.with_strengths(links, alignment.link_strengths(links)).collect()}
    assert links.count() == len(TEXTS) + 2
    pairs, groups = {}, {}
    for i, text in [*enumerate(TEXTS), (None, "no id")]:
        pairs[i], groups[i] = [], []
        if not text:
            continue
        tokens = slow.encode(" " + text, add_special_tokens=False).ids, second.encode([text])[0]
        parts = [[(k, tokenizer.bytes[k]) for k in ids] for tokenizer, ids in zip((first, second), tokens)]
        if any(b"".join(b for _, b in part) != (" " + text).encode() for part in parts):
            continue
        ends = [{e: n for n, e in enumerate(np.cumsum([len(b) for _, b in part]).tolist())} for part in parts]
        begin = (0, 0)
        for cut in sorted(ends[0].keys() & ends[1].keys()):
            last = ends[0][cut], ends[1][cut]
            groups[i].append("|".join(",".join(str(k) for k, _ in part[b : e + 1]) for part, b, e in zip(parts, begin, last)))
            pairs[i].append(tuple(part[e][0] for part, e in zip(parts, last)))
            begin = last[0] + 1, last[1] + 1
    counts = Counter(p for i, own in pairs.items() for p in own * (2 if i == 3 else 1))
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    assert sum(map(bool, groups.values())) > 9
    for i, own in pairs.items():
        r = got[i]
        assert r.groups == ";".join(groups[i]), TEXTS[i]
        assert (r.n_groups, r.n_links) == (len(own), len(own))
        assert (r.n_best, r.count_sum) == (sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own))


def test_products_link_tokens_that_overlap_or_share_a_group():
    found = alignment.align(np.array([2, 3, 1]), np.array([1, 1, 4]))
    a, b = found.overlaps.pairs()
    assert list(zip(a.tolist(), b.tolist(), found.overlaps.values.tolist())) == [(0, 0, 1), (0, 1, 1), (1, 2, 3), (2, 2, 1)]
    assert [x.tolist() for x in found.ending] == [[0, 2], [1, 2]]
    assert [x.tolist() for x in found.shared_groups().pairs()] == [[0, 0, 1, 2], [0, 1, 2, 2]]


def test_alignment_of_no_rows(docs, files):
    links = alignment.aligned_tokens(docs.where("false"), *files)
    assert alignment.with_strengths(links, alignment.link_strengths(links)).collect() == []


def test_hard_negatives_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(700, 11)).round(1)  # rounded, so that scores tie
    rows = [(i, v.tolist(), int(draw.integers(3)), "x") for i, v in enumerate(vectors)]
    odd = [(700, None, 1, "x"), (701, vectors[0].tolist(), None, "x"), (702, [None] * 11, 1, "x"), (703, [math.nan] * 11, 1, "x"), (704, [0.0] * 11, 1, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, score string").repartition(5)
    got = hard_negatives(table, lambda i: i % 50 == 0, positives=4, negatives=3, low=50, high=90, scale=16, block=6)
    used = [*rows, odd[-1]]
    numbers = np.array([np.floor(16 * np.array(v)) for _, v, *_ in used]).astype(int)
    want = []
    for a in range(0, 700, 50):
        scores = numbers @ numbers[a]
        order = sorted(range(len(used)), key=lambda i: (-scores[i], used[i][0]))
        for p in [i for i in order if used[i][2] == used[a][2] and i != a][:4]:
            near = [i for i in order if used[i][2] != used[a][2] and 50 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:3]
            want += [(a, used[p][0], n + 1, used[i][0], scores[p], scores[i]) for n, i in enumerate(near)]
    assert sorted(map(tuple, got.collect())) == sorted(want) and want
    assert hard_negatives(table.where("false"), lambda i: i % 50 == 0).count() == 0
    assert hard_negatives(table.where("vec_id = 50"), lambda i: i % 50 == 0).count() == 0


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    again = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_rules_count_as_the_plain_version_and_learn_junk(spark, docs):
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdefgh", k=draw.randint(2, 8)))
    good = [" ".join(word() for _ in range(draw.randint(20, 90))) + "." for _ in range(150)]
    junk = [" ".join(word() + draw.choice(["###", "$$", "!!", ""]) for _ in range(draw.randint(20, 90))).upper() for _ in range(150)]
    made = spark.createDataFrame([(i, t) for i, t in enumerate(good + junk)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)], "doc_id long, quality int")
    model = fit_rules(made, labels.where("doc_id % 3 != 0"))
    held_out = {r.doc_id: r.kept for r in apply_rules(made, model).where("doc_id % 3 = 0").collect()}
    assert sum(kept == (i < 150) for i, kept in held_out.items()) >= 0.97 * len(held_out)

    got = apply_rules(docs, model).collect()
    texts = dict(enumerate(TEXTS)) | {None: "no id"}
    assert len(got) == len(TEXTS) + 2
    for r in got:
        counts = plain_counts(texts[r.doc_id])
        assert tuple(r[c] for c in COUNTS) == counts
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0]) and not (r.base_failed and r.kept)
    assert apply_rules(docs.where("false"), model).count() == 0
    untaught = fit_rules(made, labels.where("false"))
    assert {r.score for r in apply_rules(made, untaught).collect()} == {0.5}


def test_trees_keep_to_directions():
    """The label rises with one statistic and falls with another in parts only; the score never turns."""
    draw = np.random.default_rng(5)
    x = draw.random((2000, 3))
    labels = (np.sin(7 * x[:, 0]) - np.sin(7 * x[:, 1]) + draw.normal(size=2000) / 5 > 0).astype(float)
    trees = boosted_trees(x, labels, [1, -1, 0])
    line = np.linspace(0, 1, 200)
    for other in draw.random((30, 3)):
        for feature, direction in ((0, 1), (1, -1)):
            rows = np.tile(other, (200, 1))
            rows[:, feature] = line
            assert (direction * np.diff(trees.score(rows)) >= -1e-12).all()
    assert len(np.unique(trees.score(x))) > 50 and len(FEATURES) == 11
