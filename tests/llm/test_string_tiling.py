"""Tiles and the documents found by them, against a brute-force tiling of short word lists."""

import random

import numpy as np
import pyarrow as pa

from carestrata.llm.string_tiling import _runs, find_passages, tiles
from carestrata.llm.word_arrays import find_words


def brute_force(item, text, size):
    """Word positions of the item that greedy tiling covers, one longest match at a time."""
    used_item, used_text, covered = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while (i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n]
                       and i + n not in used_item and j + n not in used_text):
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < size:
            return covered
        used_item |= set(range(i, i + n))
        used_text |= set(range(j, j + n))
        covered += n


def test_tiles_cover_what_brute_force_covers():
    rng = random.Random(3)
    for _ in range(150):
        words = [f"w{k}" for k in range(40)]
        item = [rng.choice(words) for _ in range(24)]
        a, b = sorted(rng.sample(range(25), 2))
        text = ["x"] * 3 + item[b:] + ["y"] + item[a:b] + ["z"] * 2 + item[:a]
        item_runs, text_runs = (_runs(find_words(pa.array([" ".join(x)])), 3)[0] for x in (item, text))
        found = tiles(item_runs, text_runs, 3)
        assert sum(n for _, _, n in found) == brute_force(item, text, 3)
        for i, j, n in found:
            assert item[i:i + n] == text[j:j + n]
    assert tiles(np.zeros(0, np.uint64), item_runs, 3) == []


def test_reordered_passages_and_odd_rows(spark):
    words = [f"word{k}" for k in range(20)]
    passage = " ".join(words)
    items = spark.createDataFrame([(1, passage), (2, None), (3, ""), (4, "too short"), (5, passage)], "item_id int, text string")
    docs = [(1, "before " + " ".join(words[10:]) + "\nbetween\t" + " ".join(words[:10]).upper(), 0),
            (2, " ".join(words[:12]) + " only a part", 0), (3, None, 0), (4, "", 0), (5, "clean", 0), (6, passage, 0), (6, passage, 0),
            (7, "filler " * 30000 + passage, 0)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    got = sorted((r.doc_id, r.item_id, r.covered, r.n_tiles) for r in find_passages(docs, items).collect())
    assert got == [(d, i, 1.0, n) for d, n in ((1, 2), (6, 1), (7, 1)) for i in (1, 5)]
    assert find_passages(docs, items.limit(0)).count() == 0
    assert find_passages(docs.limit(0), items).count() == 0
