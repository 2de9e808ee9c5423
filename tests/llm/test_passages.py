"""Removal of repeated word passages against a scan of all windows."""

import random
import re
from collections import Counter, defaultdict

from carelake.llm import passages

RANDOM = random.Random(3)
WORDS = [f"w{i}" for i in range(40)] + ["été", "a\x00b", "\x1f", "A", "a"]


def made_up(n):
    return RANDOM.choices(WORDS, k=n)


def made_up_rows():
    """Documents from shared passages, some with an edit, and odd rows."""
    pool = [made_up(n) for n in (50, 51, 80, 130, 400)]
    rows = []
    for i in range(120):
        words = []
        for passage in RANDOM.sample(pool, 2):
            passage = list(passage)
            if RANDOM.random() < 0.5:
                passage[RANDOM.randrange(len(passage))] = "edited"
            words += made_up(RANDOM.randrange(30)) + passage
        rows.append((RANDOM.randrange(1000), RANDOM.choice([" ", "  ", "\t\n"]).join(words)))
    header = " ".join(pool[1])
    rows += [(2000 + i, f"{header} {' '.join(made_up(60))}") for i in range(40)]  # one beginning, many endings
    rows += [(3000, "again " * 300), (3001, " again" * 120), (3002, None), (3003, ""), (3004, " \n "), rows[0], rows[5]]
    rows += [(4000, " ".join(pool[4] * 300)), (-7, " ".join(pool[4]))]  # a very long text
    return rows


def scanned(rows):
    """What is kept of each text if every window is looked up in all documents."""
    first, texts = {}, defaultdict(list)
    for i, text in rows:
        texts[i].append(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    windows = lambda words: [tuple(words[j:j + 50]) for j in range(len(words) - 49)]
    for i in sorted(texts):
        for words in texts[i]:
            for window in windows(words):
                first.setdefault(window, i)
    kept = Counter()
    for i, copies in texts.items():
        for words in copies:
            gone = {k for j, window in enumerate(windows(words)) if first[window] < i for k in range(j, j + 50)}
            kept[i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    return kept


def test_passages_match_a_scan_of_all_windows(spark):
    rows = made_up_rows()
    # `seed`, `first` and `places` clash with names that the operator uses itself.
    docs = spark.createDataFrame([(*row, 1, 2, 3) for row in rows], "doc_id long, text string, seed int, first int, places int")
    found = Counter(tuple(row) for row in passages.remove_passages(docs.repartition(5)).collect())
    assert found == scanned(rows)


def test_rows_without_id_stay_whole(spark):
    text = " ".join(made_up(70))
    docs = spark.createDataFrame([(None, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    found = sorted((row.doc_id or 0, row.n_removed) for row in passages.remove_passages(docs).collect())
    assert found == [(0, 0), (0, 0), (1, 0), (2, 70)]
    assert passages.remove_passages(docs.limit(0)).count() == 0
