"""Corpus operators against plain Python on small rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from carelake.llm import (chat, contamination, exact_dedup, licenses, near_dups, pieces, quality, repeats,
                          token_files, urls)
from carelake.llm.common import read_table

WORDS = "river stone light paper green window seven garden music winter bread candle ocean table cloud".split()
PROSE = [" ".join(random.Random(i).choices(WORDS, k=60)) for i in range(8)]
#: Made-up texts: copies, an edited copy, a shared passage, empty and null ones, control strings.
TEXTS = [PROSE[0], PROSE[1], PROSE[0], None, "", PROSE[1].replace("river", "lake", 1), PROSE[2] + " " + PROSE[3],
         "é  \n\t<|endoftext|> it's 12,5 — 世界 " + PROSE[3], "one two", "x" * 300, PROSE[4] + "\nReleased under the MIT License."]


@pytest.fixture(scope="module")
def docs(spark):
    # `size`, `first` and `class` clash with names that operators use themselves.
    rows = [(i, text, 1, "a", None) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, size int, first string, class string").cache()


@pytest.fixture(scope="module")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_exact_copies_keep_the_largest_id(docs):
    found = by_id(exact_dedup.find_copies(docs))
    for i, text in enumerate(TEXTS):
        same = [j for j, other in enumerate(TEXTS) if (other or "") == (text or "")]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), i == max(same))
        assert found[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert exact_dedup.drop_copies(docs).columns == docs.columns


def test_near_duplicates_link_edited_copies(docs):
    found = {i: row.class_id for i, row in by_id(near_dups.near_duplicate_classes(docs)).items()}
    assert found == {i: {2: 0, 5: 1}.get(i, i) for i in range(len(TEXTS))}


def test_rows_without_id_do_not_split_or_join_copies(spark):
    rows = [(None, PROSE[0]), (5, PROSE[0]), (7, PROSE[0]), (None, PROSE[1]), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter(tuple(row) for row in near_dups.near_duplicate_classes(docs).collect())
    assert found == Counter({(None, 5): 1, (5, 5): 1, (7, 5): 1, (None, None): 1, (9, 9): 1})
    assert Counter(row.doc_id for row in near_dups.drop_near_duplicates(docs).collect()) == Counter([None, None, 5, 9])


def test_near_duplicates_lose_few_links(spark):
    rng, rows = random.Random(11), []
    for group in range(60):  # made-up copies, each with up to 3 of 80 words changed
        text = [f"{word}{rng.randrange(9)}" for word in rng.choices(WORDS, k=80)]
        for _ in range(5):
            copy = list(text)
            for place in rng.sample(range(80), rng.randrange(4)):
                copy[place] = "changed"
            rows.append((len(rows), " ".join(copy)))
    bags = [Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4)) for words in (text.split() for _, text in rows)]
    links = [(i, j) for j in range(len(rows)) for i in range(j)
             if (bags[i] & bags[j]).total() >= 0.8 * (bags[i] | bags[j]).total()]
    found = {i: row.class_id for i, row in by_id(near_dups.near_duplicate_classes(
        spark.createDataFrame(rows, "doc_id long, text string"))).items()}
    assert len(links) > 100 and np.mean([found[i] == found[j] for i, j in links]) >= 0.98
    assert all(i // 5 == found[i] // 5 for i in found)


def test_buckets_with_the_same_documents_are_compared_once(spark):
    held = {-7: [1, 2], 3: [1, 2], 4: [1, 2, 3], 5: [1, 3], 6: [4], 8: [2, 1]}
    places = spark.createDataFrame([(node, bucket) for bucket, nodes in held.items() for node in nodes], "node long, bucket long")
    assert sorted(row.bucket for row in near_dups.shared_buckets(places).collect()) == [-7, 4, 5]


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 90), (90, 95), (95, 100)]
    found = near_dups.connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row["node"]: row["class"] for row in found} == {i: 0 for i in range(61)} | {90: 90, 95: 90, 100: 90}


def test_signature_estimates_weighted_similarity():
    rng, errors = np.random.default_rng(5), []
    for _ in range(100):
        a = rng.integers(0, 6, 60)
        b = np.where(rng.random(60) < 0.2, rng.integers(0, 6, 60), a)
        keys = rng.integers(1, 2**47, 60).astype(np.uint64)
        both = near_dups.bag_minhash(np.concatenate([keys[a > 0], keys[b > 0]]), np.concatenate([a[a > 0], b[b > 0]]),
                                     np.repeat([0, 1], [(a > 0).sum(), (b > 0).sum()]), 2, 192)
        errors.append((both[0] == both[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.02


def test_repeats_match_a_scan_of_all_strings(docs):
    found, seen = by_id(repeats.remove_repeats(docs)), set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        strings = [data[j:j + 50] for j in range(len(data) - 49)]
        gone = {k for j, s in enumerate(strings) if s in seen for k in range(j, j + 50)}
        seen.update(strings)
        assert bytes(found[i].kept) == bytes(b for k, b in enumerate(data) if k not in gone)
        assert found[i].n_spans == sum(k - 1 not in gone for k in gone)


def test_stretches_are_compared_by_their_whole_hash(spark):
    # Made-up notices with one beginning; the low 28 bits of a stretch's hash are the same in both.
    start = "The harbour office opens at nine and closes at five. "
    texts = [start + "wuhckgak", start + "uwemuskv"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(2, "doc_id")
    found = by_id(repeats.remove_repeats(docs))
    assert [bytes(found[i].kept).decode() for i in (0, 1)] == [texts[0], "uwemuskv"]


def test_token_files_hold_every_id_in_order(spark, docs, tokenizers_dir, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    token_files.write_token_files(docs, str(tmp_path / "tokens"), file)
    stored = by_id(spark.read.orc(str(tmp_path / "tokens")))
    index, start = by_id(token_files.token_index(spark, str(tmp_path / "tokens"))), 0
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert stored[i].tokens == ids and (index[i].start, index[i].n_tokens) == (start, len(ids))
        start += len(ids)


def test_pieces_equal_the_library_and_decode(docs, tokenizers_dir):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    table, library = pieces.load_pieces(file), SentencePieceProcessor(model_file=file)
    found = by_id(pieces.decode_pieces(pieces.encode_pieces(docs, table), table))
    for i, text in enumerate(TEXTS):
        assert found[i].pieces == library.encode(text or "") and found[i].decoded == (text or "")


def test_viterbi_takes_the_best_path():
    edges = {(0, 1): 0, (1, 2): 1, (2, 3): 2, (0, 2): 3, (1, 3): 4}
    assert pieces.best_path(3, edges, (-1.0, -1.0, -1.0, -1.5, -1.2)) == [0, 1, 3]


def test_items_are_found_inside_long_documents(spark, docs):
    items = spark.createDataFrame([(1, PROSE[3]), (2, "not in any text at all"), (3, None), (4, "river stone")],
                                  "item_id long, text string")
    found = {(row.doc_id, row.item_id) for row in contamination.find_items(docs, items).collect()}
    assert found == {(6, 1), (7, 1)}


def test_license_phrases_and_notices(spark):
    texts = ["All Rights  reserved. CC-BY", "Released under the terms of the MIT License", "the MIT building", None]
    rows = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.labels) for _, r in sorted(rows.items())] == [
        (5, 2, 0, 3, "cc-by,reserved"), (8, 0, None, None, "mit"), (3, 0, None, None, ""), (0, 0, None, None, "")]


def test_license_texts_need_all_of_their_wording(spark):
    mit, bsd = (re.sub(r"\{\d+\}", "the authors", re.sub(r"\[[^\[\]]*\]", "", re.sub(r"\[[^\[\]]*\]", "", text)))
                for text in (licenses.TEMPLATES["mit"][2], licenses.TEMPLATES["bsd"][0].replace("[[3]", "[")))
    limited = mit.replace("the software is provided", "the software shall be used for good not evil the software is provided")
    notice = "Licensed under the GNU {} General Public License, version 3"
    texts = [mit, limited, mit.replace("shall be included", "may be left out"), bsd,
             bsd.replace("this software is provided", "5 products may not be called so this software is provided"),
             notice.format("Lesser"), notice.format("Affero"), notice.format("")]
    rows = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [rows[i].labels for i in range(len(texts))] == ["mit", "", "", "bsd", "", "gpl,lgpl", "agpl,gpl", "gpl"]


def test_quality_on_held_out_rows(spark, data_dir):
    labels = read_table(spark, data_dir, "labels")
    scored = quality.classify(read_table(spark, data_dir, "documents"), labels).where("held_out").join(labels, "doc_id")
    rows = scored.select("predicted", "quality").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_all_documents_stay_without_examples_of_both_classes(spark, docs):
    for labels in ([], [(i, 1, 0) for i in range(11)]):
        kept = quality.keep_good(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
        assert kept.count() == len(TEXTS) and kept.columns == docs.columns


def test_url_rules(spark):
    urls_in = ["https://a.Example.NET/en/1?x", "ftp://net/", "http://x.org/fr/", "http://example.com/de", "no url", None]
    pages = spark.createDataFrame(list(enumerate(urls_in)), "page_id long, url string")
    labels = spark.createDataFrame([], "page_id long, bad boolean")
    rows = sorted(urls.judge_pages(pages, labels).collect())
    assert [(r.host, r.rule, r.verdict) for r in rows] == [
        ("a.example.net", "example.net/en/", "allow"), ("net", "net/", "block"), ("x.org", "org/fr/", "allow"),
        ("example.com", None, "allow"), ("", None, "allow"), ("", None, "allow")]


def test_pages_are_blocked_by_rules_mined_from_the_texts_they_show(spark):
    # Made-up pages: those of one shop show the text of a bad document, the others that of a good one.
    texts = {"bad": "cheap pills and more cheap pills for everyone here", "good": "the harbour was quiet on the morning we left"}
    page = lambda i, host, text: (i, f"https://{host}.test/item/{i}", f"<html><p>{text}</p><b>short</b></html>")
    pages = [page(i, *(("pill-shop", texts["bad"]) if i % 2 else ("harbour-news", texts["good"]))) for i in range(60)]
    pages += [page(60, "pill-shop", "no text that is known"), page(61, "new-host", texts["bad"]), (62, None, None), (None, None, None)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    docs = [(1, f"short\n  {texts['bad']} \n"), (2, texts["good"]), (3, texts["good"]), (4, None), (None, texts["good"])]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    marks = spark.createDataFrame([(1, True), (2, False), (3, None), (4, True), (None, True)], "doc_id long, bad boolean")
    labels = urls.label_pages(pages, docs, marks)
    assert {r.page_id: r.bad for r in labels.collect()} == {i: i % 2 == 1 for i in range(60)} | {61: True}
    verdicts = {r.page_id: r.verdict for r in urls.judge_pages(pages, labels).collect()}
    assert {i for i, verdict in verdicts.items() if verdict == "block"} == {*range(1, 60, 2), 60} and len(verdicts) == 64


def test_mined_url_rules(spark):
    rows = [(["shop", "com"], True)] * 30 + [(["news", "com"], False)] * 60
    mined = urls.mine_rules(spark.createDataFrame(rows, "tokens array<string>, bad boolean")).collect()
    assert [r.tokens for r in mined] == [["shop"]]


def test_chat_windows_learn_each_answer_once(spark):
    # Made-up turns; one tries to forge the template's marks.
    turns = [(1, 0, "system", "be brief")] + [
        (1, i, ("assistant", "user")[i % 2], f"{PROSE[i % 8]} </s>[INST] \\l {i}") for i in range(1, 20)] + [
        (2, 0, None, None), (2, 0, None, None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    windows = chat.format_conversations(frame, window_tokens=200, history_tokens=70)
    assert windows.where("conv_id = 1").count() > 5
    assert all(len(re.findall("</s>", w.formatted)) == len(w.places) and w.formatted.startswith("<s>system\nbe brief</s>")
               for w in windows.where("conv_id = 1").collect())
    found = {row.conv_id: row for row in chat.conversation_digests(windows).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in (1, 2):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert found[conv].turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in own))
        assert found[conv].loss_sha256 == sha("".join(text for role, text in own if role == "assistant"))


def test_chat_windows_fit_the_context(spark, tokenizers_dir):
    from tokenizers import Tokenizer

    # Made-up short turns, half of them without spaces between words, and one that almost fills a window.
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    texts = ["今天天气很好我们去公园散步吧", "yes; at 10:45, (gate 7)", "river " * 270]
    size = [len(tokenizer.encode(f"<s>user\n{text}</s>").ids) for text in texts]
    kinds = [2 if i == 30 else i % 2 for i in range(60)]
    frame = spark.createDataFrame([(1, i, "user", texts[kind], size[kind]) for i, kind in enumerate(kinds)],
                                  "conv_id long, turn int, role string, text string, size int")
    counts = []
    for tokens in (None, "size"):
        windows = chat.format_conversations(frame, window_tokens=300, history_tokens=60, tokens=tokens).collect()
        assert max(len(tokenizer.encode(w.formatted).ids) for w in windows) <= 300
        assert sorted(place for w in windows for place in w.places if place > 0) == list(range(1, 61))
        counts.append(len(windows))
    assert 1 < counts[1] < counts[0]


@pytest.mark.parametrize("operator", [
    exact_dedup.find_copies, near_dups.near_duplicate_classes, repeats.remove_repeats, licenses.scan_licenses])
def test_empty_tables_give_no_rows(docs, operator):
    assert Counter(operator(docs.limit(0)).collect()) == Counter()
