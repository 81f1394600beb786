import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from cartograph.llm import embedding_links, line_chunks, near_duplicates, repeated_spans
from tests.llm.rows import ODD, documents, sentence


def _union(n, links):
    group = list(range(n))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return [min(i for i in range(n) if group[i] == g) for g in group]


def test_repeated_spans_match_a_count_of_every_string(spark):
    shared = sentence(5, 90)
    texts = [*ODD, sentence(6, 50) + shared + sentence(7, 20), sentence(8, 30) + shared + "é" * 300,
             sentence(9, 10) + shared[:399] + "!", shared[100:] + sentence(10, 60)]
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    found = {r.doc_id: r for r in repeated_spans.remove_repeats(documents(spark, texts)).collect()}
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 1, dtype=bool)
        for at in range(len(d) - 399):
            if count[d[at:at + 400]] > 1:
                gone[at:at + 400] = True
        gone = gone[:-1]
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        spans = len(re.findall(b"\x01+", gone.tobytes()))
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, found[i].kept_sha256) == (
            len(d), gone.sum(), spans, hashlib.sha256(kept).hexdigest())


def _shingles(text):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicate_groups_match_all_pairs(spark):
    base = sentence(20, 60).split()
    copies = [" ".join(w if i % 60 != k else "new" + str(k) for i, w in enumerate(base[:60 - k % 7])) for k in range(25)]
    texts = [*ODD, *copies, "A B", "a b", sentence(1, 3000).upper()]
    sets = [_shingles(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and
             100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    expected = _union(len(texts), links)
    found = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), g) for i, (s, g) in enumerate(zip(sets, expected, strict=True))}


def test_one_document_of_each_group_stays_with_its_columns(spark):
    docs = documents(spark, ["a b c d e f", "A b c d e f", None, None, "z"], ids=[3, 1, 5, 5, None])
    kept = near_duplicates.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "z"), (1, "A b c d e f"), (5, "")]


def test_embedding_links_match_all_pairs(spark):
    random = np.random.default_rng(3)
    base = random.standard_normal((40, 24))
    near = base[:1] + random.standard_normal((30, 24)) * 0.22
    vectors = [*np.concatenate([base, near, base[:2] * 7]).astype(np.float32).tolist(), None, [], [0.0] * 24,
               [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24]
    rows = [(i, v, 0) for i, v in enumerate(vectors)]
    found = embedding_links.link_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, node int").select("vec_id", "embedding")).collect()
    data = np.array(vectors[:72], dtype=np.float64)
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    linked = np.triu(data @ data.T >= 0.95, 1)
    degree = (linked | linked.T).sum(axis=1)
    groups = _union(len(vectors), zip(*np.nonzero(linked), strict=True))
    assert degree.sum() > 60
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (degree[i] if i < 72 else 0, g, i == g) for i, g in enumerate(groups)}


def test_estimates_never_fall_below_their_bound():
    random = np.random.default_rng(4)
    x = random.standard_normal((500, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y = random.standard_normal((500, 32))
    y -= (y * x).sum(axis=1, keepdims=True) * x
    y = 0.95 * x + np.sqrt(1 - 0.95 ** 2) * y / np.linalg.norm(y, axis=1, keepdims=True)
    code, factor = embedding_links.encode(x)
    estimate = ((code * 2 - 1) / np.sqrt(32) * (y @ embedding_links.rotation(32))).sum(axis=1) / factor
    assert (estimate >= embedding_links.lower_bound(factor, 0.95)).all()
    assert abs(estimate.mean() - 0.95) < 0.02


def test_repeated_lines_are_removed_after_their_first_occurrence(spark):
    passage = "\n".join(sentence(100 + i, 9) for i in range(12))
    texts = [*ODD, f"{sentence(30, 5)}\n{passage}\n{sentence(31, 5)}", f"one\ntwo\n{passage}", passage]
    found = {r.doc_id: r for r in line_chunks.remove_repeated_lines(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = iter(lines)
        assert all(line in kept for line in found[i].text.split("\n") if line)
    assert found[len(ODD)].text == texts[len(ODD)]
    assert (found[len(ODD) + 1].n_removed, found[len(ODD) + 1].text) == (12, "one\ntwo\n")
    assert (found[len(ODD) + 2].n_removed, found[len(ODD) + 2].text) == (12, "")


@pytest.mark.parametrize("passage", [[60], [5, 5], [60, 5], [5, 60, 60], [5, 5, 5]])
def test_short_passages_between_different_lines_are_removed_whole(spark, passage):
    shared = "\n".join(sentence(200 + i, n) for i, n in enumerate(passage))
    texts = [f"{sentence(300 + i, 9)}\n{shared}\n{sentence(400 + i, 9)}" for i in range(8)]
    found = {r.doc_id: (r.text, r.n_removed) for r in line_chunks.remove_repeated_lines(documents(spark, texts)).collect()}
    assert found == {0: (texts[0], 0)} | {
        i: (f"{sentence(300 + i, 9)}\n{sentence(400 + i, 9)}", len(passage)) for i in range(1, 8)}


def test_a_single_short_line_and_the_first_copy_of_a_passage_stay(spark):
    texts = ["a\nb\na\nb\na\nb", "x\nb\ny", "x\n\n\nz", "x\n\n\nw"]
    found = {r.doc_id: r.text for r in line_chunks.remove_repeated_lines(documents(spark, texts)).collect()}
    assert found == {0: "a\nb\n", 1: texts[1], 2: texts[2], 3: texts[3]}


@pytest.mark.parametrize("run", [repeated_spans.remove_repeats, near_duplicates.near_duplicate_groups,
                                 line_chunks.remove_repeated_lines])
def test_an_empty_table_gives_no_rows(spark, run):
    assert run(documents(spark, ["a"]).where("false")).count() == 0
