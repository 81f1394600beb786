import json
import struct
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartograph.llm import (
    benchmark_overlap,
    line_quality,
    page_text,
    source_mix,
    token_counts,
    token_records,
)
from cartograph.llm.encoding import default_tokenizer
from cartograph.session import run_folder
from tests.llm.rows import ODD, documents, sentence


def _ids(text):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_records_round_trip(spark):
    texts = [*ODD, "it's\n\n\n  odd \t<|endoftext|>", "a\r\nb c \x1c d"]
    index = token_records.write_token_records(documents(spark, texts), run_folder(spark, "test"))
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_records.describe_token_records(index).collect()}
    start, expected = 0, {}
    for i, text in enumerate(texts):
        ids = [*_ids(text), 2]
        expected[i] = (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert found == expected


def test_a_damaged_record_is_refused(tmp_path):
    record = bytearray(token_records.frame(b"\x02ab"))
    record[13] ^= 1
    (tmp_path / "r").write_bytes(record)
    with open(tmp_path / "r", "rb") as file, pytest.raises(ValueError):
        token_records.read_frame(file)


def test_length_budget_answers_every_limit(spark):
    lengths = [len(_ids(t)) for t in ODD]
    rows = token_counts.length_budget(token_counts.token_lengths(documents(spark, ODD))).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(set(lengths))
    for r in rows:
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.docs_within == sum(n <= r.n_tokens for n in lengths)
        assert r.total_tokens == sum(lengths)


def test_mix_fills_sources_to_their_targets(spark):
    texts = [sentence(i, 5 + i % 40) for i in range(300)] + [None, "", "one two"]
    sources = ["big"] * 200 + ["mid"] * 80 + ["tiny"] * 20 + [None, "mid", None]
    docs = documents(spark, texts, sources)
    plan = source_mix.mix_plan(docs.select("doc_id", "text", "source")).collect()
    size, taken, target = {}, {}, {}
    for r in plan:
        assert 0 <= r.taken <= 2 * r.size
        size[r.source] = size.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    weight = dict(zip(["big", "mid", "tiny", None], [3, 1, 2, 3], strict=True))
    goal, left, open_sources = {}, 1.5 * sum(size.values()), set(size)
    while capped := [s for s in open_sources
                     if left * weight[s] / sum(weight[o] for o in open_sources) > 2 * size[s]]:
        total = sum(weight[o] for o in open_sources)
        capped = [s for s in capped if left * weight[s] / total > 2 * size[s]]
        for s in capped:
            goal[s] = 2 * size[s]
        open_sources -= set(capped)
        left -= sum(goal[s] for s in capped)
    goal |= {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
    assert target == pytest.approx(goal)
    assert all(abs(taken[s] - goal[s]) <= 1 for s in goal)
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(source_mix.word_count(F.col("text")))).first()[0] == sum(taken.values())


def test_benchmark_copies_are_found_and_clean_documents_left(spark):
    item = sentence(50, 30).split()
    edited = [w if i % 7 else "changed" for i, w in enumerate(item)]
    texts = [*ODD, sentence(51, 400) + " " + " ".join(item) + " " + sentence(52, 300), " ".join(edited), sentence(53, 200)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "a b"), (1, " ".join(item))],
                                  "item_id long, text string")
    found = benchmark_overlap.find_overlaps(documents(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(len(ODD), 1), (len(ODD) + 1, 1)]


def _overlapping(spark, texts, *items):
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return sorted((r.doc_id, r.item_id) for r in benchmark_overlap.find_overlaps(documents(spark, texts), table).collect())


def test_many_edited_copies_are_found_beside_an_exact_one(spark):
    item = sentence(54, 38).split()
    edited = " ".join("changed" if i % 3 == 0 and i < 21 else w for i, w in enumerate(item))
    texts = [" ".join(item), *[f"{sentence(500 + i, 40)} {edited} {sentence(600 + i, 40)}" for i in range(12)]]
    assert _overlapping(spark, texts, " ".join(item)) == [(i, 0) for i in range(13)]


def test_an_edited_copy_is_found_beside_a_longer_exact_quote(spark):
    item = sentence(55, 38).split()
    edited = " ".join("changed" if i % 4 == 3 else w for i, w in enumerate(item))
    quote = " ".join(item[:15])
    texts = [f"{quote} {sentence(56, 300)} {edited} {sentence(57, 50)}", f"{quote} {sentence(58, 300)}"]
    assert _overlapping(spark, texts, " ".join(item)) == [(0, 0)]


def test_edited_copies_of_short_items_are_found(spark):
    short, longer = sentence(60, 8).split(), sentence(61, 15).split()
    copies = [" ".join("changed" if i in (2, 5) else w for i, w in enumerate(short)),
              " ".join("changed" if i % 3 == 2 else w for i, w in enumerate(longer))]
    texts = [f"{sentence(62 + i, 40)} {copy} {sentence(64 + i, 40)}" for i, copy in enumerate(copies)]
    assert _overlapping(spark, texts, " ".join(short), " ".join(longer)) == [(0, 0), (1, 1)]


def test_only_rows_that_hold_an_item_are_dropped(spark, tmp_path):
    item = sentence(59, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, [item, "clean", None, item, "also clean"], ids=[None, None, None, 7, 7])
    kept = corpus_pipeline.drop_benchmark_copies(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, "clean"), (None, None), (7, "also clean")}


def test_line_model_learns_from_labels_and_scores_odd_texts(spark):
    good = [sentence(i, 30) + "\n" + sentence(i + 1000, 20) for i in range(150)]
    bad = [" ".join(w + "###" for w in sentence(i, 30).split()) for i in range(150)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)], "doc_id long, quality int")
    model = line_quality.fit_line_model(docs, labels)
    scored = line_quality.score_quality(docs, model).withColumn("held_out", line_quality.fold(F.col("doc_id")) == 0)
    right = [(r.score >= 0.3) == (r.doc_id < 150) for r in scored.where("held_out").collect()]
    assert len(right) > 30 and all(right)
    assert all(0 <= r.score <= 1 for r in line_quality.score_quality(documents(spark, ODD), model).collect())
    untrained = line_quality.fit_line_model(docs, labels.where("false"))
    assert {r.score for r in line_quality.score_quality(documents(spark, ["a\nb"]), untrained).collect()} == {0.5}


PAGE = """<html><head><title>T</title></head><body class=home><nav><a href="/">Home</a></nav>
<div id="cookie-bar">We use cookies</div><div class="post-{n}"><h1>Fish &amp; chips</h1><p>One <b>two</b>
 three.<p>Four<ul><li>a<li>b</ul></div><div class="comments"><p>{long}</p></div>
<form><input name=q><button>Go</button></form><footer>(c)</footer><script>var a = "<p>no</p>";</script></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(i, f"http://a.example.com/{i}", PAGE.format(n=i, long="Nice post. " * 20)) for i in range(5)]
    rows += [(5, None, None), (6, "http://a.example.com/x", "<p>Only this"), (7, "not a url", ""), (7, "not a url", "")]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(rows)
    texts = {r.page_id: r.text for r in found}
    assert {texts[i] for i in range(5)} == {"Fish & chips\nOne two three.\nFour\na\nb"}
    assert (texts[5], texts[6], texts[7]) == ("", "Only this", "")
    assert all(r.n_chars == len(r.text) for r in found), json.dumps(texts)


def test_pages_of_plain_containers_keep_headings_and_introductions(spark):
    body = "".join(f"<p>{sentence(700 + i, 30)}</p>" for i in range(9))
    text = "\n".join(sentence(700 + i, 30) for i in range(9))
    menu = '<div class="top"><a href="/">Home</a> <a href="/b">Other</a></div>'
    post = f'{menu}<div class="post"><h1><a href="/f">Fish</a></h1><div class="text">{body}</div></div>'
    table = f'{menu}<div class="post"><div class="intro"><p>Short words first.</p></div><ul><li>{text}</li></ul></div>'
    beside = f'{menu}<div class="post"><p>A little.</p></div><div class="more">{body}</div>'
    rows = [(i, f"http://b.example.com/{i}", html) for i, html in enumerate([post, post, post, table, beside])]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts[0] == texts[1] == texts[2] == f"Fish\n{text}"
    assert texts[3] == "Short words first.\n" + " ".join(text.split())
    assert texts[4].endswith(f"A little.\n{text}")
