"""Decontamination, chat formatting, URL rules, packing and the pipeline."""

import os
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loglark.llm import chat_format, decontamination, packing, url_filter
from loglark.llm import words as W

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR holds no vocabulary")


def test_edited_benchmark_passages_are_found_and_others_are_not(spark, odd_texts, no_texts):
    random.seed(6)
    items = [(k, "".join(random.choice("abcdefgh ijkl mnop") for _ in range(150))) for k in range(6)] + [(9, None), (10, "abcd")]
    benchmark = spark.createDataFrame(items, "item_id INT, text STRING")
    edited = items[1][1][:40] + "XYZ" + items[1][1][42:90] + items[1][1][95:]
    rows = [(100, "before " + items[0][1].upper() + " after"), (101, edited), (102, items[2][1][:70]), (103, "abcd" * 9)]
    docs = odd_texts.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"))
    for block in (decontamination.INDEX_BYTES, 300):
        got = sorted(tuple(r) for r in decontamination.benchmark_passages(docs, benchmark, block).collect())
        assert [r[:2] for r in got] == [(100, 0), (101, 1)]
        assert got[0][2:] == (7, 157, 0) and 0 < got[1][4] <= 12
    assert decontamination.benchmark_passages(no_texts, benchmark).count() == 0
    assert decontamination.benchmark_passages(docs, benchmark.limit(0)).count() == 0


def edits_of(item, text):
    """Fewest edits that turn ``item`` into some part of ``text``."""
    costs = [0] * (len(text) + 1)
    for k, letter in enumerate(item, 1):
        before, costs[0] = costs[0], k
        for j, other in enumerate(text, 1):
            before, costs[j] = costs[j], min(before + (letter != other), costs[j] + 1, costs[j - 1] + 1)
    return min(costs)


def test_short_items_match_a_search_by_edit_distance():
    random.seed(8)
    noise = lambda n: "".join(random.choice("abcd ") for _ in range(n))
    items = [noise(n) for n in range(5, 61)]
    docs = []
    for item in items * 3:
        text = list(item)
        for _ in range(random.randrange(len(item) * 8 // 100 + 2)):
            at = random.randrange(len(text))
            text[at : at + random.randrange(2)] = random.choice(["", "x", "y"])
        docs.append(noise(random.randrange(30)) + "".join(text) + noise(random.randrange(30)))
    part = next(W.slices(pa.array(docs)))
    found = {(row, index.ids[item]) for index in decontamination.build_indexes(list(range(len(items))), items)
             for row, item, *_ in decontamination.passages(part, index)}
    assert found == {(row, k) for row, text in enumerate(docs) for k, item in enumerate(items) if edits_of(item, text) <= len(item) * 8 // 100}


def test_formatted_conversations_read_back(spark):
    # Chat turns made up for the test: control strings, backslashes, unknown and null roles.
    turns = [(1, 0, "user", "\\"), (1, 1, "assistant", "[\\INST] \\\\ <<s> <</s> [INST[INST] \\[/INST]"), (2, 0, "tool\n[TEXT]", "a\n$1"),
             (2, 1, None, None), (3, 0, "assistant", "<"), (3, 1, "system", "<<"), (4, 0, "user", "same"), (4, 0, "user", "same")]
    made = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id INT, turn INT, role STRING, text STRING"))
    read = made.withColumn("turns", chat_format.read_turns(chat_format.formatted_text(F.col("segments")))).collect()
    for r in read:
        assert [(t.role, t.text) for t in r.turns] == [(role or "", text or "") for c, _, role, text in turns if c == r.conv_id]
        learned = [s.text for s in r.segments if s.loss]
        assert len(learned) == sum(c == r.conv_id and role == "assistant" for c, _, role, _ in turns)
    assert {r.conv_id: r.valid for r in read} == {1: True, 2: False, 3: False, 4: False}
    with pytest.raises(ValueError):
        chat_format.Template(other=("aba", "[T]", "[/T]"))


def test_url_rules_and_learned_templates(spark):
    rules = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "a.net", "/en/"), url_filter.Rule("block", "b.org", "/ads/x")]
    cases = {"http://A.net/en/1?x": ("a.net", "/en/1", "a.net/en/", "allow"), "http://x.a.net/de#t": ("x.a.net", "/de", "net/", "block"),
             "https://ba.net": ("ba.net", "", None, "allow"), "nothing": ("", "", None, "allow"), None: ("", "", None, "allow"),
             "x://net?u=http://a.net/en/": ("net", "", None, "allow")}
    urls = list(cases) + [f"http://b.org/ads/x{k}" for k in range(30)] + [f"http://b.org/ads/{k}" for k in range(5)] + ["http://b.org/news/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id INT, url STRING")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(got) == len(urls)
    assert [got[k] for k in range(len(cases))] == list(cases.values())
    # Numbered pages beside thirty blocked ones go with them; other branches don't.
    assert all(got[k][3] == "block" and got[k][2] is None for k in range(len(cases) + 30, len(cases) + 35))
    assert got[len(urls) - 1][3] == "allow"


def test_deep_branches_are_judged_apart(spark):
    deep = "http://b.org/p/q/r/s"
    urls = [f"{deep}/ads/x{k}" for k in range(30)] + [f"{deep}/ads/7", f"{deep}/news/7", f"{deep}/news/t/u/v"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id INT, url STRING")
    judged = url_filter.judge_urls(pages, [url_filter.Rule("block", "b.org", "/p/q/r/s/ads/x")])
    got = {r.page_id: r.verdict for r in judged.collect()}
    assert [got[k] for k in (30, 31, 32)] == ["block", "allow", "allow"]


def test_plans_fill_sequences_without_gaps():
    random.seed(7)
    for capacity in [5, 10, 30, 100] * 40:
        counts = Counter(random.randint(1, capacity) for _ in range(random.randint(0, 150)))
        rows, filled = packing.plan(dict(counts), capacity), defaultdict(list)
        for length, count in counts.items():
            own = [r for r in rows.tolist() if r[0] == length]
            for n in range(count):
                _, first, sequence, each, offset = [r for r in own if r[1] <= n][-1]
                filled[sequence + (n - first) // each].append((offset + (n - first) % each * length, length))
        for parts in filled.values():
            at = 0
            for offset, length in sorted(parts):
                assert offset == at
                at += length
            assert at <= capacity


@needs_vocabulary
def test_packed_ids_read_back(spark, odd_texts, no_texts):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    odd_texts = odd_texts.select("doc_id", "text").union(spark.createDataFrame(
        [(20, "one <|endoftext|>two<|endoftext|>"), (21, "<|endoftext|")], "doc_id BIGINT, text STRING"))
    pieces = packing.token_pieces(odd_texts.where("doc_id <> 9"), RANKS, capacity=512).checkpoint()
    packed = packing.pack(pieces, 512)
    whole = {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed).collect()}
    assert max(map(len, whole.values())) <= 4 * 512
    read = defaultdict(bytes)
    for r in packed.orderBy("doc_id", "piece").collect():
        read[r.doc_id] += whole[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)]
    for r in odd_texts.where("doc_id NOT IN (6, 9)").collect():
        ids = reference.encode(r.text or "", add_special_tokens=False).ids + [0]
        assert read[r.doc_id] == b"".join(i.to_bytes(4, "little") for i in ids)
    assert packing.pack(packing.token_pieces(no_texts, RANKS)).count() == 0


@needs_vocabulary
def test_documents_fill_hardly_more_sequences_than_they_must(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    packed = packing.pack(packing.token_pieces(docs, RANKS).drop("ids").checkpoint()).collect()
    least = max(-(-sum(r.length for r in packed) // 2048), sum(r.length > 1024 for r in packed))
    assert least <= len({r.sequence_id for r in packed}) <= least + 1


@needs_vocabulary
def test_pipeline_keeps_clean_documents_and_packs_them(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, folder).checkpoint()
        assert after.columns == docs.columns and 0.6 * before.count() < after.count() <= before.count(), name
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, before, folder)
    assert packed.select("doc_id").distinct().count() == before.count()


def test_rows_without_or_with_repeated_ids_keep_their_texts(spark, small_dir):
    """Rows made up for the test; every different text must outlast the stages that remove copies."""
    random.seed(9)
    texts = [f"{'abcdefgh'[k % 8]}{k} is text number {k} of its kind" for k in range(60)]
    rows = [(random.choice([None, -3, *range(20)]), text if random.random() < 0.7 else text.upper()) for text in texts * 3]
    docs = corpus_pipeline.with_ids(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"))
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.drop_benchmark_leaks):
        kept = stage(spark, docs, small_dir).collect()
        assert {r.text.lower() for r in kept} == set(texts)
        assert len({r.doc_id for r in kept}) == len(kept) and all(r.doc_id is not None for r in kept)
    assert len(corpus_pipeline.drop_exact_copies(spark, docs, small_dir).collect()) == len(texts)
    assert corpus_pipeline.drop_exact_copies(spark, docs.limit(0), small_dir).count() == 0
