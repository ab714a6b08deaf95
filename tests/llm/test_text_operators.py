"""Corpus operators against plain reference versions on whole small tables and odd rows."""

from __future__ import annotations

import os
import re
import tracemalloc
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from volcast.llm import (chat, decontamination, host_rules, jobs, language_model, main_text, mixing, near_duplicates,
                         token_store, toxicity, url_filter)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(docs):
    return [(row["doc_id"], row["text"] or "", row["source"]) for row in docs.collect()]


@pytest.fixture(params=["table", "odd"])
def docs(request, spark, small_dir, odd_docs):
    return odd_docs if request.param == "odd" else spark.read.parquet(f"{small_dir}/documents.parquet")


# ---- token files

def test_token_files_round_trip(spark, docs, scratch):
    token_store.write_tokens(docs, f"{scratch}/t", jobs.vocabulary(), 1)
    whole = Tokenizer.from_file(jobs.vocabulary())
    wanted = sorted((k, whole.encode(text, add_special_tokens=False).ids + [1]) for k, text, _ in texts(docs))
    stored = token_store.read_tokens(spark, f"{scratch}/t")
    found = sorted((row["start"], row["doc_id"], row["token_ids"]) for row in stored.collect())
    assert sorted((k, ids) for _, k, ids in found) == wanted
    assert [k for _, k, _ in found] == sorted(k for k, _ in wanted)
    assert [start for start, _, _ in found] == np.cumsum([0] + [len(ids) for _, _, ids in found])[:-1].tolist()
    sums = {(row["start"], row["ids_crc32"]) for row in token_store.token_digests(stored).collect()}
    assert sums == {(start, crc32(np.array(ids, "<u4").tobytes())) for start, _, ids in found}


def test_token_files_are_indexed_and_encoded(spark, docs, scratch):
    token_store.write_tokens(docs, f"{scratch}/t", jobs.vocabulary(), 1)
    part = next(x for x in sorted(os.listdir(f"{scratch}/t")) if x.endswith(".parquet"))
    group = pq.ParquetFile(f"{scratch}/t/{part}").metadata.row_group(0)
    columns = {group.column(k).path_in_schema: group.column(k) for k in range(group.num_columns)}
    assert columns["doc_id"].has_column_index and columns["doc_id"].has_offset_index
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert "RLE_DICTIONARY" in columns["token_ids.list.element"].encodings


def test_words_encode_like_whole_texts():
    rng = np.random.default_rng(4)
    signs = list("aBéK.,!?'st%&_|<> \n\t1") + ["\u0301", "²", "İ", "ß", "😀", "\u3000", "中", "\xa0", "<|endoftext|>"]
    odd = [None, "", " \n ", "don't. It's.. x.'s", "J\u030c. <|endoftext|>.", "a" * 5000]
    odd += ["".join(rng.choice(signs, rng.integers(12))) for _ in range(5000)]
    whole, encoder = Tokenizer.from_file(jobs.vocabulary()), token_store.WordEncoder(Tokenizer.from_file(jobs.vocabulary()))
    for part in (odd[:100], odd):
        assert encoder.encode(pa.array(part), 1).to_pylist() == [
            whole.encode(text or "", add_special_tokens=False).ids + [1] for text in part]


# ---- near duplicates

def components(rows, width=5):
    """Brute force over all pairs."""
    sets = []
    for _, text, _ in rows:
        words = WORD.findall(text.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
        sets.append({tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for i, one in enumerate(sets):
        for j in range(i):
            common = len(one & sets[j])
            if one and 100 * common >= 75 * (len(one) + len(sets[j]) - common) > 0:
                root[find(i)] = find(j)
    lowest = {}
    for k, row in enumerate(rows):
        lowest[find(k)] = min(row[0], lowest.get(find(k), row[0]))
    return sorted((row[0], len(s), lowest[find(k)]) for k, (row, s) in enumerate(zip(rows, sets, strict=True)))


def test_near_duplicates_match_brute_force(docs):
    found = near_duplicates.group_near_duplicates(docs)
    assert sorted(map(tuple, found.collect())) == components(texts(docs))


def test_near_duplicates_of_a_chain_and_a_crowd(make_docs):
    base = [f"w{k}" for k in range(60)]
    rows = [(k, " ".join([*base[k:], *(f"new{j}" for j in range(k))]), "a") for k in range(40)]  # each like the next
    rows += [(100 + k, " ".join([*base[:30], f"own{k}", *base[30:]]), "a") for k in range(60)]
    rows += [(200 + k, "the very same text for everybody here", "a") for k in range(50)]
    found = near_duplicates.group_near_duplicates(make_docs(rows))
    assert sorted(map(tuple, found.collect())) == components(rows)


# ---- host rules

def counts(text):
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    seen = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
    inside = {k + j for k in range(len(words) - 7) if seen[tuple(words[k:k + 8])] > 1 for j in range(8)}
    return len(words), sum(map(len, words)), sum(text.count(x) for x in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside)


def test_quality_counts_match_plain_python(docs):
    found = host_rules.judge_hosts(docs).collect()
    assert sorted(tuple(row)[:6] for row in found) == sorted((k, *counts(text)) for k, text, _ in texts(docs))
    for row in found:
        assert row["base_failed"] == (row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"])
        assert not (row["base_failed"] and row["kept"])


def test_repeated_passages_overlap(make_docs):
    text = " ".join("a b c d e f g h i".split() * 3 + [f"x{k}" for k in range(30)])
    row = host_rules.judge_hosts(make_docs([(1, text, "a")])).first()
    assert row["n_repeat_words"] == counts(text)[-1] == 27


def test_bad_host_is_rejected_and_one_bad_page_is_not(make_docs):
    good, bad = " ".join(f"w{k}" for k in range(40)), "too short"
    rows = [(k, bad if k % 10 else good, "bad") for k in range(100)]
    rows += [(1000 + k, good, f"good{k % 20}") for k in range(200)] + [(2000, bad, "single"), (2001, good, "single")]
    kept = {row["doc_id"] for row in host_rules.judge_hosts(make_docs(rows)).where("kept").collect()}
    assert kept == {k for k, text, host in rows if text == good and host != "bad"}


def test_single_pages_do_not_condemn_their_hosts(make_docs):
    good = " ".join(f"w{k}" for k in range(40))
    rows = [(k, good + " #" * 9 * (k < 20), f"host{k}") for k in range(400)]
    assert host_rules.judge_hosts(make_docs(rows)).where("kept").count() == 400


# ---- toxicity

def test_toxicity_separates_held_out_texts(make_docs, spark):
    rng = np.random.default_rng(1)
    calm = [f"{a}{b}" for a in ("lum", "ter", "sol", "bra") for b in ("en", "ig", "or", "ath")]
    rows, marks = [], []
    for k in range(400):
        words = list(rng.choice(calm, 60))
        if k % 5 == 0:  # made-up slurs
            words[rng.integers(60)] = str(rng.choice(["zugblat", "zugfrem", "zugdol"]))
            words[rng.integers(60)] = "zugblat"
        rows.append((k, " ".join(words), "a"))
        marks.append((k, int(k % 5 == 0)))
    docs, labels = make_docs(rows), spark.createDataFrame(marks, "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels.where("doc_id < 300"))
    found = {row["doc_id"]: row["p"] for row in toxicity.score_toxicity(docs, model, "p").collect()}
    assert sum((found[k] >= 0.5) == mark for k, mark in marks if k >= 300) >= 98


def test_toxicity_handles_odd_rows(odd_docs, spark):
    labels = spark.createDataFrame([(1, 0), (4, 1), (None, 1), (99, 1)], "doc_id long, toxic int")
    for marked in (labels, labels.where("toxic = 0"), labels.limit(0)):
        found = toxicity.score_toxicity(odd_docs.withColumn("toxicity", F.lit("old")),
                                        toxicity.train_toxicity(odd_docs, marked)).collect()
        assert len(found) == 9 and all(0 <= row["toxicity"] <= 1 for row in found)


# ---- mixing

def test_source_targets_share_the_excess():
    found = mixing.source_targets({"a": 100, "b": 1000, None: 500}, {"a": 3, "b": 1, None: 2})
    assert found["a"] == 200 and sum(found.values()) == pytest.approx(2400)
    assert found["b"] == pytest.approx(2200 - found[None]) and found[None] == 1000
    assert mixing.source_targets({"a": 0}, {"a": 1}) == {"a": 0}


def test_budget_is_met_exactly_where_lengths_allow():
    rng = np.random.default_rng(2)
    lengths = [(int(k), int(n)) for k, n in zip(range(3, 900, 7), rng.integers(1, 30, 129), strict=True)]
    for budget in (0, 1, 17, 5000, 400_000):
        take = mixing.fill_budget(lengths, budget)
        total = sum(k * n for k, n in take.items())
        assert all(0 <= take.get(k, 0) <= n for k, n in lengths)
        assert budget - 2 <= total <= budget or budget < 3 and total == 0


def test_mix_meets_targets_and_repeats(docs):
    found = mixing.mix_sources(docs).collect()
    assert sorted((row["doc_id"], row["size"]) for row in found) == sorted((k, len(WORD.findall(t))) for k, t, _ in texts(docs))
    assert all(row["taken"] <= 2 * row["size"] for row in found)
    taken, target, largest = Counter(), {}, Counter()
    for row in found:
        taken[row["source"]] += row["taken"]
        target[row["source"]] = row["target"]
        largest[row["source"]] = max(largest[row["source"]], row["size"])
    assert all(target[s] - largest[s] <= taken[s] <= target[s] + 1 for s in target)
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs).collect()))


# ---- URL filter

def test_url_rules_and_parts(spark):
    urls = ["http://A.Example.com/en/x?y", "https://www.example.com/en/", "http://x.net/es/1#a", "x.com/none", None, "",
            "ftp://com", "http://notexample.com/en/", "http://q.org/a", "http://evilnet/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1))
    found = {row["page_id"]: row for row in url_filter.filter_urls(pages, jobs.URL_RULES).collect()}
    assert [found[k]["rule"] for k in range(10)] == [
        "example.com/en/", "www.example.com/en/", "net/es/", None, None, None, None, "com/", None, None]
    assert (found[0]["host"], found[0]["path"]) == ("a.example.com", "/en/x")
    assert (found[3]["host"], found[4]["path"]) == ("", "")
    assert {row["verdict"] for row in found.values()} <= {"allow", "block"}


def test_url_model_tells_spelling_apart():
    good = [f"https://news{k}.site.org/story/{k * 7}" for k in range(200)]
    bad = [f"http://casino-win{k}.biz/bet?id={k * 3}" for k in range(200)]
    model = url_filter.fit_urls(good[:150], bad[:150])
    assert all(model.ratio(url) >= model.threshold for url in good[150:])
    assert all(model.ratio(url) < model.threshold for url in bad[150:])


# ---- language model

def test_word_counts_and_base_score(docs):
    rows = texts(docs)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    learn = {k for k, _, _ in rows if crc32(str(k).encode()) % 5 != 1}
    tokens = [(k, [*WORD.findall(text.translate(lower)), None]) for k, text, _ in rows]
    seen = Counter(x for k, words in tokens if k in learn for x in words)
    total, kinds = sum(seen.values()), len(seen)
    wanted = sorted((k, k not in learn, len(words), sum(seen[x] > 0 for x in words), total, pytest.approx(
        sum(np.log10((seen[x] + 0.5) / (total + 0.5 * (kinds + 1))) for x in words))) for k, words in tokens)
    found = sorted(language_model.score_texts(docs, "crc32(cast(doc_id as string)) % 5 <> 1", block_bytes=100_000).collect())
    assert [tuple(row)[:6] for row in found] == wanted
    assert all(row["score"] < 0 for row in found)


def test_ngram_scores_match_plain_counts(docs):
    rows = texts(docs)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    read = [(k, ["<"] * 5 + list(" ".join(WORD.findall(text.translate(lower)))) + [">>"]) for k, text, _ in rows]
    seen, total, kinds = Counter(), Counter(), Counter()
    for k, signs in read:
        if crc32(str(k).encode()) % 5 != 1:
            seen.update(tuple(signs[at - n:at + 1]) for at in range(5, len(signs)) for n in range(6))
    for gram, n in seen.items():
        total[gram[:-1]] += n
        kinds[gram[:-1]] += 1

    def chance(gram):
        less = chance(gram[1:]) if len(gram) > 1 else 1 / 0x110001
        before = gram[:-1]
        return (max(seen[gram] - 0.75, 0) + 0.75 * kinds[before] * less) / total[before] if total[before] else less

    known = {}
    for _, signs in read:
        for at in range(5, len(signs)):
            gram = tuple(signs[at - 5:at + 1])
            known[gram] = known.get(gram) or np.log10(chance(gram))
    wanted = sorted((k, sum(known[tuple(signs[at - 5:at + 1])] for at in range(5, len(signs)))) for k, signs in read)
    found = language_model.score_texts(docs, "crc32(cast(doc_id as string)) % 5 <> 1", block_bytes=100_000)
    found = sorted((row["doc_id"], row["score"]) for row in found.collect())
    assert [k for k, _ in found] == [k for k, _ in wanted]
    assert [x for _, x in found] == pytest.approx([x for _, x in wanted])


def test_automaton_is_a_distribution(spark):
    learned = [f"abra cadabra {'ab' * (k % 4)} bra".encode() for k in range(50)]
    letters = sorted({x + language_model.FIRST for text in learned for x in text} | {language_model.END})
    strange = ord("z") + language_model.FIRST

    def halves(codes):
        return tuple(sum(x << language_model.BITS * k for k, x in enumerate(reversed(part))) for part in (codes[:3], codes[3:]))

    counts = {(head, tail): n for head, tail, n in zip(*(x.tolist() for x in language_model.count_parts(learned, np.ones(50))),
                                                       strict=True) if head != language_model.WORD}
    contexts = [[language_model.START] * (5 - len(x)) + [ord(c) + language_model.FIRST for c in x]
                for x in ("", "a", "cadab", "abra ", "xabra", "xyzxy")]
    rows = counts | {gram: counts.get(gram, 0) for gram in (halves([*x, last]) for x in contexts for last in [*letters, strange])}
    asked = spark.createDataFrame([(*gram, n) for gram, n in rows.items()], "head long, tail long, n long")
    chance = {(row["head"], row["tail"]): 10 ** row["value"] for row in language_model.ngram_scores(asked).collect()}
    for context in contexts:
        others = (language_model.SYMBOLS - len(letters)) * chance[halves([*context, strange])]
        assert sum(chance[halves([*context, last])] for last in letters) + others == pytest.approx(1, abs=1e-6)
    scores = {row["doc_id"]: row["score"] for row in language_model.score_texts(spark.createDataFrame(
        [*((k, text.decode()) for k, text in enumerate(learned)), (100, "cadabra bra"), (101, "rbadaca arb")],
        "doc_id long, text string"), "doc_id < 100").collect()}
    assert scores[100] > scores[101]


def test_rare_characters_and_ngrams_are_told_apart(make_docs):
    many = [chr(0x4E00 + k) for k in range(4000)]
    rows = [(k, "".join(many[20 * k:20 * k + 20]), "a") for k in range(200)]
    rows += [(1000, rows[150][1], "a"), (1001, rows[150][1][::-1], "a")]
    found = {row["doc_id"]: row["score"] for row in language_model.score_texts(make_docs(rows), "doc_id < 1000").collect()}
    assert found[1000] > found[1001] + 10


def test_language_model_handles_odd_rows(odd_docs):
    found = language_model.score_texts(odd_docs, "doc_id <> 8", block_bytes=50_000).collect()
    assert sorted(row["doc_id"] for row in found) == [1, 2, 3, 4, 4, 5, 6, 7, 8]
    scores = {row["doc_id"]: row["score"] for row in found}
    assert scores[1] == scores[2] == scores[3] and scores[6] == scores[7]
    assert all(np.isfinite(x) and x < 0 for x in scores.values())
    assert language_model.score_texts(odd_docs.limit(0), "doc_id <> 8").count() == 0


def test_counts_add_up_in_little_memory():
    numbers, ones, usual = np.arange(300_000), np.ones(300_000, np.int64), pa.default_memory_pool()
    pool = pa.proxy_memory_pool(usual)
    pa.set_memory_pool(pool)
    tracemalloc.start()
    try:
        head, tail, n = language_model.add_up((numbers + k, numbers, ones) for k in (0, 1, 0, 1))
        peak = tracemalloc.get_traced_memory()[1] + pool.max_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(usual)
    assert sorted(zip((head - tail).tolist(), tail.tolist(), n.tolist(), strict=True)) == [(k, x, 2) for k in (0, 1) for x in range(300_000)]
    assert peak < 120 * 4 * len(numbers)


def test_side_by_side_traversal_equals_single_lookups():
    made = np.random.default_rng(5)  # made-up texts, with more successors of a state than are tried one by one
    read = ["".join(made.choice(list("ab cdefghijklmnopqrstuvwxyz"), made.integers(0, 300))).encode() for _ in range(200)]
    head, tail, _ = language_model.count_parts(read, np.ones(len(read), np.int64))
    grams = head != language_model.WORD
    head, tail = head[grams], tail[grams]
    value = made.random(len(head))
    codes = language_model.read_texts(read)[0].tolist()
    known = dict(zip(zip(head.tolist(), tail.tolist(), strict=True), value.tolist(), strict=True))
    wanted = []
    for at in range(5, len(codes)):
        if codes[at] != language_model.START:
            a, b, c, d, e, f = codes[at - 5:at + 1]
            wanted.append(known[a << 42 | b << 21 | c, d << 21 * 2 | e << 21 | f])
    signs = np.array([x for x in codes if x != language_model.START], np.int32)
    assert language_model.Automaton(head, tail, value).read(signs).tolist() == wanted


# ---- decontamination

def test_benchmark_items_are_found_also_with_other_values(make_docs, spark):
    item = "a farmer in the valley sold 12 apples to Maria and later 12 pears to Jonas before the long rain began again"
    other = item.replace("12", "31").replace("Maria", "Petra").replace("Jonas", "Emil")
    mixed = item.replace("12 apples", "31 apples").replace("12 pears", "47 pears")
    filler = " ".join(f"filler{k}" for k in range(30))
    rows = [(1, f"{filler} {item} {filler}", "a"), (2, f"{filler} {other}", "a"), (3, f"{mixed} {filler}", "a"),
            (4, filler, "a"), (5, None, "a"), (6, " ".join(str(k) for k in range(100)), "a"), (2, f"{filler} {other}", "a")]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "1 2 3 4 5 6 7 8 9 10 11 12 13 14")], "item_id long, text string")
    found = {row["doc_id"]: row["words"] for row in decontamination.find_benchmark_text(make_docs(rows), benchmark).collect()}
    assert set(found) == {1, 2, 6}
    assert decontamination.find_benchmark_text(make_docs(rows), benchmark.limit(0)).count() == 0


def test_benchmark_items_are_found_mid_sentence_and_in_capitals(make_docs, spark):
    item = "Rain in the valley fell on the old roof while Maria, in her kitchen, read to Jonas about the sea"
    rows = [(1, f"they wrote that {item} and more", "a"), (2, item.upper(), "a"), (3, item.replace(",", ""), "a"),
            (4, item.replace("Maria", '"Maria"'), "a"), (5, "they wrote that rain in the valley fell", "a")]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {row["doc_id"]: row["words"] for row in decontamination.find_benchmark_text(make_docs(rows), benchmark).collect()}
    assert found == dict.fromkeys((1, 2, 3, 4), len(item.split()))


def test_benchmark_items_of_numbers_are_found_literally(make_docs, spark):
    table = "3 kg 40 cm 5 days 12 km 7 kg 80 cm 9 days 15 km"
    half = "add the two numbers and write down what remains 4 7 11 15 26 41 67 108"
    rows = [(1, f"see here: {table.upper()}, and so on", "a"), (2, table.replace("40", "41").replace("9", "8"), "a"),
            (3, half, "a"), (4, "add the two numbers and write down what remains 5 8 13 21 34 55 89 144", "a")]
    benchmark = spark.createDataFrame([(1, table), (2, half)], "item_id long, text string")
    found = {row["doc_id"]: row["words"] for row in decontamination.find_benchmark_text(make_docs(rows), benchmark).collect()}
    assert found == {1: 16, 3: 17, 4: 12}


# ---- main text

def test_main_text_of_pages(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    extra = spark.createDataFrame([(-1, "u", None), (-2, "u", ""), (-3, "u", "<p>")], pages.schema)
    for row in main_text.main_texts(pages.unionByName(extra)).collect():
        if row["page_id"] < 0:
            assert row["text"] == ""
    found = {row["page_id"]: row["text"] for row in main_text.main_texts(pages).collect()}
    right = 0
    for page in pages.collect():
        article = main_text.page_blocks(page["html"][page["html"].index("<article>"):page["html"].rindex("<footer>")])
        right += found[page["page_id"]] == " ".join(block.text for block in article)
    assert right >= 0.98 * len(found)


def test_main_text_without_comments_and_without_semantic_tags(small_dir):
    pages = pq.read_table(f"{os.path.dirname(small_dir)}/sf0.01/pages.parquet")["html"].to_pylist()
    learn, pages, rng = pages[:150], pages[150:], np.random.default_rng(2)
    wanted = [" ".join(block.text for block in main_text.page_blocks(page) if "article" in block.path) for page in pages]
    pool = " ".join(wanted).split()

    def comments(name):  # made-up reader comments
        starts = rng.integers(len(pool) - 50, size=5)
        return f'<div class="{name}">' + "".join(f"<p>{' '.join(pool[k:k + rng.integers(5, 40)])}</p>" for k in starts) + "</div>"

    def untagged(page):
        for old, new in (("article", "story-text"), ("nav", "topnav"), ("footer", "foot")):
            page = page.replace(f"<{old}>", f'<div class="{new}">').replace(f"</{old}>", "</div>")
        return page

    def right(model, changed):
        return np.mean([a == b for a, b in zip(main_text.extract(model, changed), wanted, strict=True)])

    model = main_text.train_labeller(learn)
    assert right(model, pages) >= 0.95
    for name in ("comments", "user-talk"):
        assert right(model, [page.replace("</article>", comments(name) + "</article>") for page in pages]) >= 0.8
        assert right(model, [page.replace("</article>", "</article>" + comments(name)) for page in pages]) >= 0.8
    assert right(main_text.train_labeller([untagged(page) for page in learn]), [untagged(page) for page in pages]) >= 0.9


def test_text_in_hidden_elements_is_no_block():
    page = ("<body><p>one<noscript><div><p>no</p><p>no</p></div></noscript></p><template><ul><li><b>no</b></li></ul></template>"
            "<svg><g><a><text>no</text></a></g></svg><div>two</div><object><div><p>no</p></div></object><p>three</p>"
            "<svg><path><div><p>four</p></div></body>")
    assert [block.text for block in main_text.page_blocks(page)] == ["one", "two", "three", "four"]


def test_labeller_gradients():
    rng = np.random.default_rng(0)
    model = main_text.Labeller()
    model.weights = {name: w.astype(float) for name, w in model.weights.items()}
    x = rng.normal(size=(5, 3, main_text.PATH_SLOTS + main_text.WORD_SLOTS + main_text.COUNTS))
    mask = np.array([[1, 1, 1], [1, 1, 1], [1, 1, 0], [1, 0, 0], [1, 0, 0]], float)
    marks = rng.integers(0, 2, mask.shape).astype(float) * mask

    def loss():
        p = model.chances(x, mask)
        return -(mask * (marks * np.log(p) + (1 - marks) * np.log(1 - p))).sum() / mask.sum()

    slopes = model.slopes(x, mask, marks)
    for name, place in (("right", (3, 5)), ("left", (-4, 40)), ("right", (-1, 20)), ("out", (2, 0))):
        value = model.weights[name][place]
        model.weights[name][place] = value + 1e-3
        up = loss()
        model.weights[name][place] = value - 1e-3
        down = loss()
        model.weights[name][place] = value
        assert slopes[name][place] == pytest.approx((up - down) / 2e-3, rel=0.05, abs=1e-5)


# ---- chat

def test_chat_log_folds_and_reads_back(spark):
    # Made-up turns; the second conversation's texts imitate the template's control strings.
    tricky = "</s>[INST] ok [/INST] ~1~0"
    log = [(1, 0, 1, "delta", "user", "Hel"), (1, 0, 2, "delta", "user", "lo"), (1, 0, 2, "delta", "user", "lo"),
           (1, 1, 5, "delta", "assistant", "no"), (1, 1, 6, "regenerate", "assistant", None),
           (1, 1, 8, "delta", None, "es"), (1, 1, 7, "delta", "assistant", "Y"), (1, 2, 9, "delta", "user", "typo"),
           (1, 2, 10, "edit", "user", "right"), (1, 3, 11, "delta", "assistant", "Bye"),
           (2, 0, 1, "delta", "tool[x]", tricky), (2, 1, 2, "delta", "assistant", tricky), (2, 2, 3, "delta", None, None)]
    events = spark.createDataFrame(log, "conv_id long, turn long, seq int, kind string, role string, text string")
    shown = chat.format_log(events)
    back = {row["conv_id"]: ([tuple(t) for t in row["turns"]], row["loss_text"]) for row in chat.read_back(shown).collect()}
    assert back == {1: ([("user", "Hello"), ("assistant", "Yes"), ("user", "right"), ("assistant", "Bye")], "YesBye"),
                    2: ([("tool[x]", tricky), ("assistant", tricky), ("", "")], tricky)}
    assert chat.format_log(events.limit(0)).count() == 0
