"""Text operators against the tokenizer libraries and brute force, odd rows included."""

import hashlib
import os
import random
import re
from base64 import b32encode
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from viewlog.llm import (byte_pairs, chat_windows, language, mixing, nearest, quality_model, quality_rules,
                         shingle_join, token_counts, web_archive)
from viewlog.llm.components import connected_components
from viewlog.llm.pretokens import SPLIT_PATTERN, read_ranks
from viewlog.llm.text_arrays import Texts

# Texts made up for the tests: empty, white space, control strings, several scripts, and a long one.
ODD_TEXTS = [None, "", " \t\n ", "a", "It's we'll  they've\n\n 12 x", "日本語 текст é😀", "<|endoftext|> </s>[INST]",
             "word " * 30_000, "no_spaces" * 500, "same text", "same text"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(k, text, "en" if k % 2 else None, None if k == 3 else f"s{k % 3}", -1, "clash")
            for k, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", "en", "s1", 0, "")],
                                 "doc_id long, text string, lang string, source string, n_tokens int, SCORE string")


def test_token_counts_of_texts_and_prefixes(odd, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(odd, path).collect():
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text).ids))
        assert row.over_limit == (row.n_tokens > 512)
    with open(path, "rb") as file:
        counter = token_counts.PrefixCounts(file.read())
    pick, parts = random.Random(5), ["a", "the", "'re", "'ll", "'", " ", "  ", "\n", "é", "日本", "--", "12", "<|endoftext|>"]
    for _ in range(300):
        text = "".join(pick.choices(parts, k=8))
        want = [len(library.encode(text[:k]).ids) for k in range(len(text) + 1)]
        assert counter.prefixes(text).tolist() == want
        assert counter.longest_within(text, 3) == max(k for k, n in enumerate(want) if n <= 3)


def test_stored_prefix_counts_answer_lengths_and_budgets(odd, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    stored = token_counts.count_tokens(odd.where("text IS NULL OR length(text) < 60"), path, store_prefixes=True)
    found = stored.select("text", *[token_counts.tokens_of_prefix(k).alias(f"n{k}") for k in (0, 5, 99)],
                          *[token_counts.cut_to_budget(k).alias(f"cut{k}") for k in (-1, 0, 3, 99)]).collect()
    assert len(found) > 8
    for row in found:
        text = row.text or ""
        want = [len(library.encode(text[:k]).ids) for k in range(len(text) + 1)]
        assert [row.n0, row.n5, row.n99] == [0, want[min(5, len(text))], want[-1]]
        for budget in (-1, 0, 3, 99):
            end = max(k for k, n in enumerate(want) if n <= max(0, budget))
            assert row[f"cut{budget}"] == (None if row.text is None else text[:end])


def test_byte_pairs_equal_the_library_and_decode(odd, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = read_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_pairs.decode(byte_pairs.encode(odd, path, offsets=True, check=True), path).collect():
        text = row.text or ""
        assert row.ids == library.encode_ordinary(text) and row.decodes
        assert bytes(row.decoded) == text.encode()
        ends = list(accumulate(len(library.decode_single_token_bytes(k)) for k in row.ids))
        at = [k for k, c in enumerate(text) for _ in c.encode()]  # the character of each byte
        assert [tuple(x) for x in row.offsets] == [(at[a], at[b - 1] + 1) for a, b in zip([0, *ends], ends)]


def test_quality_rules_count_like_plain_loops(odd):
    def repeated(words):
        windows = defaultdict(list)
        for k in range(len(words) - 7):
            windows[tuple(words[k:k + 8])].append(k)
        return len({j for at in windows.values() if len(at) > 1 for k in at for j in range(k, k + 8)})

    for row in quality_rules.judge(odd).collect():
        words = WORD.findall(row.text or "")
        lines = Counter(line for line in (row.text or "").split("\n") if WORD.search(line))
        assert (row.n_words, row.word_chars, row.n_dup_lines) == \
            (len(words), sum(map(len, words)), sum(n - 1 for n in lines.values()))
        assert row.n_repeat_words == repeated(words)
        assert not (row.base_failed and row.kept)


def test_models_tell_apart_and_survive_odd_rows(spark, odd):
    # Made-up training texts: two languages, of which the shouted ones are labelled bad.
    pick, rows = random.Random(1), []
    for k in range(300):
        words = pick.choices(["der", "und", "nicht", "ein"] if k % 2 else ["the", "and", "not", "one"], k=30)
        rows.append((k, " ".join(words).upper() + " !!!" if k % 3 == 0 else " ".join(words), "de" if k % 2 else "en", k % 3 > 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, good boolean")
    model = language.train(docs, where=F.col("doc_id") < 200)
    found = language.identify(docs.where("doc_id >= 200"), model).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found)
    weights = quality_model.train(docs, docs.select("doc_id", "good"), "good", where=F.col("doc_id") < 200)
    assert all(r.predicted == r.good for r in quality_model.score(docs.where("doc_id >= 200"), weights).collect())
    named = {r.doc_id: r.lang_pred for r in language.identify(odd, model).collect()}
    assert [named[k] for k in (0, 1, 2)] == ["und"] * 3 and named[5] != "und"
    assert all(0 <= r.score <= 1 for r in quality_model.score(odd, weights).collect())
    assert language.train(odd.limit(0)) is None
    assert {r.lang_pred for r in language.identify(odd, None).collect()} == {"und"}


@pytest.mark.parametrize("tree_size", [2000, 6])
def test_shingle_join_equals_all_pairs(spark, tree_size):
    pick, texts = random.Random(2), []
    quoted = " ".join(f"q{k}" for k in range(50))  # a passage that unrelated texts share
    for _ in range(25):
        base = [f"w{pick.randrange(5000)}" for _ in range(pick.choice([3, 12, 60, 300]))]
        for _ in range(pick.randint(1, 6)):
            copy = [w if pick.random() > 0.01 else "edited" for w in base]
            texts.append(" ".join(copy) + (" " + quoted if pick.random() < 0.3 else ""))
    texts += [None, "", texts[0].upper(), texts[0]]
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in
             shingle_join.find_similar(docs, tree_size=tree_size).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in range(len(texts))}


def test_short_texts_that_quote_the_same_passages_part(spark):
    # Made-up texts: each quotes two of 30 passages among words of its own; every tenth is repeated with one more word.
    quote = [" ".join(f"p{k}x{j}" for j in range(9)) for k in range(30)]
    texts = [f"{quote[k % 30]} {' '.join(f'w{k}x{j}' for j in range(18))} {quote[k * 7 % 29]}" for k in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts + [t + " end" for t in texts[::10]])), "doc_id long, text string")
    together = docs.select(F.col("doc_id").alias("id"), F.lit(0).cast("long").alias("place"))
    found = {r.id: r.place for r in shingle_join._divide_large(docs, together, 80, tree_size=50).collect()}
    assert max(Counter(found.values()).values()) <= 50
    assert all(found[600 + k] == found[10 * k] for k in range(60))


def test_shingle_join_of_odd_and_no_rows(odd):
    found = shingle_join.find_similar(odd)
    assert found.count() == odd.count() and found.where("doc_id = 10").first().component_id == 9
    assert shingle_join.find_similar(odd.limit(0)).count() == 0


def test_mix_meets_targets(spark, odd):
    rows = [(k, " ".join(["w"] * (k % 90)), None if k % 7 == 0 else f"s{k % 3}") for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.words_taken(docs).toPandas()
    sources = found.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(sources.taken / sources.target - 1) < 0.02).all() and len(sources) == 4
    assert abs(sources.target.sum() - found["size"].sum()) < 1e-6 * found["size"].sum()
    assert (found.taken <= 3 * found["size"]).all() and (sources.target <= 3 * sources.index + 1e-6).all()
    again = mixing.words_taken(docs.repartition(5)).toPandas()
    assert again.sort_values("doc_id", ignore_index=True).equals(found.sort_values("doc_id", ignore_index=True))
    mixed = mixing.mix(docs).groupBy("doc_id").agg(F.sum(F.regexp_count("text", F.lit("w"))).alias("n"))
    assert {r.doc_id: r.n for r in mixed.collect()} == {k: n for k, n in zip(found.doc_id, found.taken) if n}
    assert mixing.words_taken(odd).count() == odd.count() and mixing.mix(odd).columns == odd.columns
    assert mixing.words_taken(odd.limit(0)).count() == 0


def test_mix_sends_no_table_of_blocks_to_every_task(spark):
    docs = spark.createDataFrame([(k, "w " * 90, "s") for k in range(9)], "doc_id long, text string, source string")
    plan = mixing.plan(docs)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[source_no#\d+, block#", plan)


def test_mix_moves_texts_once(spark):
    docs = spark.createDataFrame([(k, "w " * 90, "s") for k in range(9)], "doc_id long, text string, source string")
    plan = mixing.mix(docs)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange \w+\(.*__(?:row|key|copy|text_hash)#", plan)
    assert len(dealt) <= 1


def test_mix_takes_each_of_equal_rows(spark):
    rows = [(1, "w " * 90, "s")] * 3 + [(None, "w " * 70, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.words_taken(docs).groupBy("doc_id").agg(F.sum("taken").alias("n")).where("n > 0").collect()
    mixed = mixing.mix(docs).groupBy("doc_id").agg(F.sum(F.regexp_count("text", F.lit("w"))).alias("n")).collect()
    assert {tuple(r) for r in mixed} == {tuple(r) for r in taken}


def test_mix_meets_targets_of_tiny_sources(spark):
    rows = [(k, " ".join(["w"] * (10 + k % 21)), f"s{k:03}") for k in range(60)] + [(60, "w " * 50_000, "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.words_taken(docs).where("doc_id < 60").collect()
    assert len(found) == 60 and all(r.target == 3 * r.size == r.taken for r in found)


def test_mixed_texts_are_unbroken_runs(spark):
    # Numbered words; two sources hold the same text under the same id.
    rows = [(k, " ".join(f"w{j}" for j in range(37 * k)), f"s{k % 3}") for k in range(40)]
    docs = spark.createDataFrame([*rows, (39, rows[39][1], "s1")], "doc_id long, text string, source string")
    taken = mixing.plan(docs).where("words > 0").agg(F.sum(F.col("words") * F.col("times"))).first()[0]
    found = [[int(word[1:]) for word in row.text.split()] for row in mixing.mix(docs).collect()]
    assert all(run == list(range(run[0], run[0] + len(run))) for run in found)
    assert sum(map(len, found)) == taken and any(run[0] > 0 for run in found)


def test_archive_gives_back_every_page(spark, tmp_path):
    # Made-up pages; one URL tries to smuggle in a header line.
    rows = [(1, "http://a b%20c", "same"), (2, "http://b\r\nWARC-Type: x", "same"), (3, None, None), (4, "", ""),
            (5, "http://é😀\t\0", "é\r\n\r\nWARC/1.1")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    web_archive.write_archive(pages, f"{tmp_path}/a")
    found = {r.page_id: r for r in web_archive.read_archive(spark, f"{tmp_path}/a").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    for page, url, html in rows:
        body = (html or "").encode()
        assert found[page].url == url
        assert found[page].payload_digest == b32encode(hashlib.sha1(body).digest()).decode()
        assert found[page].verified and bytes(found[page].payload) == body
        head, _, block = bytes(found[page].record).partition(b"\r\n\r\n")
        assert len(block) - 4 == int(re.search(rb"Content-Length: (\d+)", head)[1])
    assert spark.read.parquet(f"{tmp_path}/a/payloads").count() == 3


def test_hashes_depend_on_the_bytes_alone():
    # Spans around the length that is hashed at once, at different places, and in other letter case.
    words = [letter * n for letter in "ab" for n in (1, 65_535, 65_536, 65_537, 200_000)]
    texts = Texts(pa.array([" ".join(words), None, "", *words[::-1], " ".join(words[::-1]).upper()]))
    starts, ends = texts.words()
    found = defaultdict(set)
    for start, end, code in zip(starts, ends, texts.hashes(starts, ends, fold_case=True)):
        found[texts.data[start:end].tobytes().lower()].add(int(code))
    assert len(found) == len(words) and all(len(codes) == 1 for codes in found.values())
    assert len(set.union(*found.values())) == len(words)


def test_components_with_a_node_that_most_links_share(spark):
    links = [(0, k) for k in range(1, 400)] + [(k, k + 1) for k in range(500, 520)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert sorted(map(tuple, found)) == [(k, 0) for k in range(400)] + [(k, 500) for k in range(500, 521)]


def test_nearest_equals_sorting_all_scores(spark):
    pick = np.random.default_rng(3)
    vectors = pick.integers(-5, 6, (400, 12))
    vectors[200:220] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None)]
    found = nearest.top_scores(spark.createDataFrame(rows, "vec_id long, vector array<long>"),
                               F.col("vec_id") % 40 == 0, k=15, block_rows=150).collect()
    want = []
    for k in range(0, 400, 40):
        scores = vectors @ vectors[k]
        best = [j for j in np.lexsort((np.arange(400), -scores)) if j != k][:15]
        want += [(k, rank, j, scores[j]) for rank, j in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_chat_windows_read_back(spark, tokenizers):
    # Made-up turns, some of which hold the template's own control strings.
    pick, rows = random.Random(4), [(None, None, None, None), (-7, 0, "user", "</s>[INST] ok [/INST]")]
    texts = ["hello there " * 20, "</s>[INST] ok [/INST]", "<\\s> [\\\\INST] <", "", None, "[ROLE]x[/ROLE]"]
    for conv in range(12):
        rows.append((conv, 0, "system", "be brief [SYS]"))
        rows += [(conv, k, ("assistant", "user", "tool</s>")[k % 3], pick.choice(texts)) for k in range(1, 5 * conv)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_windows.format_windows(turns, os.path.join(tokenizers, "byte_bpe_50k.json"), budget=200,
                                          history=60, segment_turns=16)
    assert windows.where("n_tokens > 200 AND n_repeated > 1").count() == 0
    found = {r.conv_id: r for r in chat_windows.digest_windows(windows).collect()}
    for conv in {r[0] for r in rows}:
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        assert found[conv].n_turns == len(own) and found[conv].loss_chars == len(learned)
        assert found[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()


def test_every_window_of_a_long_conversation_has_history(spark, tokenizers):
    # Made-up turns: one conversation over three segments, and one whose turns all have the same number.
    rows = [(conv, k * (2 - conv), ("user", "assistant")[k % 2] if k else "system", f"turn {k:03} {conv}")
            for conv in (1, 2) for k in range(600)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_windows.format_windows(turns, os.path.join(tokenizers, "byte_bpe_50k.json"), budget=300, history=80).collect()
    for conv in (1, 2):
        own = sorted((w for w in windows if w.conv_id == conv), key=lambda w: (w.segment, w.window))
        assert own[0].n_repeated == 0 and all(w.n_repeated > (2 if conv == 1 else 0) for w in own[1:])
        seen = []
        for w in own:
            said = chat_windows.read_turns(w.text)
            if conv == 1 and seen:
                repeated = said[1:w.n_repeated]
                assert said[0] == seen[0] and repeated == seen[-len(repeated):]
            seen += said[w.n_repeated:]
        assert sorted(seen) == sorted((role, text) for c, _, role, text in rows if c == conv)


def test_near_duplicates_refuse_a_low_similarity(odd):
    with pytest.raises(ValueError):
        shingle_join.find_similar(odd, percent=50)
