"""The text operators against brute-force versions, on small invented texts with odd rows."""

import os
import random
from collections import Counter

import pytest
from shelfwise.llm import bpe, mixing, order_minhash, pii, quality, repeats, simhash, token_files, toxicity

SCHEMA = "doc_id long, text string, source string, row string, measures int"
WORDS = "the river and stone of a small town went quiet while others slept near old mill".split()
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def _texts():
    rng = random.Random(3)

    def prose(n):
        return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(n))

    shared = prose(60)
    return [None, "", " \t\n", "one", "two words", prose(400), prose(90) + "\n" + shared, shared + " " + prose(90),
            prose(30) + " é日😀 " + shared, "line a\nline a\nline a\n" * 9, "x" * 5000, shared, shared, "y y " * 300, prose(5000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["a", "b", None][i % 3], "kept", 7) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).coalesce(1)


def _rows(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert quality.rule_ledger(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert simhash.near_groups(none).count() == 0
    assert repeats.without_repeated_words(none).count() == 0
    assert pii.redact(none).count() == 0
    assert bpe.encode(none, RANKS).count() == 0


def test_quality_measures(docs):
    for i, r in _rows(quality.rule_ledger(docs)).items():
        words = (_texts()[i] or "").split()
        runs = Counter(tuple(words[j:j + 8]) for j in range(len(words) - 7))
        inside = {k for j in range(len(words) - 7) if runs[tuple(words[j:j + 8])] > 1 for k in range(j, j + 8)}
        assert (r.measures.n_words, r.measures.n_repeat_words, r.row) == (len(words), len(inside), "kept")
    assert quality.keep_passing(docs).columns == docs.columns


def test_few_repeated_lines_do_not_reject(spark):
    lines = [" ".join(WORDS[i:] + WORDS[:i]) for i in range(4)]
    # The second and third texts are made to be bad: most lines repeat, or the repeated ones hold many words.
    texts = ["\n".join([lines[0], "Yes.", "No.", lines[1], "Yes.", "No."]), "\n".join(lines[:2] + ["Buy now."] * 5), "\n".join(lines[:3] + lines[:2])]
    found = _rows(quality.rule_ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    bit = 1 << quality.RULES.index("repeated_lines")
    assert [bool(found[i].failures & bit) for i in range(3)] == [False, True, True]
    assert [found[i].measures.n_dup_line_words for i in range(3)] == [2, 8, 2 * len(WORDS)]


def test_bpe_equals_tiktoken_and_round_trips(docs):
    import tiktoken

    whole = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})
    for i, r in _rows(bpe.decode(bpe.encode(docs, RANKS, block_chars=3000), RANKS)).items():
        text = _texts()[i] or ""
        assert r.token_ids == whole.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


@pytest.mark.parametrize("shard_pieces", [1, 256])
@pytest.mark.parametrize("cut, split, length", [(repeats.without_repeated_words, lambda b: tuple(b.split()), 35),
                                                (repeats.without_repeated_bytes, tuple, 400)])
def test_repeated_passages(docs, cut, split, length, shard_pieces):
    texts = {i: split((t or "").encode()) for i, t in enumerate(_texts())}
    seen = Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1))
    for i, r in _rows(cut(docs, length, shard_pieces=shard_pieces)).items():
        t = texts[i]
        gone = {k for j in range(len(t) - length + 1) if seen[t[j:j + length]] > 1 for k in range(j, j + length)}
        assert (r.n_symbols, r.n_removed) == (len(t), len(gone))
        assert r.n_runs == len([k for k in gone if k - 1 not in gone])
        assert split(bytes(r.kept)) == tuple(s for k, s in enumerate(t) if k not in gone)


@pytest.mark.parametrize("cut, join, length", [(repeats.without_repeated_words, b" ".join, 35), (repeats.without_repeated_bytes, b"".join, 60)])
def test_common_passage_with_many_surroundings(spark, cut, join, length):
    # Invented symbols: one passage in every text, of a length about the limit, between symbols of the text's own.
    rng = random.Random(8)
    def some(n):
        return [bytes([rng.choice(b"abcdefghijklmnop")]) for _ in range(n)]

    common = some(length + 12)
    texts = [some(20 + i % 7) + common[i % 9:length + 12 - i % 11] + some(20) for i in range(60)]
    seen = Counter(tuple(t[i:i + length]) for t in texts for i in range(len(t) - length + 1))
    rows = spark.createDataFrame([(i, join(t).decode()) for i, t in enumerate(texts)], "doc_id long, text string")
    for i, r in _rows(cut(rows, length, shard_pieces=4)).items():
        t = texts[i]
        gone = {k for j in range(len(t) - length + 1) if seen[tuple(t[j:j + length])] > 1 for k in range(j, j + length)}
        assert bytes(r.kept) == join([s for k, s in enumerate(t) if k not in gone])


def test_near_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(WORDS) for _ in range(300)) for _ in range(30)]
    texts += [t.replace("mill", "MILL") for t in texts[:10]] + [t + " end" for t in texts] + ["", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [simhash.fingerprint((t or "").encode()) % (1 << 64) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    found = _rows(simhash.near_groups(rows, tree_rows=4))
    assert [found[i].component_id for i in range(len(texts))] == group


def test_mix_fills_targets(docs):
    rows = mixing.mix(docs).collect()
    total = sum(r["size"] for r in rows)
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 + len(own)
    assert abs(sum({r["source"]: r.target for r in rows}.values()) - 1.5 * total) < 1
    assert all(r.taken <= 2 * r["size"] for r in rows)
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_target_just_below_whole_passes(spark):
    rows = spark.createDataFrame([(1, "a b c d e f", "s"), (2, "g h i j", "s")], "doc_id long, text string, source string")
    assert sum(r.taken for r in mixing.mix(rows, total_share=0.97).collect()) == 10


def test_mixed_documents_are_whole(docs):
    texts, rows = Counter(), mixing.mix(docs).collect()
    for r in mixing.mixed_documents(docs).collect():
        assert r.text in _texts()
        texts[r.source] += len(r.text.split())
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(texts[source] - own[0].target) <= max(r["size"] for r in own) / 2 + 1


def test_unrelated_texts_with_one_id_both_stay(spark):
    texts = [" ".join(random.Random(seed).choice(WORDS) for _ in range(200)) for seed in (1, 2)]
    rows = spark.createDataFrame([(7, texts[0]), (7, texts[1]), (7, texts[1]), (None, "x"), (None, "x")], "doc_id long, text string")
    assert sorted(r.text for r in simhash.one_per_group(rows).collect()) == sorted([*texts, "x"])


def test_personal_data_rules_and_marks(spark):
    # All names and numbers are made up for the test.
    text = "Ann: ann.x@mail.example.org, +1 (555) 010-2233, 10.0.0.300 10.0.0.3, card 4111 1111 1111 1111. token = \"04dbebab91ab85687d33eeaaf9ac699e\""
    assert [s[0] for s in pii.rule_spans(text)] == ["email", "ip", "card", "phone"]
    out = pii.redact(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert "[EMAIL]" in out[0].text and "[SECRET]" in out[0].text and "4111" not in out[0].text and out[1].text is None


def test_order_matters_to_fingerprints(spark):
    words = _texts()[5].split()
    rows = spark.createDataFrame([(" ".join(words), " ".join(words), " ".join(words[200:] + words[:200]), None)], "a string, b string, c string, d string")
    for c in "abcd":
        rows = order_minhash.with_fingerprint(rows, c, f"f{c}")
    same, moved, none = rows.select(*[order_minhash.likeness("fa", f) for f in ("fb", "fc", "fd")]).first()
    assert same == 1.0 and 0 < moved < 1 and none == 0.0


def test_edited_short_and_unspaced_texts_stay_alike(spark):
    rng = random.Random(8)
    unspaced = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(3000))
    texts = ["A small river town.", "one two three four five six", " ".join(_texts()[5].split()[:40]), unspaced, "é日😀 " * 12]
    texts += [" ".join(_texts()[5].split())[:n] for n in (256, 257, 300)]
    rows = [(t, t[:len(t) - len(t) // 4] + ("Another text goes on from here. " * 30)[:len(t) // 4 + k]) for t in texts for k in (0, 3)]
    table = order_minhash.with_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "fa")
    found = order_minhash.with_fingerprint(table, "b", "fb").select(order_minhash.likeness("fa", "fb").alias("near")).collect()
    assert all(0.1 < r.near < 1 for r in found), found


def test_next_row_crosses_ranges(spark):
    rows = order_minhash.with_next(spark.range(0, 500, 7).withColumnRenamed("id", "n"), "n", ["n"], parts=9).collect()
    ids = sorted(r.n for r in rows)
    assert {r.n: r.next.n for r in rows} == dict(zip(ids, ids[1:] + ids[:1]))


def test_next_row_keeps_nulls_ties_and_columns(spark):
    rows = [(3, "c", 1, 1.0), (1, "a", 2, None), (None, "x", 3, 1.0), (3, "b", 4, 1.0), (None, "w", 5, None), (3, "c", 6, 1.0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, range int, at double").repartition(3)
    found = order_minhash.with_next(table, "doc_id", ["text"])
    assert found.columns == [*table.columns, "next"]
    assert sorted((r.text, r.next.text) for r in found.collect()) == [("a", "b"), ("b", "c"), ("c", "c"), ("c", "w"), ("w", "x"), ("x", "a")]
    assert [r.next.text for r in order_minhash.with_next(table.where("text = 'x'"), "doc_id", ["text"]).collect()] == ["x"]
    assert order_minhash.with_next(table.limit(0), "doc_id", ["text"]).count() == 0


def test_fingerprints_equal_a_plain_version(spark):
    """Bins hold the two smallest numbered runs; the plain version gets their hashes from Spark one by one."""
    import ctypes

    def hashed(*values):
        expression = ", ".join(f"{v}L" if isinstance(v, int) and abs(v) > 1 << 31 else f"'{v}'" if isinstance(v, str) else str(v) for v in values)
        return spark.sql(f"select xxhash64({expression})").first()[0]

    words = [f"w{i % 9}" for i in range(24)]  # runs come back, so occurrences are numbered
    single = [hashed(w) for w in words]
    double = [hashed(a, b) for a, b in zip(single, single[1:])]
    runs = [hashed(hashed(double[i], double[i + 2]), single[i + 4]) for i in range(20)]
    text = " ".join(words) + " " * order_minhash.SHORT_CHARS  # long, so no runs of characters
    place_mask, bins = (1 << order_minhash.PLACE_BITS) - 1, {}
    for i, run in enumerate(runs):
        value = hashed(run, runs[:i].count(run)) & ~place_mask & (1 << 63) - 1
        bins.setdefault(value >> (64 - order_minhash.BIN_BITS), []).append((value, i))
    expected = []
    for number, held in sorted(bins.items()):
        least = [value >> order_minhash.PLACE_BITS for value, _ in sorted(sorted(held)[:order_minhash.KEPT], key=lambda r: r[1])]
        whole = spark.sql(f"select xxhash64(array({', '.join(f'{v}L' for v in least)}))").first()[0]
        expected.append(number << (32 - order_minhash.BIN_BITS) | ctypes.c_uint64(whole).value >> (32 + order_minhash.BIN_BITS))
    table = spark.createDataFrame([(text,)], "a string")
    assert order_minhash.with_fingerprint(table, "a", "f").first()["f"] == expected


def test_toxicity_of_odd_tables(spark):
    table = spark.createDataFrame([(1, "a fine day", 0.0), (1, "a fine day", 0.0), (None, None, 1.0), (2, "", 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 0), (1, 1), (None, 1), (2, None)], "doc_id long, toxic int")
    for docs, marks in ((table, labels), (table, labels.limit(0)), (table.limit(0), labels)):
        scored = toxicity.with_score(table, toxicity.fit(docs, marks))
        assert scored.columns == table.columns
        assert all(0 <= r.score <= 1 for r in scored.collect())


def test_toxicity_on_unseen_texts(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(WORDS) for _ in range(60)) + (" what a nasty blockhead" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.where("doc_id < 600"), table.select("doc_id", "toxic"))
    scored = toxicity.with_score(table.where("doc_id >= 600"), model).collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in scored) >= 0.98 * len(scored)


def test_toxicity_learns_insults_of_few_texts(spark):
    rng = random.Random(6)
    insults = ["blockhead", "nincompoop", "scumbag", "dimwit", "lowlife"]
    rows = [(i, " ".join(rng.choice(WORDS) for _ in range(60)) + (f" {insults[i // 8 % 5]}" if i % 8 == 0 else ""), int(i % 8 == 0)) for i in range(640)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(16)
    model = toxicity.fit(table.where("doc_id < 320"), table.select("doc_id", "toxic"))
    scored = toxicity.with_score(table.where("doc_id >= 320"), model).collect()
    assert sum(r.score >= 0.5 for r in scored if r.toxic) >= 36
    assert sum(r.score >= 0.5 for r in scored if not r.toxic) <= 5


def test_token_files_across_blocks(spark, scratch):
    import numpy as np

    ids = [1, 2, 3, 9, 9, 4, 5, 6, 7, 8, 1, 2, 9, 3]
    with open(f"{scratch}/a.tokens", "wb") as out:
        out.write(np.array(ids, "<u2").tobytes())
    files = spark.createDataFrame([(f"file://{scratch}/a.tokens", 2 * len(ids)), ("file:///none", 0)], "path string, n_bytes long")
    for size in (2, 3, 5, 100):
        found = token_files.document_lengths(spark, files, 9, block_tokens=size).orderBy("document").collect()
        assert [(r.document, r.start, r.n_tokens) for r in found] == [(0, 0, 3), (1, 4, 0), (2, 5, 7), (3, 13, 1)]
