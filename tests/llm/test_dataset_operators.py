"""Fill-in-middle, Merkle manifest and decontamination against plain Python versions, on made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from callboard.llm import decontamination, fill_in_middle, merkle

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PASSAGE = "Which river runs past the old mill and under the stone bridge near Ély?"
TEXTS = [None, "", "one", "no marker here", "a <M> marker of its own", "é日本 𝄞 " * 40, "x " * 3000, PASSAGE,
         f"Intro. {PASSAGE.upper()} Outro.", f"{PASSAGE} {PASSAGE}", "which river runs past the old mill", PASSAGE]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def documents(spark, texts=TEXTS):
    rows = [(i, t, [None, "en", "", "fr"][i % 4], f"s{i % 3}" if i % 5 else None, None if t is None else len(t))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    items = spark.createDataFrame([(10, PASSAGE), (9, PASSAGE), (11, "old mill"), (12, None), (13, "?!"),
                                   (14, "words that no document has")], "item_id long, text string")
    for name, docs in (("full", documents(spark)), ("empty", documents(spark, []))):
        docs.write.parquet(f"{path}/{name}/documents.parquet")
        items.where(F.lit(name == "full")).write.parquet(f"{path}/{name}/benchmark.parquet")
    return path


# Fill-in-middle

def plainly_rearranged(key, text):
    draws = [int(sha(f"1:{key}")[8 * i:8 * i + 8], 16) for i in range(4)]
    first, second = sorted(d % (len(text) + 1) for d in draws[:2])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return "plain", None, None, text
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < 20:
        return "spm", first, second - first, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", first, second - first, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_cuts_and_restores_texts(spark, folder):
    rows = fill_in_middle.fill_in_middle_report(spark, f"{folder}/full").collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        form, prefix, middle, output = plainly_rearranged(row.doc_id, text)
        assert tuple(row)[1:] == (len(text), form, prefix, middle, sha(output), sha(text))
    assert fill_in_middle.fill_in_middle_report(spark, f"{folder}/empty").collect() == []


def test_rearranged_texts_keep_other_columns(spark):
    docs = documents(spark).withColumn("fim", F.lit("kept")).withColumn("plan", F.lit(1))
    out = fill_in_middle.rearranged_texts(docs)
    assert out.columns == docs.columns
    for row in out.collect():
        wanted = TEXTS[row.doc_id]
        assert row.fim == "kept" and row.text == (wanted and plainly_rearranged(row.doc_id, wanted)[3])


def test_frames_are_cut_anywhere(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "FRAME_CHARS", 7)
    text = "é𝄞 many short frames of one text"
    frames = fill_in_middle.frames_of(text)
    assert len(frames) == 5 and frames[-1][0] == len(text)
    for first in range(len(text) + 1):
        for second in range(first, len(text) + 1):
            for form in ("psm", "spm"):
                moved = fill_in_middle.rearranged(frames, form, first, second)
                assert fill_in_middle.sha256_of(fill_in_middle.restored(moved, form)) == sha(text)
                assert moved[-1][0] == len(text) + 9
    # Frames that no cut touches move as they are.
    assert {data for _, data in frames[1:4]} <= {data for _, data in fill_in_middle.rearranged(frames, "psm", 3, 30)}


# Merkle manifest

def plain_tree(nodes):
    """The root of a list of nodes, and for each node its siblings up to the root."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 2 * 2
            siblings[i] += [n for k, n in enumerate(nodes[run:run + 2], run) if k != place]
            at[i] = place // 2
        nodes = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


def plain_manifest(rows):
    def spelled(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    parts = {}
    for r in rows:
        leaf = sha("".join(map(spelled, (r.doc_id, r.source, r.lang, r.n_chars, r.text))))
        parts.setdefault(r.lang, []).append((r.doc_id, leaf))
    order = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([leaf for _, leaf in sorted(parts[lang])]) for lang in order}
    root, above = plain_tree([trees[lang][0] for lang in order])
    return {key: (leaf, trees[lang][0], root, sha("".join(own + last)))
            for lang, last in zip(order, above) for (key, leaf), own in zip(sorted(parts[lang]), trees[lang][1])}


def test_manifest_proves_documents_and_finds_changes(spark, folder):
    rows = merkle.manifest_report(spark, f"{folder}/full").collect()
    wanted = plain_manifest(documents(spark).collect())
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in rows} == wanted
    changed = {r.doc_id for r in documents(spark).where("crc32(string(doc_id)) % 7 = 0 and n_chars is not null").collect()}
    assert changed and {r.doc_id for r in rows if not r.verified} == changed
    assert merkle.manifest_report(spark, f"{folder}/empty").collect() == []


def test_blocks_of_any_size_give_one_tree(spark):
    docs = documents(spark, [f"text {i}" for i in range(45)]).withColumn("root", F.lit("kept"))
    leaves = docs.withColumn("leaf", merkle.leaf_of(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text"))))
    found = merkle.manifest(leaves.drop("text"), block=2).withColumn("folded", merkle.folded(F.col("leaf"), F.col("witness")))
    wanted = plain_manifest(docs.collect())
    for r in found.collect():
        assert (r.leaf, r.subroot, r._root) == wanted[r.doc_id][:3] and r.folded == r._root and r.root == "kept"


def test_repeated_and_null_keys_are_leaves_of_their_own(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "b"), (1, "a"), (1, "a"), (1, "b")], "doc_id long, text string")
    leaves = docs.select("doc_id", F.lit(None).cast("string").alias("lang"), merkle.leaf_of(F.col("doc_id"), F.col("text")).alias("leaf"))
    rows = merkle.manifest(leaves).withColumn("ok", merkle.folded(F.col("leaf"), F.col("witness")) == F.col("root")).collect()
    assert len(rows) == 5 and all(r.ok for r in rows) and len({r.root for r in rows}) == 1


# Decontamination

def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_hits(texts, items):
    """Words, hit words and quoted items of each text, by comparing all windows."""
    windows = {}
    for item, text in items:
        of = words(text)
        n = min(10, len(of))
        for i in range(len(of) - n + 1 if n else 0):
            windows.setdefault(tuple(of[i:i + n]), set()).add(item)
    found = []
    for text in texts:
        of, hit, quoted = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(of) - n + 1):
                if items_there := windows.get(tuple(of[i:i + n])):
                    hit |= set(range(i, i + n))
                    quoted |= items_there
        found.append((len(of), len(hit), sorted(quoted)))
    return found


def test_benchmark_report_matches_a_comparison_of_all_windows(spark, folder):
    items = [(str(r.item_id), r.text) for r in spark.read.parquet(f"{folder}/full/benchmark.parquet").collect()]
    wanted = plain_hits(TEXTS, items)
    rows = decontamination.benchmark_report(spark, f"{folder}/full").collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        n, hit, quoted = wanted[r.doc_id]
        assert tuple(r)[1:] == (n, hit, len(quoted), sha(",".join(quoted)), hit > 0)
    assert wanted[7][2] == ["10", "11", "9"] and wanted[10][2] == ["11"]
    assert decontamination.benchmark_report(spark, f"{folder}/empty").collect() == []


def test_random_texts_match_a_comparison_of_all_windows():
    random.seed(7)
    for _ in range(150):
        alphabet = ["a", "B", "é", "7", "off"][:random.randint(1, 5)]

        def text(n):
            return random.choice([" ", "-", "\n"]).join(random.choice(alphabet) for _ in range(n))
        items = [(str(i), text(random.choice([0, 1, 3, 9, 10, 11, 30]))) for i in range(random.randint(0, 6))]
        texts = [None, ""] + [text(random.choice([0, 1, 5, 20, 100])) for _ in range(8)]
        found = decontamination.Items([i for i, _ in items], [t.encode() for _, t in items]) \
            .hits([None if t is None else t.encode() for t in texts], []).to_pylist()
        assert [(f["n_words"], sum(s["length"] for s in f["spans"]), f["items"]) for f in found] == plain_hits(texts, items)


def test_suffix_array_is_sorted():
    random.seed(3)
    for highest in (2, 10 ** 6, 10 ** 15):
        texts = [np.array([random.randint(0, 2) for _ in range(n)], np.int64) for n in (0, 1, 50, 50, 200)]
        shard = decontamination.Passages.of(texts + [texts[-1]])
        left = shard.stretches()
        suffixes = [tuple(shard.words[at:at + left[at]]) for at in decontamination.suffix_array(shard, highest)]
        assert suffixes == sorted(suffixes) and len(suffixes) == np.count_nonzero(shard.words)


def test_parts_of_a_benchmark_add_up(spark, folder, monkeypatch):
    docs, items = (spark.read.parquet(f"{folder}/full/{t}.parquet") for t in ("documents", "benchmark"))
    docs = docs.withColumn("hits", F.lit("kept"))
    found = decontamination.with_benchmark_hits(docs, items, into="found").select("doc_id", "found.spans", "found.items")
    whole = found.orderBy("doc_id").collect()
    monkeypatch.setattr(decontamination, "PART_BYTES", 60)
    parts = decontamination.with_benchmark_hits(docs, items, into="found").select("doc_id", "found.spans", "found.items")
    assert parts.orderBy("doc_id").collect() == whole
    clean = decontamination.without_quoting_documents(docs, items)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in whole if not r["items"]}


def test_longest_matches_name_the_place(spark, folder):
    docs, items = (spark.read.parquet(f"{folder}/full/{t}.parquet") for t in ("documents", "benchmark"))
    found = {r.item: r for r in decontamination.longest_matches(docs, items).collect()}
    assert set(found) == {"9", "10", "11"}
    assert (found["9"].item_start, found["9"].length) == (0, len(words(PASSAGE)))
    assert words(TEXTS[found["11"].doc_id])[found["11"].start:][:2] == ["old", "mill"]
