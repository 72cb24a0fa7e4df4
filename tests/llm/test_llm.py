"""Text operators against plain Python versions, on small made-up texts."""

import collections
import hashlib
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from callboard.llm import (byte_bpe, chat_format, exact_search, mixing, personal_data, quality_classifier,
                           quality_rules, sharding, simhash, token_counts)

DOCS = "doc_id long, text string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SENTENCE = "the quick brown fox jumps over the lazy dog near the old river bank and rests"

# Made-up texts; addresses, numbers and the account are invented or published test values.
TEXTS = [
    None, "", " \n\t ", "one", "a b c d e a b c d e f", SENTENCE, SENTENCE, SENTENCE + " today",
    "line one is here\nline one is here\n\nother", "x " * 3000, "é日本 𝄞 " * 40, "#$% *** <b> & | the",
    "mail a.b@example.com_c@example.org, a@b@c.de now", "host 10.0.0.1.2 or 300.1.1.1.1.1.1 or 001.2.3.255",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 12345678901234567890123",
    "call +1 (017) 555-7713 or +12 34", "account DE89 3704 0044 0532 0130 00 here",
    "9" * 5000, "a@" + "b." * 3000 + "c", "+1" + " " * 3000,
]


def documents(spark, texts=TEXTS):
    rows = [(i, t, None if i % 5 == 4 else f"s{i % 5}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    documents(spark).write.parquet(f"{path}/documents.parquet")
    documents(spark, []).write.parquet(f"{path}/empty/documents.parquet")
    return path


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN_KINDS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]


def plain_spans(text):
    return sorted((m.start(), rank, m.end(), kind) for rank, (kind, pattern, valid) in enumerate(PLAIN_KINDS)
                  for m in re.finditer(pattern, text) if valid(m.group()))


def test_personal_data_finds_the_spans_of_plain_patterns(spark, folder):
    rows = personal_data.personal_data_report(spark, folder).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        wanted = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in plain_spans(TEXTS[row.doc_id] or ""))
        assert row.base_sha256 == sha(wanted), (TEXTS[row.doc_id][:80], row.spans, wanted)
    assert "iban:8:35" in {s for r in rows for s in r.spans.split(",")}


def test_masks_and_masked_speech_grow_with_the_text(spark):
    # Made-up addresses and turns, enough for several blocks.
    text = "".join(f"mail a{i}@example.com, account DE89 3704 0044 0532 0130 00 or é. " for i in range(700))
    row = personal_data.mask_personal_data(documents(spark, [text])).first()
    assert row.text == "mail <EMAIL>, account <IBAN> or é. " * 700
    turns = [(1, i, "user" if i % 3 else "assistant", f"é<|{i}") for i in range(1500)]
    formatted = chat_format.format_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    row = chat_format.conversation_digests(formatted).first()
    assert row.loss_sha256 == sha("".join(t[3] for t in turns if t[2] == "assistant")) and row.n_turns == 1500


def test_mixing_does_not_move_texts(spark, folder):
    plan = mixing.with_copies(documents(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan


def test_masking_leaves_clean_texts_and_hides_the_rest(spark):
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(documents(spark)).collect()}
    assert masked[0] is None and masked[5] == SENTENCE
    assert masked[15] == "call <PHONE> or +12 34"


@pytest.mark.parametrize("before", ['"api_key": "', "token: '", 'password="'])
def test_secrets_are_masked_after_colons_and_equals_signs(spark, before):
    # A made-up secret.
    docs = documents(spark, [before + "0a1b2c3d4e5f60718293a4b5c6d7e8f9" + before[-1]])
    assert personal_data.mask_personal_data(docs).first().text == before + "<SECRET>" + before[-1]


def test_account_numbers_end_where_their_country_says(spark):
    # Published example numbers in made-up surroundings.
    texts = {
        "ES91 2100 0418 4502 0005 1332 EUR": "<IBAN> EUR", "BE68 5390 0754 7034 BIC": "<IBAN> BIC",
        "BE68539007547034 12 NO93 8601 1117 947": "<IBAN> 12 <IBAN>", "DE89370400440532013000BIC": "<IBAN>BIC",
        "BE68 5390 0754 7034 ES91 2100 0418 4502 0005 1332": "<IBAN> <IBAN>",
        "SE12 ES91 2100 0418 4502 0005 1332": "SE12 <IBAN>", "ZZ12 BE68 5390 0754 7034 EUR": "ZZ12 <IBAN> EUR",
        "BE68 5390 0754 7035 EUR": "BE68 5390 0754 7035 EUR", "MT84 MALT 0110 0001 2345 MTLC AST0 01S A": "<IBAN> A"}
    masked = personal_data.mask_personal_data(documents(spark, list(texts))).collect()
    assert [r.text for r in sorted(masked, key=lambda r: r.doc_id)] == list(texts.values())


def test_quality_counts(spark, folder):
    for row in quality_rules.quality_report(spark, folder).collect():
        text = TEXTS[row.doc_id] or ""
        words = WORD.findall(text)
        runs = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered)), text[:80]
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (row.kept and row.base_failed)


def test_chat_format_reads_back(spark):
    # Made-up turns: markers inside texts, adjacent turns of one role, nulls and ties.
    turns = [(1, 0, "user", "<|end|>\n<|turn|>x<|text|>"), (1, 1, "assistant", "a\\<|more|>"), (1, 2, "assistant", None),
             (1, 3, "assistant", "<\\|\\"), (2, None, None, "last"), (2, 5, "assistant", "same"), (2, 5, "assistant", "same")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1))
    formatted = chat_format.format_conversations(df)
    got = {r.conv_id: r for r in chat_format.conversation_digests(formatted).collect()}
    for conv in (1, 2):
        rows = sorted((r for r in turns if r[0] == conv), key=lambda r: (r[1] is None, r[1] or 0))
        learned = "".join(t or "" for _, _, role, t in rows if role == "assistant")
        assert got[conv].turns_sha256 == sha("".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in rows))
        assert (got[conv].n_turns, got[conv].loss_chars, got[conv].loss_sha256) == (len(rows), len(learned), sha(learned))
    assert formatted.where("conv_id = 1").first().formatted.count("<|turn|>") == 2


def test_tokens_and_their_counts(spark, folder):
    encoding = byte_bpe.encoding_of(byte_bpe.read_ranks(byte_bpe.rank_path()))
    whole = {i: encoding.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    for row in byte_bpe.token_digests(spark, folder).collect():
        assert row.ids_sha256 == sha(",".join(map(str, whole[row.doc_id])))
        assert row.decoded_sha256 == sha(TEXTS[row.doc_id] or "")
    counts = collections.Counter()
    for row in token_counts.section_token_counts(spark, folder).collect():
        counts[row.doc_id] += row.n_tokens
    assert all(counts[i] == len(ids) for i, ids in whole.items())


def test_long_texts_encode_like_whole_ones():
    encoding = byte_bpe.encoding_of(byte_bpe.read_ranks(byte_bpe.rank_path()))
    for text in [SENTENCE * 2000, "ab  \n c　" * 20_000, "x" * 120_000, "a" + " " * 30_000 + "b" + "\n" * 40_000]:
        assert byte_bpe.encode_text(encoding, text) == encoding.encode_ordinary(text)
    endless = " " * 1_000_000
    assert encoding.decode(byte_bpe.encode_text(encoding, endless + "a")) == endless + "a"


def test_tokens_across_a_boundary_go_to_their_first_character():
    assert list(token_counts.tokens_per_section(np.array([0, 4, 4, 9]), np.array([0, 3, 4, 8, 9]))) == [2, 0, 2, 1]


def plain_groups(prints):
    """Smallest id reachable over pairs that differ in two bits or fewer."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if group[a] != group[b] and (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_links_find_all_near_fingerprints(spark):
    # A crowded neighbourhood, a chain with steps of two bits, and random numbers.
    rng = np.random.default_rng(5)
    base = 0x0F0F_3333_5555_1234
    prints = {base ^ (1 << a) ^ (1 << b) for a in range(14) for b in range(a, 14)}
    prints |= {(1 << (2 * i)) - 1 for i in range(32)} | {int(x) for x in rng.integers(0, 1 << 63, 300)}
    prints = dict(enumerate(sorted(prints)))
    df = spark.createDataFrame([(simhash.signed(p),) for p in prints.values()], "fingerprint long")
    labels = {r.node: r.label for r in simhash.connected_components(simhash.links_between(df)).collect()}
    wanted = plain_groups(prints)
    found = collections.defaultdict(set)
    for i, p in prints.items():
        found[labels.get(simhash.signed(p), ("alone", i))].add(i)
    groups = collections.defaultdict(set)
    for i, g in wanted.items():
        groups[g].add(i)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, groups.values()))


def test_near_duplicates_and_the_one_that_stays(spark):
    docs = documents(spark).withColumn("fingerprint", F.lit("x"))
    docs = docs.union(docs.where("doc_id = 5")).union(docs.where("doc_id = 9").withColumn("doc_id", F.lit(None)))
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups[5] == groups[6] == 5 and groups[0] == groups[1] == groups[2] == 0
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(set(groups.values()) - {None}) and ids.count(None) == 1


def test_groups_that_share_their_smallest_id_keep_a_document_each(spark):
    other = "seven grey whales sing below the cold northern ice while small boats wait"
    rows = [(1, SENTENCE), (1, other), (1, other), (2, SENTENCE), (3, other), (1, "alone")]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted([(1, SENTENCE), (1, other), (1, "alone")])


@pytest.mark.parametrize("repeats", [1, 40])
def test_search_matches_sorting_all_scores(spark, repeats):
    rng = np.random.default_rng(1)
    vectors = [[0.5, -0.25, 0.0]] * repeats + rng.normal(size=(60, 3)).round(1).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900, None), (800, [1.0, None, 2.0]), (700, [float("nan"), 1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    weights = np.floor(1024 * np.array(vectors, np.float32).astype(np.float64)).astype(int)
    wanted = []
    for q in range(0, len(vectors), 20):
        best = sorted((-int(weights[q] @ w), i) for i, w in enumerate(weights) if i != q)[:10]
        wanted += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    got = exact_search.top_matches(df, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == wanted


def test_classifier_tells_shouting_from_prose(spark):
    # Made-up labels: prose is good, the same words in capitals with symbols are not.
    words = SENTENCE.split()
    texts = [" ".join(words[i % 7:] * (1 + i % 4)) for i in range(200)]
    docs = documents(spark, [t.upper().replace(" ", " ## ") if i % 3 == 0 else t for i, t in enumerate(texts)])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    rows = quality_classifier.scored_documents(docs, labels).collect()
    assert any(r.held_out for r in rows) and all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == int(r.doc_id % 3 > 0) for r in rows if r.held_out)


def plain_targets(sizes, weights, most=3.0):
    left, open_sources, targets = float(sum(sizes.values())), set(sizes), {}
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if level * weights[s] > most * sizes[s]]
        if not full:
            return targets | {s: level * weights[s] for s in open_sources}
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
            open_sources.discard(s)
    return targets


def test_mix_fills_sources_to_their_targets(spark):
    sizes = {"a": 4000, "b": 10, "c": 300, None: 5}
    rows = [(f"{s}{i}", "w " * 5, s) for s, n in sizes.items() for i in range(n // 5)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string").withColumn("mix", F.lit(0))
    mixed = mixing.with_copies(docs, into="taken").select("source", "taken.*").collect()
    targets = plain_targets(sizes, dict(zip(["a", "b", "c", None], [1, 2, 3, 1])))
    for source, target in targets.items():
        own = [r for r in mixed if r.source == source]
        assert own[0].target == pytest.approx(target) and own[0].source_size == sizes[source]
        assert abs(sum(5 * r.copies for r in own) - target) <= 5 and max(r.copies for r in own) <= 3
    copies = mixing.mixed(docs)
    assert copies.columns == docs.columns and copies.count() == sum(r.copies for r in mixed)


def test_empty_texts_of_a_full_source_are_not_repeated_more_often(spark):
    rows = [(f"a{i}", "w " * 50, "big") for i in range(100)] + [("b", "w w", "small"), ("c", None, "small")]
    copies = mixing.with_copies(spark.createDataFrame(rows, "doc_id string, text string, source string"), into="mix")
    assert {r.copies for r in copies.where("source = 'small'").select("mix.copies").collect()} == {3}


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [SENTENCE[: 20 + i * 7 % 50] + str(i // 2) for i in range(3000)] + ["copy"] * 2000 + [None] * 10
    rows = sharding.sharded(documents(spark, texts), n_shards=6).collect()
    assert len(rows) == len(texts)
    sizes, slots, shards = collections.Counter(), collections.defaultdict(list), collections.defaultdict(set)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        shards[texts[r.doc_id]].add(r.shard)
    assert sorted(sizes) == list(range(6)) and max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for text, s in shards.items() if text != "copy")


@pytest.mark.parametrize("report", [
    quality_rules.quality_report, personal_data.personal_data_report, byte_bpe.token_digests,
    token_counts.section_token_counts, simhash.near_duplicate_report, mixing.mixing_report, sharding.shard_report])
def test_empty_tables_give_empty_reports(spark, folder, report):
    assert report(spark, f"{folder}/empty").count() == 0
