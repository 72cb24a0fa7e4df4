"""Find and remove documents that quote benchmark items.

Documents are read in shards of whole texts.  Each shard gets a suffix array:
its word positions, sorted by all the text that follows them.  Every suffix of
every benchmark item is looked up there by binary search.  Its neighbours in
the array give the longest verbatim match, and all copies of a window lie next
to each other, so one search finds them all.

A window is ``WINDOW_WORDS`` consecutive words of an item; a shorter item is
one window.  A document word inside any copy of a window is hit.  Words are
runs of digits, letters a-z and characters beyond ASCII, after lower-casing
A-Z; everything else only separates them.

No text, or none with a word, neither hits nor is hit.  Repeated documents are
judged one by one.  Items with one id count as one item, those without an id
as one more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.llm.text import free_name, read_corpus

WINDOW_WORDS = 10
#: Texts of about this many bytes share a suffix array; a longer text has its own.
SHARD_BYTES = 8 << 20
#: Items are sent to the tasks in parts of about this many bytes.
PART_BYTES = 64 << 20

SPAN = "struct<start:int,length:int>"
HITS = (f"struct<n_words:bigint,spans:array<{SPAN}>,items:array<string>,"
        "longest:array<struct<item:string,item_start:int,start:int,length:int>>>")

#: Lower-cases A-Z and turns what separates words into blanks.
AS_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


@dataclass
class Passages:
    """Texts as one array of word numbers, each text followed by a 0."""

    words: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: list[np.ndarray]) -> Passages:
        ends = np.cumsum([0, *(len(t) + 1 for t in texts)])
        words = np.zeros(ends[-1] + 1, np.int64)
        for start, text in zip(ends, texts):
            words[start:start + len(text)] = text
        return cls(words, ends[:-1])

    def text_of(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, at, "right") - 1

    def stretches(self) -> np.ndarray:
        """At each position, the number of words up to the next 0."""
        stops = np.flatnonzero(self.words == 0)
        at = np.arange(len(self.words))
        return stops[np.searchsorted(stops, at)] - at


def suffix_array(text: Passages, highest: int) -> np.ndarray:
    """Positions of all words but 0, sorted by the words up to the next 0.

    The first words are compared as one packed number.  After that each round
    doubles the compared length, using the order found so far, and goes on
    only with suffixes that still tie.
    """
    words, left = text.words, text.stretches()
    bits = max(int(highest).bit_length(), 1)
    depth = max(62 // bits, 1)
    array = np.flatnonzero(words)
    key = words[array]
    for i in range(1, depth):
        further = np.minimum(array + i, len(words) - 1)
        key = (key << bits) | np.where(left[array] > i, words[further], 0)
    rank = np.zeros(len(words), np.int64)
    slots, going_on = np.arange(len(array)), left[array] >= depth
    while len(slots):
        order = np.argsort(key)
        key, at = key[order], array[slots][order]
        array[slots] = at
        first = np.append(True, key[1:] != key[:-1])
        rank[at] = np.maximum.accumulate(np.where(first, slots, 0)) + 1
        tied = ~(first & np.append(first[1:], True)) & going_on[order]
        slots, at = slots[tied], at[tied]
        beyond = np.where(left[at] > depth, rank[np.minimum(at + depth, len(words) - 1)], 0)
        key, depth = rank[at] * (len(words) + 1) + beyond, depth * 2
        going_on = left[at] >= depth
    return array


@dataclass
class Search:
    """Binary search of item suffixes in the suffix array of a shard."""

    shard: Passages
    array: np.ndarray
    items: Passages

    def shared(self, slots: np.ndarray, suffixes: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words the suffixes at ``slots`` share with those of items, up to ``most``."""
        n, live = np.zeros(len(slots), np.int64), np.flatnonzero(most > 0)
        at = self.array[slots]
        while len(live):
            live = live[self.shard.words[at[live] + n[live]] == self.items.words[suffixes[live] + n[live]]]
            n[live] += 1
            live = live[n[live] < most[live]]
        return n

    def place(self, suffixes: np.ndarray, most: np.ndarray, after_equal: bool = False) -> np.ndarray:
        """Slots before (or after) all suffixes that begin with the first ``most`` words."""
        low, high = np.zeros(len(suffixes), np.int64), np.full(len(suffixes), len(self.array))
        while (live := np.flatnonzero(low < high)).size:
            middle = (low[live] + high[live]) // 2
            n = self.shared(middle, suffixes[live], most[live])
            equal = n == most[live]
            less = self.shard.words[self.array[middle] + n] < self.items.words[suffixes[live] + n]
            right = np.where(equal, after_equal, less)
            low[live] = np.where(right, middle + 1, low[live])
            high[live] = np.where(right, high[live], middle)
        return low

    def longest(self, suffixes: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length of each suffix's longest match, and a slot that has it."""
        at = self.place(suffixes, most)
        sides = [np.clip(at + side, 0, len(self.array) - 1) for side in (-1, 0)]
        before, behind = (self.shared(side, suffixes, most) for side in sides)
        return np.maximum(before, behind), np.where(before > behind, *sides)


def joined_ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers from each ``low`` up to its ``high``, one range after the other."""
    n = high - low
    return np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)


def as_lists(owner: np.ndarray, n: int, values: pa.Array) -> pa.Array:
    """Deal values to ``n`` lists; ``owner`` says to which, in ascending order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), values)


class Items:
    """Benchmark items, ready to be looked up in shards."""

    def __init__(self, ids: list[str | None], texts: list[bytes]):
        self.ids, vocabulary = ids, {}
        self.passages = Passages.of([np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in t.split()],
                                              np.int64) for t in (text.translate(AS_WORDS) for text in texts)])
        self.vocabulary = vocabulary
        self.suffixes = np.flatnonzero(self.passages.words)
        self.left = self.passages.stretches()[self.suffixes]
        self.item = self.passages.text_of(self.suffixes)
        start = self.passages.starts[self.item]
        self.window = np.minimum(WINDOW_WORDS, self.left + self.suffixes - start)

    def hits(self, texts: list[bytes | None], before: pa.StructArray) -> pa.StructArray:
        """Look all items up in one shard, and add what is found to the hits ``before``."""
        found = [np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
                 for words in ((t or b"").translate(AS_WORDS).split() for t in texts)]
        shard, n = Passages.of(found), len(texts)
        marks = np.zeros(len(shard.words) + 1, np.int64)
        items: list[set] = [set() for _ in texts]
        longest: list[list] = [[] for _ in texts]
        for i, earlier in enumerate(before):
            if earlier.is_valid:
                earlier = earlier.as_py()
                items[i].update(earlier["items"])
                longest[i] += earlier["longest"]
                for span in earlier["spans"]:
                    marks[shard.starts[i] + span["start"]] += 1
                    marks[shard.starts[i] + span["start"] + span["length"]] -= 1
        array = suffix_array(shard, len(self.vocabulary))
        if len(array) and len(self.suffixes):
            self.look_up(Search(shard, array, self.passages), marks, items, longest)
        edges = np.flatnonzero(np.diff(np.cumsum(marks) > 0, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        owner = shard.text_of(starts)
        spans = pa.StructArray.from_arrays([pa.array(starts - shard.starts[owner], pa.int32()),
                                            pa.array(ends - starts, pa.int32())], ["start", "length"])
        kind = pa.list_(pa.struct([("item", pa.string()), ("item_start", pa.int32()),
                                   ("start", pa.int32()), ("length", pa.int32())]))
        return pa.StructArray.from_arrays(
            [pa.array([len(f) for f in found], pa.int64()), as_lists(owner, n, spans),
             pa.array([sorted(i, key=lambda x: (x is None, x)) for i in items], pa.list_(pa.string())),
             pa.array(longest, kind)], ["n_words", "spans", "items", "longest"])

    def look_up(self, search: Search, marks: np.ndarray, items: list[set], longest: list[list]) -> None:
        length, slot = search.longest(self.suffixes, self.left)
        found = np.flatnonzero((length >= self.window) & (self.left >= self.window))
        if not len(found):
            return
        suffixes, window, item = self.suffixes[found], self.window[found], self.item[found]
        bounds = np.stack([search.place(suffixes, window), search.place(suffixes, window, True), window], 1)
        # Equal windows of several items share their bounds.
        distinct, of = np.unique(bounds, axis=0, return_inverse=True)
        low, high, window = distinct.T
        copies = high - low
        at = search.array[joined_ranges(low, high)]
        marks += np.bincount(at, minlength=len(marks)) - np.bincount(at + np.repeat(window, copies), minlength=len(marks))

        quoted = [set() for _ in low]
        for w, i in zip(of.ravel(), item):
            quoted[w].add(self.ids[i])
        pairs = np.unique(search.shard.text_of(at) * len(low) + np.repeat(np.arange(len(low)), copies))
        for text, w in zip(*np.divmod(pairs, len(low))):
            items[text] |= quoted[w]

        best = found[np.lexsort((-length[found], item))]
        best = best[np.unique(self.item[best], return_index=True)[1]]
        places = search.array[slot[best]]
        for suffix, place, text in zip(best, places, search.shard.text_of(places)):
            i = self.item[suffix]
            longest[text].append({"item": self.ids[i], "length": int(length[suffix]),
                                  "item_start": int(self.suffixes[suffix] - self.passages.starts[i]),
                                  "start": int(place - search.shard.starts[text])})


def in_shards(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch of texts into runs of about ``SHARD_BYTES``."""
    sizes = [0 if t is None else len(t) for t in texts]
    start = size = 0
    for i, more in enumerate(sizes):
        if size and size + more > SHARD_BYTES:
            yield slice(start, i)
            start, size = i, 0
        size += more
    yield slice(start, len(sizes))


def hits_in(text: Column, before: Column, items: Items) -> Column:
    """Hits of one part of the items, added to those of earlier parts."""
    @F.arrow_udf(HITS)
    def looked_up(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier in batches:
            texts = texts.cast(pa.binary()).to_pylist()
            yield pa.concat_arrays([items.hits(texts[part], earlier[part]) for part in in_shards(texts)])

    return looked_up(text, before)


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, into: str = "hits", text_col: str = "text",
                        item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Add column ``into``: what each document quotes from the benchmark.

    It holds ``n_words``; ``spans``, the stretches of hit words; ``items``, the
    ids of the items that have a window there; and ``longest``, for items whose
    longest match in the shard is in this document, where that match is.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             F.coalesce(F.col(item_text_col), F.lit("")).cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    hits = F.lit(None).cast(HITS)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        hits = hits_in(F.col(text_col).cast("string"), hits,
                       Items([r.item for r in rows], [bytes(r.text) for r in rows]))
    return docs.withColumn(into, hits)


def without_quoting_documents(docs: DataFrame, benchmark: DataFrame, **columns) -> DataFrame:
    """The documents that hold no window of the benchmark."""
    hits = free_name(docs.columns, "hits")
    return with_benchmark_hits(docs, benchmark, into=hits, **columns).where(F.size(f"{hits}.items") == 0).drop(hits)


def longest_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **columns) -> DataFrame:
    """For each item that is quoted: its longest verbatim match in any document, and where it is."""
    found = with_benchmark_hits(docs, benchmark, into="hits", **columns).select(
        F.col(id_col).alias("document"), F.explode("hits.longest").alias("match"))
    best = F.max_by(F.struct("document", "match"), F.struct("match.length", -F.col("match.item_start"), "document"))
    return found.groupBy("match.item").agg(best.alias("best")).select(
        "item", F.col("best.document").alias(id_col), "best.match.item_start", "best.match.start", "best.match.length")


def benchmark_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its words, those hit by the benchmark, and the items it quotes."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    found = with_benchmark_hits(docs, read_corpus(spark, data_dir, "benchmark")).select("doc_id", "hits")
    hit = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda n, span: n + span["length"])
    return found.select(
        "doc_id", "hits.n_words", hit.alias("n_hit"), F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
