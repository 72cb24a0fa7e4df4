"""Quality rules: a threshold table compiled into one projection.

Each text is measured by its length, symbols, stop words and lines.  A rule
gives a measure the range it may take; a text is kept if every measure is in
range.  Measuring and judging are Spark expressions on the row itself, so the
job is a scan without a shuffle and long texts cost in proportion to length.

Null texts count as empty; empty texts are rejected for having too few words.
Repeated rows are judged alike, and other columns pass through untouched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.llm.text import let, read_corpus, whole_text, words_of

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = [
    "the", "be", "to", "of", "and", "that", "have", "with", "a", "in", "is", "it", "for", "on", "was",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "qui", "dans", "en", "pour", "est",
    "der", "die", "das", "und", "ist", "von", "zu", "mit", "den", "ein", "eine", "nicht", "im", "dem",
    "el", "los", "las", "y", "una", "con", "por", "para", "se", "del", "al", "su",
]

#: measure, least value, greatest value (None: open).  Ratios are from 0 to 1.
RULES = [
    ("n_words", 10, None),
    ("repeated_word_ratio", None, 0.2),
    ("mean_word_length", 1.5, 25.0),
    ("symbols_per_word", None, 0.3),
    ("duplicate_line_ratio", None, 0.5),
    ("stop_word_ratio", 0.02, None),
]

REPEAT_WIDTH = 5


def words_in_repeated_runs(words: Column) -> Column:
    """How many words lie in a run of five words that the text holds twice or more.

    Equal runs have equal hashes, so a text whose hashes all differ is done at
    once.  Otherwise sorting shortened hashes finds the runs that may repeat,
    and only those are compared word by word.
    """
    def run_hashes(w: Column) -> Column:
        def with_later(hashes: Column, distance: int) -> Column:
            return let(hashes, lambda h: F.zip_with(
                h, F.slice(h, distance + 1, F.greatest(F.size(h), F.lit(1))),
                lambda x, later: F.xxhash64(x, later)))
        two = with_later(F.transform(w, lambda x: F.xxhash64(x)), 1)
        five = with_later(with_later(two, 2), 1)
        return F.slice(five, 1, F.size(w) - REPEAT_WIDTH + 1)

    def starts_of_equal(entries: Column, key, start) -> Column:
        """Starts of the entries whose key equals that of another; sorted entries have equals side by side."""
        return let(F.sort_array(entries), lambda s: F.array_compact(F.transform(s, lambda x, j: F.when(
            (key(x) == key(F.get(s, j - 1))) | (key(x) == key(F.get(s, j + 1))), start(x)))))

    def words_covered(starts: Column) -> Column:
        """Number of words in the runs that begin at ``starts``, each counted once."""
        def add(acc: Column, at: Column) -> Column:
            new = F.least(F.lit(REPEAT_WIDTH), at - acc["last"])
            return F.struct(at.alias("last"), (acc["n"] + new).alias("n"))
        first = F.struct(F.lit(-REPEAT_WIDTH).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(F.sort_array(starts), first, add)["n"]

    def count(w: Column, hashes: Column) -> Column:
        # 33 bits of the hash above 31 bits of the position sort as plain numbers.
        packed = F.transform(hashes, lambda h, i: F.shiftleft(F.shiftright(h, 31), 31).bitwiseOR(i.cast("long")))
        likely = starts_of_equal(packed, lambda x: F.shiftright(x, 31),
                                 lambda x: x.bitwiseAND(F.lit((1 << 31) - 1)).cast("int"))
        runs = F.transform(likely, lambda i: F.struct(
            F.array_join(F.slice(w, i + 1, REPEAT_WIDTH), " ").alias("run"), i.alias("start")))
        repeated = starts_of_equal(runs, lambda x: x["run"], lambda x: x["start"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(words_covered(repeated))

    return let(words, lambda w: F.when(F.size(w) <= REPEAT_WIDTH, 0)
               .otherwise(let(run_hashes(w), lambda h: count(w, h)))).cast("long")


def repeated_lines(text: Column) -> Column:
    """Struct: lines that hold a word, and how many of them equal an earlier one."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    return let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated")))


def measures(text: Column) -> Column:
    """Struct of the counts that the rules and reports are made from."""
    def is_stop_word(word: Column) -> Column:
        return F.lower(F.rtrim(word, F.lit(".,;:!?"))).isin(STOP_WORDS)

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.size(F.filter(w, is_stop_word)).cast("long").alias("n_stop_words"),
            words_in_repeated_runs(w).alias("n_repeat_words"))

    return F.struct(
        let(words_of(text), counts).alias("words"),
        repeated_lines(text).alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"))


def judge(measured: Column, rules: list[tuple] = RULES) -> Column:
    """Struct: the measures that the rules name, and the rules that fail, by name."""
    words, lines = measured["words"], measured["lines"]
    n = F.greatest(words["n_words"], F.lit(1))
    known = {
        "n_words": words["n_words"],
        "repeated_word_ratio": words["n_repeat_words"] / n,
        "mean_word_length": words["word_chars"] / n,
        "symbols_per_word": measured["n_symbols"] / n,
        "duplicate_line_ratio": lines["repeated"] / F.greatest(lines["n"], F.lit(1)),
        # One more than were found: a short text may hold none by chance.
        "stop_word_ratio": (words["n_stop_words"] + 1) / n,
    }
    checks = []
    for name, least, most in rules:
        value = known[name]
        if least is not None:
            checks.append(F.when(value < least, F.lit(name)))
        if most is not None:
            checks.append(F.when(value > most, F.lit(name)))
    return F.array_compact(F.array(*checks))


def judged(docs: DataFrame, text_col: str = "text", rules: list[tuple] = RULES,
           into: str = "quality") -> DataFrame:
    """Add column ``into``: struct of ``measured`` counts and the names of ``failed`` rules."""
    both = let(measures(whole_text(text_col)),
               lambda m: F.struct(m.alias("measured"), judge(m, rules).alias("failed")))
    return docs.withColumn(into, both)


def keep_good(docs: DataFrame, text_col: str = "text", rules: list[tuple] = RULES) -> DataFrame:
    """The rows whose text passes every rule, with their columns as they were."""
    both = let(measures(whole_text(text_col)), lambda m: F.size(judge(m, rules)))
    return docs.where(both == 0)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its counts, whether a base rule fails and whether it is kept.

    The base rules are the first two: ten words at least, and at most a fifth
    of the words in repeated runs.
    """
    docs = judged(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    words, measured = F.col("quality.measured.words"), F.col("quality.measured")
    return docs.select(
        "doc_id", words["n_words"].alias("n_words"), words["word_chars"].alias("word_chars"),
        measured["n_symbols"].alias("n_symbols"), measured["lines"]["repeated"].alias("n_dup_lines"),
        words["n_repeat_words"].alias("n_repeat_words"),
        ((words["n_words"] < 10) | (100 * words["n_repeat_words"] > 20 * words["n_words"]))
        .alias("base_failed"),
        (F.size("quality.failed") == 0).alias("kept"),
        F.col("quality.failed").alias("failed_rules"))
