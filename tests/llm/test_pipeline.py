"""The corpus pipeline as a whole, on made-up documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def write_documents(spark, path, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    # Columns with names that stages use themselves.
    df.select("*", *[F.lit(c).alias(c) for c in ("mix", "hits", "quality", "token_ids")]) \
        .write.parquet(f"{path}/documents.parquet")


def test_pipeline_keeps_one_clean_copy_of_each_text(spark, scratch):
    random.seed(11)
    common = ["the", "of", "and", "to", "in", "that", "with", "is", "for", "on"]
    names = [f"word{i}" for i in range(400)]

    def text():
        sentences = [" ".join(random.choice(common if i % 2 else names) for i in range(12)) for _ in range(9)]
        return "\n".join(f"{s.capitalize()}." for s in sentences)
    texts = [text() for _ in range(12)]
    secret = f"{texts[0]}\nPlease write to someone@example.com today."
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate([secret, *texts[1:], texts[5], texts[5]])]
    rows += [(90, None, None, None, None), (91, "", "en", "s1", 0), (92, "spam " * 500, "en", "s0", 2500)]
    write_documents(spark, scratch, rows)
    out = corpus_pipeline.run(spark, scratch)
    found = out.collect()
    assert found and all(r.decodes and len(r._token_ids) == r.n_tokens for r in found)
    assert {r.token_ids for r in found} == {"token_ids"}
    assert {r.doc_id for r in found} <= set(range(14)) and len({r.doc_id for r in found} & {5, 12, 13}) <= 1
    by_id = {r.doc_id: r.text for r in found}
    assert all(text == (secret.replace("someone@example.com", "<EMAIL>") if i == 0 else rows[i][1])
               for i, text in by_id.items())
    assert len(by_id) >= 9


def test_pipeline_of_an_empty_table_is_empty(spark, scratch):
    write_documents(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
