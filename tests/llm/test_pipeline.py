"""The stages of the corpus pipeline one after the other, on texts made up here."""

from __future__ import annotations

import random

import corpus_pipeline
from ledgerline.llm import exact_copies, language, similar_texts

RANDOM = random.Random(11)
WORDS = {"a": ["the", "and", "with", "house"], "b": ["und", "der", "mit", "zug"]}


def text(lang: str, n: int = 60) -> str:
    return " ".join(RANDOM.choice(WORDS[lang]) + RANDOM.choice("xyz") * RANDOM.randrange(9) for _ in range(n))


def test_run_keeps_clean_texts_once(spark, tmp_path):
    clean = [(i, text(lang), lang) for i in range(150) for lang in "ab"]
    item, near = text("a", 30), clean[0][1].split()
    near[5] = "changed"
    other = text("b")
    odd = [
        (1000, clean[4][1].replace(" ", "\n"), "a"), (1001, " ".join(near), None), (1002, f"{text('a')} {item}", "a"),
        (None, other, "b"), (None, other, "b"), (1003, None, "a"), (1004, "...", None),
    ]
    schema = "doc_id long, text string, lang string, times int, key string, any_kept boolean"
    docs = spark.createDataFrame([(*r, 1, "x", True) for r in [*clean, *odd]], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.select("doc_id", "doc_tokens").distinct().count() > 140

    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "times", "key", "any_kept"]
    left = [r.text.split() for r in docs.collect()]
    assert len(left) == len(clean) + 1 and other.split() in left
    assert sum(t in (clean[0][1].split(), near) for t in left) == 1
    assert all(clean_text.split() in left for _, clean_text, _ in clean[1:])


def test_a_repeated_id_loses_no_other_text(spark):
    base = text("a").split()
    near = [*base[:-1], "changed"]
    rows = [(1, " ".join(base)), (7, " ".join(near)), (7, text("b")), (7, text("a")), (None, text("b"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.text for r in similar_texts.keep_one_per_group(docs).collect()} >= {t for _, t in rows[2:]}
    assert similar_texts.keep_one_per_group(docs).count() == 4
    assert exact_copies.drop_exact_copies(docs.union(docs)).count() == 5
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) lang")
    assert language.drop_undetermined(unlabelled).count() == 5
