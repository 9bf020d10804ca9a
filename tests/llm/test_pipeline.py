"""Stages of the corpus pipeline on documents without an id or with repeated rows. Texts are made up for the tests."""

import random

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def some_text(seed: int, n: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(5_000)}" for _ in range(n))


def some_prose(seed: int, n: int = 80) -> str:
    """Made-up words among common ones, as the quality rules expect of a text."""
    draw = random.Random(seed)
    return " ".join(draw.choice("the of and to in is that for it with as on be at by this".split()) if k % 2 else
                    "".join(draw.choices("etaoinshrdlu", k=draw.randrange(4, 9))) for k in range(n))


def kept(frame) -> list[tuple]:
    return sorted(((r["doc_id"], r["text"]) for r in frame.collect()), key=str)


def test_stages_tell_rows_apart_that_have_no_id_or_share_one(spark, tmp_path):
    a, b, c, item = (some_text(seed) for seed in range(4))
    table = lambda rows: spark.createDataFrame([(k, t, "en", "x", len(t)) for k, t in rows], DOCS)
    good = [(None, a), (1, b), (2, c)]
    assert kept(corpus_pipeline.good_texts(spark, table([*good, (None, "too short"), (1, "too short")]), "")) == sorted(good, key=str)
    repeated = [(None, a), (None, a), (1, b), (1, b), (1, c), (7, f"{b} end"), (None, f"{b} end")]
    assert kept(corpus_pipeline.one_of_each(spark, table(repeated), "")) == sorted([(None, a), (1, b), (1, c)], key=str)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leaks = [(None, f"{a} {item}"), (1, f"{item} {c}")]
    assert kept(corpus_pipeline.without_benchmarks(spark, table([*good, *leaks]), str(tmp_path))) == sorted(good, key=str)


def test_all_stages_together_on_odd_rows(spark, tmp_path):
    a, b, c, item = (some_prose(seed) for seed in range(10, 14))
    long = " ".join(some_prose(seed, 400) for seed in range(20, 120))
    texts = [(1, a), (1, a), (2, f"{a} end"), (None, b), (3, f"{c} {item}"), (4, None), (5, ""), (6, "too short"), (7, long)]
    rows = [(k, t, "en", None, None, "own") for k, t in texts]
    docs = spark.createDataFrame(rows, f"{DOCS}, Row string")  # Row clashes with the name that row keys would have
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/some/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, f"{tmp_path}/some").collect()}
    assert {k: r["n_bytes"] for k, r in got.items()} == {1: len(a), None: len(b), 7: len(long)}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, f"{tmp_path}/some").columns == docs.columns
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    docs.where("false").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
