"""All stages of the corpus pipeline on small tables made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bits string"


def text(seed, letters, count):
    draw = random.Random(seed)
    known = ["".join(random.Random(k).choices(letters, k=5)) for k in range(90)]
    return " ".join(draw.choices(known, k=count))


def write(spark, folder, docs, benchmark):
    rows = [(i, t, lang, "s", len(t or ""), None) for i, t, lang in docs]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_stage_takes_effect(spark, tmp_path):
    docs = [(i, text(i, "aeioustr" if i % 2 else "kxyzwgrn", 300), "aa" if i % 2 else "bb") for i in range(100)]
    item = text(900, "aeioustr", 40)
    docs += [(200, docs[5][1], "aa"), (201, docs[5][1].replace(" ", "\n"), "aa")]  # equal texts
    docs += [(202, long := text(901, "aeioustr", 6000), "aa"), (210, f"{long} extra", "aa")]  # a near copy
    docs += [(203, f"{docs[9][1][:300]} {item} {docs[11][1][:300]}", "aa")]  # holds a benchmark item
    docs += [(204, "бгдж " * 50, None), (205, None, "aa"), (206, "", "bb"), (207, "12 34", None)]  # in no known language
    write(spark, str(tmp_path), docs, [(1, item), (2, None), (1, item)])
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in pieces}
    assert kept - {5, 200, 201, 202, 210} == set(range(100)) - {5}
    assert len(kept & {5, 200, 201}) == 1 and len(kept & {202, 210}) == 1
    assert all(r.length <= 2048 and len(r.ids) == 4 * r.length for r in pieces)


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    write(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
