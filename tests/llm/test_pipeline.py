"""The corpus pipeline on small tables; all texts are made up for the test."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _language string"


def prose(draw, words, n):
    return " ".join(draw.choice(words) for _ in range(n))


def test_each_stage_drops_what_it_should(spark, tmp_path):
    draw = random.Random(3)
    english = "the and that with have this from they which would there their about other these people".split()
    german = "der die und nicht ein eine mit auf für sich dem auch werden durch zwischen schon".split()
    item = " ".join("".join(draw.choice("bdfgklmnprst") + draw.choice("aeiou") for _ in range(3)) for _ in range(30)) + "."
    texts = {i: prose(draw, (english, german)[i % 2], 150) for i in range(24)}
    texts[30] = texts[4]
    texts[31] = texts[4].replace(" ", "  ", 3)
    texts[32] = f"{prose(draw, english, 100)} {item} {prose(draw, english, 60)}"
    texts |= {33: None, 34: "", 35: "12 34 !!"}
    rows = [(i, t, ("en", "de")[i % 2] if i < 24 else None, None, None, "mine") for i, t in texts.items()]
    rows.append(rows[7])
    docs = spark.createDataFrame(rows, COLUMNS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept, left = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        left.append(sorted(r.doc_id for r in kept.collect()))
    clean = list(range(24))
    assert left == [sorted([*clean, 7, 30, 31, 32]), [*clean, 32], clean]
    assert {r._language for r in kept.collect()} == {"mine"}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(clean)


def test_stages_take_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    none = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, str(tmp_path)).count() == 0
