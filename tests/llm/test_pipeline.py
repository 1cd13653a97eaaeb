"""The whole pipeline on made-up documents with odd rows."""

import random

import corpus_pipeline


def made_up_text(rng: random.Random, letters: str, n: int = 60) -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 6))) for _ in range(n))


def write_tables(spark, folder, docs, items) -> str:
    # The extra columns share names with the operators' own columns.
    spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, lang string, component_id string, length int").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_drops_what_it_should(spark, tmp_path):
    rng = random.Random(8)
    docs = [(k, made_up_text(rng, "abcdefgh" if k % 2 else "стуфхцчш"), "a" if k % 2 else "b") for k in range(40)]
    item = made_up_text(rng, "abcdefgh", 30)
    docs += [(50, docs[3][1], "a"), (51, docs[3][1] + " more", None), (52, f"{made_up_text(rng, 'abcdefgh')} {item}", "a"),
             (53, None, "a"), (54, "", None), (55, "12 34", "b"), docs[7], (None, made_up_text(rng, "abcdefgh"), "a")]
    found = corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs, [(1, item), (2, None)])).collect()
    assert {r["doc_id"] for r in found} == {*range(40), None}


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
