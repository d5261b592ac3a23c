import os
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, size: int = 120) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abdeghilmnorstu", k=r.randint(2, 8))) for _ in range(size))


def run(spark, folder, texts):
    rows = [(i, t, None, "web", None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    items = [(1, prose(7, 30)), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return corpus_pipeline.run(spark, folder)


def test_every_stage_takes_effect(spark, tmp_dir):
    secret = "AKIA" + "Q7" * 8  # made up for the test
    texts = [None, "", None, "", " \n", prose(1), prose(1), prose(1) + " end", prose(2) + " " + secret, prose(3) + " " + prose(7, 30), prose(4)]
    found = {r["doc_id"]: r for r in run(spark, tmp_dir, texts).collect()}
    assert set(found) == {0, 1, 2, 3, 4, 5, 8, 10}  # copies and the document with a benchmark item are gone
    assert found[8]["text"] == prose(2) + " [redacted]" and found[8]["n_chars"] == len(found[8]["text"])
    assert found[0]["text"] is None and found[0]["n_tokens"] == 0
    assert found[10]["text"] == prose(4) and len(found[10]["ids"]) == 4 * found[10]["n_tokens"] > 0


def test_an_empty_table_gives_an_empty_result(spark, tmp_dir):
    assert run(spark, tmp_dir, []).count() == 0
