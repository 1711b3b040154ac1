"""Executors without the package, tables with clashing column names, and words with unusual letters."""

import os
import random
import subprocess
import sys
import textwrap

import pytest

import corpus_pipeline
from conftest import tables
from threadscope.llm import near_duplicates
from threadscope.llm.packing import WordTokenizer

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_workers_need_not_have_the_package(tmp_path):
    root = os.path.dirname(os.path.abspath(corpus_pipeline.__file__))
    # The package is on the path of this process only, not on that of the Python workers.
    script = f"""
        import sys
        sys.path.insert(0, {root!r})
        from pyspark.sql import SparkSession
        from threadscope.llm import quality_classifier
        spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").getOrCreate()
        spark.sparkContext.setCheckpointDir({str(tmp_path)!r})
        print("scored", quality_classifier.quality_classifier(spark, {tables("sf0.001")!r}).where("score > 0").count() > 0)
    """
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", textwrap.dedent(script)], env=env, cwd=tmp_path, capture_output=True, text=True, timeout=300, check=False)
    assert "scored True" in done.stdout, done.stderr[-2000:]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_carry_columns_with_any_name(spark, name, stage):
    folder = tables("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clashing = ["_id", "_version", "_spans", "kept", "n_words", "score", "document", "_key", "set_id"]
    wide = docs.selectExpr("*", *[f"concat('{c} of ', doc_id) AS {c}" for c in clashing])
    got = stage(spark, wide, folder)
    assert got.columns == wide.columns
    rows = got.collect()
    assert rows and all(r[c] == f"{c} of {r.doc_id}" for r in rows for c in clashing)
    assert {r.doc_id for r in rows} == {r.doc_id for r in stage(spark, docs, folder).select("doc_id").collect()}


def test_words_with_unusual_letters_get_the_ids_of_the_tokenizer():
    rng = random.Random(12)
    letters = "İıIiŞşĞğÇAEßẞŐéÀÅΣσςДжßﬁ漢の한각̇́"
    texts = ["BELEDİYESİ, GAZETESİ. İ! İ"] + [
        " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 9))) + rng.choice(["", ",", ".", "!?", "̇."]) for _ in range(30)) for _ in range(300)
    ]
    fast = WordTokenizer(TOKENIZER)
    for text, ids in zip(texts, fast.encode(texts)):
        want = fast.tokenizer.encode(text, add_special_tokens=False).ids
        assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == want, text


def test_new_words_are_encoded_together():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghijklmnoprstuvé") for _ in range(9)) for _ in range(3000)]
    fast, given = WordTokenizer(TOKENIZER), []
    library = fast.tokenizer

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return library.encode_batch_fast(texts, **options)

    fast.tokenizer = Counting()
    text = ", ".join(words)
    assert fast.encode([None, text, text]) == [b""] + 2 * [b"".join(i.to_bytes(4, "little") for i in library.encode(text, add_special_tokens=False).ids)]
    assert len(given) < 100


def test_whole_documents_are_exchanged_once_to_drop_near_duplicates(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "e f g h"), (None, "e f g h")], "doc_id long, text string")
        left = near_duplicates.one_of_each(docs, 3, 85)
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.text for r in left.collect()) == ["a b c d", "e f g h"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange" not in plan.split("SortMergeJoin")[0]
