import random
import re
from collections import Counter

from postlens.llm import quality
from pyspark.sql import functions as F

SYLLABLES = ["ta", "re", "mi", "on", "the", "ing", "er", "st", "lo", "qua", "ve", "ble", "sh", "un", "es", "or"]


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(words))


def plain_signals(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(inside))


#: Made up for the test: repeated lines and passages, symbols, odd blanks.
TEXTS = [None, "", " \n \t", "one", prose(1, 30), prose(2, 400), "a b c d e f g h " * 3, "line one\n\nline one\nline two\n",
         prose(3, 60) + "\n" + prose(4, 40) + "\n" + prose(3, 60), "x\xa0y 　 <b>|$", "same\n" * 5000,
         prose(5, 20000)]


def test_counts_equal_a_plain_reading(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    rows = docs.select("doc_id", quality.quality_signals(F.col("text")).alias("s")).collect()
    assert {r.doc_id: tuple(r.s)[:5] for r in rows} == {i: plain_signals(t or "") for i, t in enumerate(TEXTS)}


def test_bands_keep_prose_and_reject_repeats_and_noise(spark):
    rng = random.Random(9)
    noise = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=60))
                     for _ in range(80))
    decorated = " ".join(f"{w}***" for w in prose(8, 600).split())
    cases = {"few words": "too short to keep", "repeated": "buy now and save more today " * 200, "noise": noise,
             "decorated": decorated}
    rows = spark.createDataFrame(list(cases.items()), "name string, text string")
    kept = {r.name: r.kept for r in rows.select("name", quality.keeps(quality.quality_signals(F.col("text")))
                                                .alias("kept")).collect()}
    assert kept == dict.fromkeys(cases, False)


def test_labelled_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    signals = quality.quality_signals(F.col("text"))
    rates = {r.quality: r for r in docs.join(labels, "doc_id").select("quality", signals.alias("s"))
             .filter(~quality.base_failed(F.col("s")))
             .groupBy("quality").agg(F.avg(quality.keeps(F.col("s")).cast("double")).alias("kept")).collect()}
    assert rates[1].kept > 0.995
    assert rates[0].kept < 0.35


def test_long_technical_prose_is_kept(spark):
    # Chapters of Python's own language reference.  A few are mostly code and tables.
    from pydoc_data.topics import topics

    chapters = [(name, text) for name, text in topics.items() if len(text) > 12_000]
    signals = quality.quality_signals(F.col("text"))
    rows = spark.createDataFrame(chapters, "name string, text string").select(signals.alias("s")).filter(
        ~quality.base_failed(F.col("s"))).select(quality.keeps(F.col("s")).alias("kept")).collect()
    assert len(rows) > 5
    assert sum(r.kept for r in rows) >= 0.7 * len(rows)


def test_empty_table(spark):
    none = spark.createDataFrame([], "text string")
    assert none.select(quality.quality_signals(F.col("text"))).count() == 0
