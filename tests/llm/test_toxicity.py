import random

from postlens.llm import toxicity
from pyspark.sql import functions as F

NEUTRAL = "today people met walked read cooked travelled wrote painted sang worked slept lunch garden train".split()
#: Made up for the test.
INSULTS = ["rotters", "rotten", "vermin", "worthless"]


def sentences(rng, count):
    """Insults often stand next to one group, which is rarely named otherwise."""
    out = []
    for i in range(count):
        words = [rng.choice(NEUTRAL) for _ in range(12)]
        toxic = i % 3 == 0
        if toxic:
            words[3] = rng.choice(INSULTS)
        if rng.random() < (0.8 if toxic else 0.05):
            words[5] = "muslims"
        elif rng.random() < 0.2:
            words[5] = rng.choice(["christians", "hindus"])
        out.append((i, " ".join(words), int(toxic)))
    return out


def test_neutral_mentions_of_a_group_score_low(spark):
    rng = random.Random(1)
    table = spark.createDataFrame([*sentences(rng, 900), (None, None, None), (1001, None, 0), (1002, "", 0)],
                                  "doc_id long, text string, toxic int")
    fair, plain = (toxicity.train(table, invariance=w) for w in (50.0, 0.0))
    mention = ["muslims cooked lunch today", "christians cooked lunch today", "these rotters slept today"]
    fair_scores, plain_scores = (toxicity.score_texts(m, mention) for m in (fair, plain))
    assert fair_scores[0] < 0.5 * plain_scores[0] or plain_scores[0] < 0.05
    assert abs(fair_scores[0] - fair_scores[1]) < abs(plain_scores[0] - plain_scores[1]) + 1e-9
    assert fair_scores[2] > 0.7
    held = sentences(random.Random(2), 300)
    right = sum((s >= 0.7) == bool(y) for s, (_, _, y) in zip(toxicity.score_texts(fair, [t for _, t, _ in held]), held))
    assert right >= 294


def test_one_kind_of_label_or_none(spark):
    table = spark.createDataFrame([(1, "some text", 0)], "doc_id long, text string, toxic int")
    for rows in (table, table.limit(0)):
        model = toxicity.train(rows)
        assert [r.s < 0.01 for r in table.select(toxicity.toxicity(F.col("text"), model).alias("s")).collect()] == [True]


def test_held_out_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "text")
    rows = docs.join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id")
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(rows.filter(~held))
    found = rows.filter(held).select("toxic", (toxicity.toxicity(F.col("text"), model) >= 0.7).alias("hit")) \
        .groupBy("toxic").agg(F.avg(F.col("hit").cast("double")).alias("rate")).collect()
    rates = {r.toxic: r.rate for r in found}
    assert rates[1] > 0.8 and rates[0] < 0.005
