from pyspark.sql import functions as F

from feedlens.functions.feedback import sentiment

CASES = [
    ("positive", None, "positive"), ("NEGATIVE", "INCORRECT_ANSWER", "negative"),
    ("THUMBS_UP", None, "positive"), ("thumbs_down", None, "negative"),
    ("down then up", None, "positive"), ("unsupported", None, "positive"),
    ("negative", "positive", "negative"), ("neutral", "Mostly_Positive", "positive"),
    ("neutral", "NEGATIVE_TONE", "negative"), ("neutral", "negative_or_positive", "positive"),
    ("very positive", None, "unknown"), (" negative", None, "unknown"), ("", None, "unknown"),
]


def test_first_match_rules(spark):
    df = spark.createDataFrame([(f, r) for f, r, _ in CASES], "f string, r string")
    got = [row[0] for row in df.select(sentiment(F.col("f"), F.col("r"))).collect()]
    assert got == [want for _, _, want in CASES]
