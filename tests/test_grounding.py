"""Figures in answers against those in passages; answers and passages are made up."""

from basketlens.operators.grounding import grounding, stated_figures

ANSWERS = [
    ("all found", "Between 3–7 days, or 07.0"), ("one missing", "14.5% of -20"), ("no passage", "v2.x"), ("no figure", "soon"), ("none", None), ("1.2.3", "1.2.3"),
]
CHUNKS = [("a", "3 to 7 days"), ("b", "7.00, then 20"), ("c", "none here"), ("d", "0.3 and 1.20")]
RETRIEVED = [
    ("all found", 1, "b"), ("all found", 2, "c"), ("all found", 3, "a"), ("one missing", 1, "a"), ("one missing", 2, "b"), ("no figure", 1, "a"), ("1.2.3", 1, "d"),
]


def test_figures_are_compared_by_value(spark):
    stated = stated_figures(spark.createDataFrame(ANSWERS, "question_id string, raw_answer string"))
    retrieved = spark.createDataFrame(RETRIEVED, "question_id string, rank int, chunk_id string")
    out = grounding(stated, retrieved, spark.createDataFrame(CHUNKS, "chunk_id string, content string"))
    assert {r.question_id: (r.figures, r.missing, r.chunk_ids) for r in out.collect()} == {
        "all found": ([3.0, 7.0], [], ["b", "a"]),
        "one missing": ([14.5, 20.0], [14.5], ["b"]),
        "no passage": ([2.0], [2.0], []),
        "1.2.3": ([1.2, 3.0], [3.0], ["d"]),
    }
