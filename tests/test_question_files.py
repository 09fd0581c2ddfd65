"""A folder of question files, with repeated ids within and between files; the questions are made up."""

from basketlens.sources.question_files import load_question_files


def line(i, text="?", **more):
    return str({"id": i, "question": text, **more}).replace("'", '"')


FILES = {
    "b.jsonl": [line("q1", "second file"), "", line("q3"), line("q3", "again"), '{"id": "q9"', "  \t"],
    "a.jsonl": [line("q1", "first", format_hint="int"), line("q2"), line("q1", "later"), line("", "no id"), "[1]\r", line("q4") + "\r"],
    "empty.jsonl": [],
    "a late+odd file.jsonl": [line("q2", "repeated"), line("Q2", "other case")],
}


def test_every_line_is_accounted_for(spark, tmp_path):
    for name, lines in FILES.items():
        (tmp_path / name).write_text("".join(x + "\n" for x in lines))
    loaded = load_question_files(spark, str(tmp_path))
    assert {tuple(r) for r in loaded.files.collect()} == {
        ("a late+odd file.jsonl", 2, 0, 0, 2, 0), ("a.jsonl", 6, 0, 2, 2, 2), ("b.jsonl", 6, 2, 1, 1, 2),
    }
    assert {r.question_id: (r.question, r.format_hint, r.source_file) for r in loaded.questions.collect()} == {
        "q1": ("first", "int", "a.jsonl"), "q2": ("repeated", "str", "a late+odd file.jsonl"), "Q2": ("other case", "str", "a late+odd file.jsonl"),
        "q3": ("?", "str", "b.jsonl"), "q4": ("?", "str", "a.jsonl"),
    }
    assert {r.reason for r in loaded.rejected.collect()} == {"not a json object", "missing id"}


def test_order_of_lines_in_a_file_read_in_parts(spark, tmp_path):
    (tmp_path / "long.jsonl").write_text("".join(line(f"q{k % 700}", f"{k}") + "\n" for k in range(7_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9k")
    try:
        questions = load_question_files(spark, str(tmp_path)).questions.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r.question_id: r.question for r in questions} == {f"q{k}": f"{k}" for k in range(700)}


def test_no_files(spark, tmp_path):
    assert load_question_files(spark, str(tmp_path)).files.count() == 0
    assert load_question_files(spark, str(tmp_path / "missing")).questions.count() == 0
