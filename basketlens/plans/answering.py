"""Answer jobs: typed answers, confidence, citations, output rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import answers as AN
from basketlens.operators import routing as RT
from basketlens.operators import sqlcheck as S
from basketlens.operators.bm25 import Bm25Index
from basketlens.operators.grounding import grounding, stated_figures
from basketlens.operators.repair import fewshot_demos
from basketlens.operators.statements import answer_accuracy as accuracy_of_answers
from basketlens.operators.statements import execution_accuracy, sales_session
from basketlens.plans.documents import materialised_index, retrieve_for_questions
from basketlens.plans.questions import QUESTIONS_LOAD_SQL
from basketlens.sources import kb
from basketlens.sources.questions import load_questions
from basketlens.sources.store import RunFolder, written
from basketlens.sources.tables import read_table, spread_small_scan


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.typed_replies(load_questions(spark, data_dir), read_table(spark, data_dir, "model_replies"))


def answer_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each latest raw answer converted to its question's answer type."""
    return AN.convert(_typed(spark, data_dir))


def answer_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each converted answer has the asked type."""
    return AN.validate(_typed(spark, data_dir))


def answer_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each converted answer shaped into its branch's output form."""
    return AN.format_answers(_typed(spark, data_dir))


def confidence_clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence between 0 and 1 for every question."""
    return AN.clamp_confidence(load_questions(spark, data_dir), _typed(spark, data_dir))


class AnswerInputs:
    """The shared pieces of the answer jobs for one run: for all questions of the log, or for those given.

    ``index`` holds the chunks and their index when they are built already.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        job: str,
        questions: DataFrame | None = None,
        index: tuple[DataFrame, Bm25Index] | None = None,
    ):
        # Each piece feeds several joins below: written once, read back.
        self.run = run = RunFolder(spark, job)
        self.questions = spread_small_scan(run.write_read("questions", questions or load_questions(spark, data_dir)), "question_id")
        self.replies = read_table(spark, data_dir, "model_replies")
        attempts = read_table(spark, data_dir, "sql_attempts")
        self.plan = run.write_read("plan", RT.route_plan(RT.normalised_routes(self.questions, self.replies)))
        self.chosen = run.write_read("chosen", S.select_attempts(attempts))
        self.tables = S.tables_of(self.chosen)
        self.typed = AN.typed_replies(self.questions, self.replies)
        # Only questions routed to documents cite chunks: retrieve for those.
        chunks, index = index or materialised_index(spark, data_dir, job)
        needs_docs = self.questions.join(self.plan.where(F.col("needs_docs")).select("question_id"), "question_id", "left_semi")
        self.retrieved = retrieve_for_questions(needs_docs, chunks, index)

    def citations(self) -> DataFrame:
        return AN.citations(self.plan, self.retrieved, self.chosen, self.tables)

    def output_rows(self) -> DataFrame:
        typed = self.run.write_read("typed", self.typed)
        conf = AN.clamp_confidence(self.questions, typed)
        return AN.output_rows(self.questions, self.plan, typed, conf, self.citations(), self.chosen)


def citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk ids and SQL tables each answer rests on."""
    return AnswerInputs(spark, data_dir, "citations").citations()


def answer_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to write again, because a file they rest on has changed since."""
    inputs = AnswerInputs(spark, data_dir, "answer_freshness")
    return AN.freshness(inputs.plan, inputs.replies, inputs.retrieved, kb.load_corpus(spark, data_dir))


def answer_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures in answers to document questions that none of the retrieved passages contains."""
    run = RunFolder(spark, "answer_grounding")
    questions = run.write_read("questions", load_questions(spark, data_dir))
    replies = read_table(spark, data_dir, "model_replies")
    from_documents = RT.normalised_routes(questions, replies).where("route = 'rag'").select("question_id")
    stated = stated_figures(RT.last_replies(replies).join(from_documents, "question_id", "left_semi"))
    stated = run.write_read("stated", stated)
    chunks, index = materialised_index(spark, data_dir, "answer_grounding")
    # Only answers with figures need their passages.
    asked = questions.join(stated.select("question_id"), "question_id", "left_semi")
    retrieved = run.write_read("retrieved", retrieve_for_questions(asked, chunks, index))
    return grounding(stated, retrieved, chunks)


def output_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-field output row of every question; also written as JSON lines."""
    run = RunFolder(spark, "output_rows")
    rows = run.write_read("rows", AnswerInputs(spark, data_dir, "output_rows").output_rows())
    run.write("answers_json", rows, fmt="json")
    return rows


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions and answered questions of the batch."""
    answers = AN.format_answers(_typed(spark, data_dir)).withColumnRenamed("answer", "final_answer")
    questions = load_questions(spark, data_dir).select("question_id")
    return AN.batch_summary(questions.join(answers, "question_id", "left"))


def answer_reuse_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal questions, so that the model answers each of them only once."""
    questions = RunFolder(spark, "answer_reuse_plan").write_read("questions", load_questions(spark, data_dir))
    return AN.reuse_plan(questions)


def repair_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions whose SQL or answer still needs a repair step."""
    questions = load_questions(spark, data_dir)
    replies = read_table(spark, data_dir, "model_replies")
    plan = RT.route_plan(RT.normalised_routes(questions, replies))
    chosen = S.select_attempts(read_table(spark, data_dir, "sql_attempts"))
    validity = AN.validate(AN.typed_replies(questions, replies))
    return AN.repair_queue(questions, plan, chosen, validity, replies)


def repair_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate/check/repair replayed over the logged attempts and replies,
    until each question is resolved or its repair budget is spent."""
    from basketlens.operators.repair import repair_rounds

    questions = load_questions(spark, data_dir)
    replies = read_table(spark, data_dir, "model_replies")
    plan = RT.route_plan(RT.normalised_routes(questions, replies))
    attempts = S.checked(read_table(spark, data_dir, "sql_attempts")).where(F.col("run_id").isNull())
    typed = AN.typed_replies(questions, replies, latest_only=False)
    validity = typed.select("question_id", "reply_id", "generated_at", AN.validity(typed).alias("valid"))
    return repair_rounds(plan, attempts, validity)


def fewshot_demo_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Few-shot (question, SQL) pairs from labelled questions whose generated
    SQL returns the expected result."""
    labels, questions = read_table(spark, data_dir, "eval_labels"), load_questions(spark, data_dir)
    selected = S.select_attempts(read_table(spark, data_dir, "sql_attempts")).join(labels.select("question_id"), "question_id", "left_semi")
    # Read once to run the SQL and once to return it.
    selected = written(selected, "fewshot_demo_select", "selected")
    accuracy = execution_accuracy(labels, selected, sales_session(spark, data_dir))
    return fewshot_demos(labels, accuracy, selected, questions)


def answer_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the final answer of each labelled question says what its expected SQL returns."""
    answers = load_questions(spark, data_dir).select("question_id").join(answer_format(spark, data_dir), "question_id", "left")
    return accuracy_of_answers(read_table(spark, data_dir, "eval_labels"), answers, sales_session(spark, data_dir))


ANSWER_REUSE_PLAN_SQL = rf"""
WITH q AS ({QUESTIONS_LOAD_SQL}),
k AS (SELECT *, lower(trim(regexp_replace(question, '[\s\p{{Z}}]+', ' ', 'g'))) AS a,
                lower(trim(regexp_replace(format_hint, '[\s\p{{Z}}]+', ' ', 'g'))) AS b FROM q)
SELECT question_id, first_value(question_id) OVER (PARTITION BY a, b ORDER BY received_at, line_id) AS ask_id,
       count(*) OVER (PARTITION BY a, b) AS questions
FROM k"""

#: Reference SQL (DuckDB dialect) for tests: the clamped confidence of the
#: latest reply per question.
CONFIDENCE_CLAMP_SQL = f"""
WITH q AS ({QUESTIONS_LOAD_SQL}),
r AS (SELECT question_id, raw_confidence FROM (
        SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY generated_at DESC, reply_id DESC) AS rn FROM model_replies)
      WHERE rn = 1),
v AS (SELECT q.question_id, r.question_id IS NOT NULL AS has_reply, TRY_CAST(trim(r.raw_confidence) AS DOUBLE) AS x
      FROM q LEFT JOIN r USING (question_id))
SELECT question_id,
  round(CASE WHEN NOT has_reply THEN 0.0 WHEN x IS NULL THEN 0.5 WHEN isnan(x) THEN 1.0
             ELSE greatest(0.0, least(1.0, x)) END, 2) AS confidence
FROM v
"""
