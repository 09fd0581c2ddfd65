"""Question jobs: typed load, date/category/KPI extraction, windows, routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions import dates as D
from basketlens.operators import constraints as C
from basketlens.operators import routing as RT
from basketlens.plans.documents import KB_LOAD_SQL, build_chunks, materialised_index, retrieve_for_questions
from basketlens.sources import kb
from basketlens.sources.questions import accepted_questions, load_questions, parsed_lines, quarantine, read_question_log
from basketlens.sources.store import RunFolder
from basketlens.plans.sqleval import _SQL_WS, _sql_strip
from basketlens.sources.tables import read_table, spread_small_scan


def questions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per question id; writes the questions table and the
    quarantine table of rejected lines."""
    run = RunFolder(spark, "questions_load")
    parsed = run.write_read("parsed_lines", parsed_lines(read_question_log(spark, data_dir)))
    run.write("quarantine", quarantine(parsed))
    return run.write_read("questions", accepted_questions(parsed))


def questions_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank question-log lines that were rejected, with the reason."""
    return quarantine(parsed_lines(read_question_log(spark, data_dir)))


def _dates_job(rule):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        q = load_questions(spark, data_dir)
        return q.select("question_id", rule(F.col("question")).alias("dates"))

    return job


dates_explicit = _dates_job(D.explicit_dates)
dates_explicit.__doc__ = "Every ISO-looking date written in each question."
dates_month_day_range = _dates_job(D.month_day_range_dates)
dates_month_day_range.__doc__ = "'Month d-d' phrases of each question as start and end dates."
dates_month_year = _dates_job(D.month_year_dates)
dates_month_year.__doc__ = "'Month yyyy' phrases as the first and last day of the month."
dates_season = _dates_job(D.season_dates)
dates_season.__doc__ = "Season mentions with a year as date pairs."


def extract_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category names each question mentions."""
    categories = read_table(spark, data_dir, "categories")
    return C.extract_categories(load_questions(spark, data_dir), "question_id", "question", categories)


def extract_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI names each question mentions."""
    return C.extract_kpis(load_questions(spark, data_dir), "question_id", "question")


def constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates, categories and KPIs of each question and its three retrieved chunks."""
    categories = read_table(spark, data_dir, "categories")
    run = RunFolder(spark, "constraints")
    questions = spread_small_scan(run.write_read("questions", load_questions(spark, data_dir)), "question_id")
    chunks, index = materialised_index(spark, data_dir, "constraints")
    retrieved = retrieve_for_questions(questions, chunks, index)
    return C.merged_constraints(questions, retrieved, chunks, categories)


def campaign_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion campaigns and their date windows from the knowledge base."""
    return C.campaigns(kb.load_corpus(spark, data_dir))


def question_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One date window per question: a named campaign, else its own dates."""
    return C.question_windows(load_questions(spark, data_dir), C.campaigns(kb.load_corpus(spark, data_dir)))


def policy_return_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows per category from the current policy files."""
    return C.return_windows(kb.load_corpus(spark, data_dir), read_table(spark, data_dir, "categories"))


def route_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword-rule route of each question with its hit counts."""
    return RT.route_by_keywords(load_questions(spark, data_dir))


def routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.normalised_routes(load_questions(spark, data_dir), read_table(spark, data_dir, "model_replies"))


def route_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned router label per question, keyword rule as fallback."""
    return routes(spark, data_dir)


def route_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which questions need retrieval and which a data query."""
    return RT.route_plan(routes(spark, data_dir))


def route_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted routes against labelled routes."""
    return RT.route_accuracy(routes(spark, data_dir), read_table(spark, data_dir, "eval_labels"))


__all__ = ["build_chunks"]


# --- reference SQL (DuckDB dialect) over the raw tables, for tests ------------------------

#: One accepted JSON line per question id, earliest received first.
QUESTIONS_LOAD_SQL = r"""
WITH typed AS (
  SELECT line_id, received_at,
    CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN j ->> '$.id' END AS question_id,
    CASE WHEN json_type(j, '$.question') = 'VARCHAR' THEN j ->> '$.question' END AS question,
    coalesce(CASE WHEN json_type(j, '$.format_hint') = 'VARCHAR' THEN j ->> '$.format_hint' END,
             CASE WHEN json_type(j, '$.formathint') = 'VARCHAR' THEN j ->> '$.formathint' END, 'str') AS format_hint
  FROM (SELECT line_id, received_at, raw AS j FROM question_log
        WHERE NOT regexp_matches(raw, '^\s*$') AND json_valid(raw) AND json_type(raw) = 'OBJECT')
)
SELECT question_id, question, format_hint, line_id, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY received_at, line_id) AS rn
  FROM typed WHERE coalesce(question_id, '') <> '' AND coalesce(question, '') <> '')
WHERE rn = 1
"""

#: Keyword hit counts and the keyword route of every question.
ROUTE_KEYWORDS_SQL = f"""
WITH q AS ({QUESTIONS_LOAD_SQL}), t AS (SELECT question_id, lower(question) AS s FROM q),
h AS (
  SELECT question_id,
    (contains(s, 'policy')::INT + contains(s, 'return')::INT + contains(s, 'definition')::INT
     + contains(s, 'kpi')::INT + contains(s, 'formula')::INT + contains(s, 'what is')::INT
     + contains(s, 'explain')::INT + contains(s, 'calendar')::INT) AS doc_hits,
    (contains(s, 'top')::INT + contains(s, 'total')::INT + contains(s, 'sum')::INT
     + contains(s, 'count')::INT + contains(s, 'average')::INT + contains(s, 'revenue')::INT
     + contains(s, 'quantity')::INT + contains(s, 'all-time')::INT + contains(s, 'by revenue')::INT) AS query_hits,
    (contains(s, 'during')::INT + contains(s, '1997')::INT + contains(s, 'summer')::INT
     + contains(s, 'winter')::INT + contains(s, 'spring')::INT + contains(s, 'fall')::INT
     + contains(s, 'june')::INT + contains(s, 'july')::INT + contains(s, 'august')::INT) AS period_hits
  FROM t)
SELECT question_id, doc_hits, query_hits, period_hits,
  CASE WHEN doc_hits > 0 AND query_hits = 0 AND period_hits = 0 THEN 'rag'
       WHEN query_hits > 0 AND period_hits = 0 THEN 'sql' ELSE 'hybrid' END AS route
FROM h
"""

#: The router's label of the earliest reply, else the keyword route.
ROUTE_NORMALISE_SQL = f"""
WITH q AS ({QUESTIONS_LOAD_SQL}), rk AS ({ROUTE_KEYWORDS_SQL}),
r AS (SELECT question_id, lower(trim(raw_route)) AS label FROM (
        SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY generated_at, reply_id) AS rn FROM model_replies)
      WHERE rn = 1),
lab AS (SELECT q.question_id,
          CASE WHEN contains(label, 'rag') AND NOT contains(label, 'hybrid') THEN 'rag'
               WHEN contains(label, 'sql') AND NOT contains(label, 'hybrid') THEN 'sql'
               WHEN contains(label, 'hybrid') THEN 'hybrid' END AS m
        FROM q LEFT JOIN r USING (question_id))
SELECT question_id, coalesce(m, rk.route) AS route, CASE WHEN m IS NULL THEN 'fallback' ELSE 'model' END AS method
FROM lab JOIN rk USING (question_id)
"""

#: Which questions need retrieval and which a data query.
ROUTE_PLAN_SQL = f"""
SELECT question_id, route, route IN ('rag', 'hybrid') AS needs_docs, route IN ('sql', 'hybrid') AS needs_sql
FROM ({ROUTE_NORMALISE_SQL})
"""

#: Labelled routes against predicted ones.
ROUTE_ACCURACY_SQL = f"""
WITH p AS ({ROUTE_NORMALISE_SQL}), c AS (SELECT l.expected_route = p.route AS hit FROM eval_labels l JOIN p USING (question_id))
SELECT count_if(hit)::BIGINT AS matches, count(*)::BIGINT AS total,
       CASE WHEN count(*) > 0 THEN floor(100 * count_if(hit) / count(*))::INT END AS percent
FROM c
"""

#: Every ISO-looking date in each question, left to right.
DATES_EXPLICIT_SQL = f"""
WITH q AS ({QUESTIONS_LOAD_SQL})
SELECT question_id, regexp_extract_all(question, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS dates FROM q
"""

#: Category names each question mentions, sorted.
EXTRACT_CATEGORIES_SQL = f"""
WITH q AS ({QUESTIONS_LOAD_SQL})
SELECT q.question_id,
       coalesce(list_sort(list_distinct(list(c.category_name) FILTER (WHERE c.category_name IS NOT NULL))), []::VARCHAR[]) AS categories
FROM q LEFT JOIN categories c ON contains(lower(q.question), lower(c.category_name)) GROUP BY q.question_id
"""

#: KPI names each question mentions, sorted.
EXTRACT_KPIS_SQL = f"""
WITH q AS ({QUESTIONS_LOAD_SQL})
SELECT question_id,
       list_sort(list_filter(['AOV', 'Gross Margin', 'Revenue', 'Quantity', 'Discount'],
                             lambda k: contains(lower(question), lower(k)))) AS kpis
FROM q
"""

#: Common table expressions ``kb`` (current files), ``sec`` (non-blank
#: sections with their 1-based index) and ``cal`` (parsed calendar sections).
CAMPAIGN_SECTIONS_CTE = f"""
kb AS ({KB_LOAD_SQL}),
parts AS (
  SELECT path, list_filter(string_split(content, chr(10) || '## '), lambda s: {_sql_strip("s")} <> '') AS secs FROM kb),
sec AS (SELECT path, unnest(secs) AS section, generate_subscripts(secs, 1) AS i FROM parts),
cal AS (
  SELECT DISTINCT
    {_sql_strip("CASE WHEN i = 1 THEN regexp_replace(split_part(section, chr(10), 1), '^##? ', '') ELSE split_part(section, chr(10), 1) END")} AS name,
    try_strptime(regexp_extract(section, '(?m)^- Dates: ([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}) to ([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})[{_SQL_WS}]*$', 1), '%Y-%m-%d')::DATE AS start_date,
    try_strptime(regexp_extract(section, '(?m)^- Dates: ([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}) to ([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})[{_SQL_WS}]*$', 2), '%Y-%m-%d')::DATE AS end_date,
    CASE WHEN regexp_matches(section, '- Notes:([^\\n]*)') THEN {_sql_strip("regexp_extract(section, '- Notes:([^\\n]*)', 1)")} END AS notes
  FROM sec)
"""

#: Promotion campaigns with their windows.
CAMPAIGN_CALENDAR_SQL = f"WITH {CAMPAIGN_SECTIONS_CTE} SELECT * FROM cal WHERE start_date IS NOT NULL AND end_date IS NOT NULL"

#: English month names, January to December, as a DuckDB list.
_SQL_MONTHS = "['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december']"
_SQL_MONTH_ALT = "january|february|march|april|may|june|july|august|september|october|november|december"


def _sql_month_number(x: str) -> str:
    """Two-digit month number of a month-name expression."""
    return f"lpad(list_position({_SQL_MONTHS}, lower({x}))::VARCHAR, 2, '0')"


#: Month-day ranges of each question as date pairs.
DATES_MONTH_DAY_RANGE_SQL = f"""
WITH q AS ({QUESTIONS_LOAD_SQL}),
m AS (SELECT question_id,
        coalesce(nullif(regexp_extract(question, '(?:^|[^\\pL\\pN_])((?:19|20)[0-9]{{2}})(?:[^\\pL\\pN_]|$)', 1), ''), '1997') AS y,
        regexp_extract_all(question, '(?i)({_SQL_MONTH_ALT})[{_SQL_WS}]+([0-9]{{1,2}})-([0-9]{{1,2}})', 1) AS mo,
        regexp_extract_all(question, '(?i)({_SQL_MONTH_ALT})[{_SQL_WS}]+([0-9]{{1,2}})-([0-9]{{1,2}})', 2) AS d1,
        regexp_extract_all(question, '(?i)({_SQL_MONTH_ALT})[{_SQL_WS}]+([0-9]{{1,2}})-([0-9]{{1,2}})', 3) AS d2
      FROM q)
SELECT question_id,
  flatten(list_transform(range(1, len(mo) + 1), lambda i:
    [y || '-' || {_sql_month_number("mo[i]")} || '-' || lpad(d1[i], 2, '0'), y || '-' || {_sql_month_number("mo[i]")} || '-' || lpad(d2[i], 2, '0')])) AS dates
FROM m
"""


def _sql_last_day(y: str, m: str) -> str:
    """Last day of month ``m`` of year ``y`` as two digits (Gregorian leap years)."""
    return f"""CASE WHEN {m} IN ('01','03','05','07','08','10','12') THEN '31' WHEN {m} IN ('04','06','09','11') THEN '30'
      WHEN {y}::INT % 4 = 0 AND ({y}::INT % 100 <> 0 OR {y}::INT % 400 = 0) THEN '29' ELSE '28' END"""


#: First and last day of each month-year phrase.
DATES_MONTH_YEAR_SQL = f"""
WITH q AS ({QUESTIONS_LOAD_SQL}),
m AS (SELECT question_id,
        regexp_extract_all(question, '(?i)({_SQL_MONTH_ALT})[{_SQL_WS}]+([0-9]{{4}})', 1) AS mo,
        regexp_extract_all(question, '(?i)({_SQL_MONTH_ALT})[{_SQL_WS}]+([0-9]{{4}})', 2) AS yr
      FROM q)
SELECT question_id,
  flatten(list_transform(range(1, len(mo) + 1), lambda i:
    [yr[i] || '-' || {_sql_month_number("mo[i]")} || '-01', yr[i] || '-' || {_sql_month_number("mo[i]")} || '-' || {_sql_last_day("yr[i]", _sql_month_number("mo[i]"))}])) AS dates
FROM m
"""

_SQL_SEASON_RE = f"(?i)(summer|winter|spring|fall|autumn)[{_SQL_WS}]+(?:.*?[{_SQL_WS}]+)?([0-9]{{4}})"
def _dates_season_sql(repair_winter: bool) -> str:
    """Season phrases as date pairs; with ``repair_winter`` a winter without
    'december' ends on the last day of February of the next year."""
    if repair_winter:
        ny = "lpad((yr[i]::INT + 1)::VARCHAR, 4, '0')"
        feb = "'02'"
        winter_end = f"{ny} || '-02-' || {_sql_last_day(ny, feb)}"
    else:
        winter_end = "yr[i] || '-02-28'"
    return f"""
WITH q AS ({QUESTIONS_LOAD_SQL}),
m AS (SELECT question_id, contains(lower(question), 'june') AS june, contains(lower(question), 'december') AS dec,
        regexp_extract_all(question, '{_SQL_SEASON_RE}', 1) AS s, regexp_extract_all(question, '{_SQL_SEASON_RE}', 2) AS yr
      FROM q)
SELECT question_id,
  flatten(list_transform(range(1, len(s) + 1), lambda i:
    CASE lower(s[i])
      WHEN 'summer' THEN CASE WHEN june THEN [yr[i] || '-06-01', yr[i] || '-06-30'] ELSE [yr[i] || '-06-01', yr[i] || '-08-31'] END
      WHEN 'winter' THEN CASE WHEN dec THEN [yr[i] || '-12-01', yr[i] || '-12-31'] ELSE [yr[i] || '-12-01', {winter_end}] END
      WHEN 'spring' THEN [yr[i] || '-03-01', yr[i] || '-05-31']
      ELSE [yr[i] || '-09-01', yr[i] || '-11-30'] END)) AS dates
FROM m
"""


#: Season phrases as date pairs.
DATES_SEASON_SQL = _dates_season_sql(False)

#: Return-rule lines of the knowledge base.
_SQL_RULE_RE = f"(?m)^- (.+?)( \\(unopened\\))?: ([0-9]+)(?:–([0-9]+))?[{_SQL_WS}]+days"
#: Return windows per file, category and unopened flag.
POLICY_RETURN_DAYS_SQL = f"""
WITH kb AS ({KB_LOAD_SQL}),
m AS (SELECT path, regexp_extract_all(content, '{_SQL_RULE_RE}', 1) AS g1, regexp_extract_all(content, '{_SQL_RULE_RE}', 2) AS g2,
             regexp_extract_all(content, '{_SQL_RULE_RE}', 3) AS g3, regexp_extract_all(content, '{_SQL_RULE_RE}', 4) AS g4 FROM kb),
r AS (SELECT path, unnest(g1) AS name, unnest(g2) AS u, unnest(g3) AS a, unnest(g4) AS b, generate_subscripts(g1, 1) AS pos FROM m),
k AS (SELECT path, {_sql_strip("name")} AS category_name, coalesce(u, '') <> '' AS unopened, a::INT AS min_days,
             coalesce(nullif(b, '')::INT, a::INT) AS max_days, pos FROM r)
SELECT path, category_name, unopened, min_days, max_days FROM (
  SELECT *, row_number() OVER (PARTITION BY path, category_name, unopened ORDER BY pos) AS rn
  FROM k WHERE category_name IN (SELECT category_name FROM categories))
WHERE rn = 1
"""

#: One window per question: the named campaign (longest name, then earliest
#: start, end, name), else the span of its own dates with winter repaired.
QUESTION_WINDOWS_SQL = f"""
WITH q AS ({QUESTIONS_LOAD_SQL}), {CAMPAIGN_SECTIONS_CTE},
c AS (SELECT DISTINCT name, start_date, end_date FROM cal
      WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND name <> ''),
h AS (SELECT q.question_id, c.name, c.start_date, c.end_date FROM q JOIN c ON contains(lower(q.question), lower(c.name))),
best AS (SELECT question_id, start_date, end_date FROM (
           SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY length(name) DESC, start_date, end_date, name) AS r
           FROM h) WHERE r = 1),
e AS ({DATES_EXPLICIT_SQL}), mdr AS ({DATES_MONTH_DAY_RANGE_SQL}), my AS ({DATES_MONTH_YEAR_SQL}),
se AS ({_dates_season_sql(True)}),
own AS (SELECT question_id,
          list_filter(list_transform(list_concat(e.dates, mdr.dates, my.dates, se.dates),
                                     lambda d: try_strptime(d, '%Y-%m-%d')::DATE), lambda d: d IS NOT NULL) AS ds
        FROM e JOIN mdr USING (question_id) JOIN my USING (question_id) JOIN se USING (question_id))
SELECT q.question_id,
  CASE WHEN best.question_id IS NOT NULL THEN best.start_date WHEN len(own.ds) > 0 THEN list_min(own.ds) END AS start_date,
  CASE WHEN best.question_id IS NOT NULL THEN best.end_date WHEN len(own.ds) > 0 THEN list_max(own.ds) END AS end_date,
  CASE WHEN best.question_id IS NOT NULL THEN 'campaign' WHEN len(own.ds) > 0 THEN 'dates' ELSE 'none' END AS source
FROM q LEFT JOIN best USING (question_id) LEFT JOIN own USING (question_id)
"""

#: Rejected non-blank question-log lines with their reason.
QUESTIONS_QUARANTINE_SQL = r"""
WITH v AS (
  SELECT line_id, received_at, raw, CASE WHEN json_valid(raw) THEN raw END AS valid_json
  FROM question_log WHERE NOT regexp_matches(raw, '^\s*$')),
o AS (SELECT *, coalesce(json_type(valid_json) = 'OBJECT', false) AS obj FROM v),
j AS (SELECT *, CASE WHEN obj THEN valid_json END AS doc FROM o),
t AS (
  SELECT *,
    CASE WHEN json_type(doc, '$.id') = 'VARCHAR' THEN doc ->> '$.id' END AS qid,
    CASE WHEN json_type(doc, '$.question') = 'VARCHAR' THEN doc ->> '$.question' END AS question
  FROM j)
SELECT line_id, received_at, raw,
  CASE WHEN NOT obj THEN 'not a json object'
       WHEN coalesce(qid, '') = '' THEN 'missing id'
       WHEN coalesce(question, '') = '' THEN 'missing question' END AS reason
FROM t
WHERE NOT obj OR coalesce(qid, '') = '' OR coalesce(question, '') = ''
"""
