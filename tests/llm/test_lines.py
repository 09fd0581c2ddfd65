"""Line dedup against a plain version on made-up documents."""

from collections import defaultdict

import pytest

from basketlens.llm import lines
from basketlens.llm.lines import drop_repeated_lines

LONG = "This Notice stands at the end of every page of it"
OTHER = "é" * 39 + "A"
SCHEMA = "doc_id long, text string, n_lines string, `an odd name` int"
#: Odd rows: no text, no line, white space only, a missing id, a line repeated in one document, a document delivered twice.
ROWS = [
    (1, f"a\n{LONG}\nb"), (2, f"  {LONG.lower()}\t\r\nx"), (3, f"{LONG}\n{LONG}\n"), (4, LONG.upper()), (5, f"{LONG}\nlast\n{LONG}"),
    (6, None), (7, ""), (8, "\n\n"), (None, f"{LONG}\n{OTHER}"), (9, OTHER), (10, f"{OTHER}\nend"), (11, OTHER.replace("A", "a")),
    (12, f"{OTHER[:-1]}"), (12, f"{OTHER}\nmore"), (13, " \x0b" * 30), (14, "x " * 30_000),
]


def plain(rows, min_chars, min_docs):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()

    docs = defaultdict(list)
    for doc, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            docs[k].append(-1 if doc is None else doc)
    out = []
    for doc, text in rows:
        old = (text or "").split("\n")
        new = [x for x in old if len(key(x)) < min_chars or len(docs[key(x)]) < min_docs or max(docs[key(x)]) == doc]
        out.append((doc, "\n".join(new), len(old), len(old) - len(new)))
    return sorted(out, key=str)


@pytest.mark.parametrize("rows, batches", [(ROWS, 2), (ROWS, 4), (ROWS, 7), (ROWS[:1], 4), ([], 4)])
def test_lines_equal_the_plain_version(spark, monkeypatch, rows, batches):
    monkeypatch.setattr(lines, "BATCHES", batches)
    docs = spark.createDataFrame([(*r, "mine", 5) for r in rows], SCHEMA).repartition(3)
    out = drop_repeated_lines(docs)
    assert out.columns == [*docs.columns, "n_lines_", "n_dropped"]
    got = out.collect()
    assert all((r.n_lines, r["an odd name"]) == ("mine", 5) for r in got)
    assert sorted([(r.doc_id, r.text, r.n_lines_, r.n_dropped) for r in got], key=str) == plain(rows, 40, 5)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run")]
