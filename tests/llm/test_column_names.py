"""Input columns come back unchanged, whatever they are called."""

import pytest

from basketlens.llm.mixing import mixed_documents, take_words
from basketlens.llm.near_copies import first_copies, link_copies
from basketlens.llm.quality_rules import judge, keep_good
from basketlens.llm.repeats import remove_repeats

#: Names that the operators use themselves, for a column or on the way, and an odd one.
NAMES = ["label", "n_links", "class_id", "key", "doc", "start", "epochs", "size", "taken", "n_words", "kept", "n_bytes", "Copies", "an odd.name"]
TEXTS = [" ".join(f"word{(k * i) % 97}" for i in range(60)) for k in (1, 1, 5, 7)]


@pytest.mark.parametrize(
    "operator, new",
    [
        (link_copies, ["class_id_", "n_links_", "n_copies"]), (first_copies, []), (remove_repeats, ["n_bytes_", "n_removed", "n_spans", "kept_sha256"]),
        (take_words, ["size_", "source_size", "target", "taken_"]), (mixed_documents, []), (lambda d: keep_good(d, []), []), (lambda d: judge(d, []), None),
    ],
)
def test_columns_come_back(spark, operator, new):
    rows = [(k, t, "web", *[f"{name} {k}" for name in NAMES]) for k, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *NAMES])
    out = operator(docs)
    assert [c for c in out.columns if c in docs.columns] and set(docs.columns) <= set(out.columns)
    assert new is None or sorted(set(out.columns) - set(docs.columns)) == sorted(new)
    got = out.select("doc_id", *[f"`{name}`" for name in NAMES]).collect()
    assert got and all(tuple(r)[1:] == rows[r.doc_id][3:] for r in got)
