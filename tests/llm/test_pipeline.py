"""Corpus stages on made-up documents with null and repeated ids."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_shared_lines, corpus_pipeline.drop_repeats])
def test_rows_with_null_or_repeated_ids_keep_their_own_text(spark, stage):
    ids = [None, None, None, 4, 4, 5]
    rows = [(doc_id, f"text number {i}", f"lang {i}", None if i == 1 else "web", 13) for i, doc_id in enumerate(ids)]
    rows.append((5, rows[5][1], "again", "web", 13))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    found = stage(spark, docs, "")
    assert found.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
    assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)


def test_one_row_of_each_group_of_near_copies_stays(spark):
    words = [f"word{i}" for i in range(100)]
    copy, near, other = " ".join(words), " ".join(words[:-1] + ["end"]), " ".join(reversed(words))
    rows = [(3, copy), (3, near), (3, copy), (None, copy), (4, near), (3, other), (None, "a b"), (None, "c d"), (7, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "en", "web", 1) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    found = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    copies = [row for row in found if row[1] in (copy, near)]
    assert len(copies) == 1 and copies[0][0] == 3
    assert sorted((r for r in found if r not in copies), key=str) == sorted(
        [(3, other), (None, "a b"), (None, "c d"), (7, None), (8, "")], key=str)
