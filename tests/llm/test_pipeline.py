"""The corpus pipeline, stage by stage, on rows made for the test."""

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, ids string"
ENGLISH = "the and with from house water people there every small river under light morning".split()
GERMAN = "der die und mit von haus wasser leute jeder klein fluss unter licht morgen schön".split()


def made_documents():
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(GERMAN if i % 3 else ENGLISH) for _ in range(60)),
             ("de" if i % 3 else "en") if i % 7 else None, f"s{i % 4}", 1, "clash") for i in range(120)]
    copy = rows[4][1]
    # A made-up credential.  Two rows have no id, one of them a text of its own.
    rows += [(200, copy, "de", "s1", 1, None), (201, copy + " ende", "de", None, 1, None),
             (202, rows[0][1] + ' token = "abcd1234efgh5678"', "en", "s1", 1, None)]
    return rows + [(203, None, "en", "s1", None, None), (204, "", None, None, 0, None), (205, "12 34", "en", "s1", 5, None),
                   rows[7], (None, " ".join(reversed(rows[5][1].split())), "de", "s1", 1, None), (None, copy, "de", "s1", 1, None)]


def test_stages_follow_one_another(spark, tmp_path):
    docs = spark.createDataFrame(made_documents(), DOCUMENTS)
    columns, left = docs.columns, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        left.append(docs.collect())
        assert number == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
    languages, distinct, redacted, mixed, encoded = left
    everyone = {r[0] for r in made_documents()}
    assert {r.doc_id for r in languages} == everyone - {203, 204, 205} and all(r.lang for r in languages)
    assert {r.doc_id for r in distinct} == everyone - {200, 201, 202, 203, 204, 205}
    assert len(distinct) == len({r.doc_id for r in distinct})
    assert len(redacted) == len(distinct) and not any("abcd1234" in r.text for r in redacted)
    assert all(r.n_chars == len(r.text) for r in redacted + mixed)
    assert len(encoded) == len(mixed) and all(r.intact and r.n_tokens for r in encoded)


@pytest.mark.parametrize("number", range(len(corpus_pipeline.STAGES)))
def test_stages_take_empty_tables(spark, number):
    assert corpus_pipeline.STAGES[number][1](spark, spark.createDataFrame([], DOCUMENTS), "").count() == 0


def test_secrets_are_redacted_and_documents_stay(spark):
    docs = spark.createDataFrame(made_documents(), DOCUMENTS)
    got = {r.doc_id: r for r in corpus_pipeline.redact_credentials(spark, docs, "").collect()}
    assert len(got) == len({r[0] for r in made_documents()})
    assert got[202].text.endswith('[secret]"') and got[202].n_chars == len(got[202].text) and got[203].text is None
