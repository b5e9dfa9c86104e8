"""The stages of the corpus pipeline on rows whose ids are null or repeat. All texts are made up."""

import random

import corpus_pipeline

DRAW = random.Random(8)
COMMON = ["the", "and", "of", "to", "that", "with", "have", "be"]


def made_up_text(n_lines=12):
    word = lambda: "".join(DRAW.choice("aeioubdgklmnprst") for _ in range(DRAW.randint(3, 8)))
    line = lambda: " ".join(word() if k % 3 else DRAW.choice(COMMON) for k in range(12)) + "."
    return "\n".join(line() for _ in range(n_lines))


def test_rows_with_null_and_repeated_ids_pass_every_stage_by_themselves(spark, tmp_path):
    a, b, c, d, e = (made_up_text() for _ in range(5))
    shared = made_up_text(3)
    bad = "| # | % " * 40
    rows = [
        (None, a), (None, bad), (None, b), (None, b),  # two good texts without an id, one of them twice
        (1, c), (1, bad), (1, c),  # one id: a good text twice and a bad one
        (2, d + "\n" + shared), (2, e + "\n" + shared),  # one id, two texts with a common passage
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = []
    for name, stage in corpus_pipeline.STAGES:
        path = f"{tmp_path}/{name}"
        stage(spark, docs, "").write.parquet(path)
        docs = spark.read.parquet(path)
        found.append(docs)
    texts = lambda frame: sorted(((r.doc_id, r.text) for r in frame.collect()), key=repr)
    expect = lambda wanted: sorted(wanted, key=repr)
    assert texts(found[0]) == expect([r for r in rows if r[1] != bad])
    assert texts(found[1]) == expect([(None, a), (None, b), (1, c), rows[7], rows[8]])
    # The full stop before the common passage is common too.
    assert texts(found[2]) == expect([(None, a), (None, b), (1, c), rows[7], (2, e[:-1])])
    starts = sorted((r.doc_id for r in found[3].collect() if r.start == 0), key=repr)
    assert starts == expect([None, None, 1, 2, 2])


def test_odd_tables_pass_every_stage(spark, tmp_path):
    """Null and empty texts, an empty table, and columns named like those the stages might use."""
    good = made_up_text()
    schema = "doc_id long, text string, place string, rest string, row_key string, id int, block int"
    rows = [(1, good, "p", "r", "k", 7, 8), (2, good, "p2", "r2", "k2", 7, 8), (3, None, "", "", "", 0, 0), (4, "", None, None, None, None, None)]
    for name, some in (("rows", rows), ("none", [])):
        docs = spark.createDataFrame(some, schema)
        for stage_name, stage in corpus_pipeline.STAGES[:3]:
            alone = {r.doc_id for r in stage(spark, spark.createDataFrame(some, schema), "").collect()}
            assert alone == (set() if not some else {1, 3, 4} if stage_name == "near duplicates" else {1} if stage_name == "repeated passages" else {1, 2})
            path = f"{tmp_path}/{name}-{stage_name}"
            stage(spark, docs, "").write.parquet(path)
            docs = spark.read.parquet(path)
        names = [field.split()[0] for field in schema.split(", ")]
        assert [tuple(r[n] for n in names) for r in docs.collect()] == some[:1]
        pieces = corpus_pipeline.STAGES[3][1](spark, docs, "")
        assert {r.doc_id for r in pieces.collect()} == {r[0] for r in some[:1]}
