"""The stages of the corpus pipeline on a small made-up corpus with odd rows and clashing names."""

import os
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from roster_engine.llm import quality
from roster_engine.session import checkpoint_root
from tests.llm.rows import prose

SCHEMA = "doc_id long, text string, lang string, source string, quality int, leak int, Mix int, row_number long"


def rows_of(texts):
    return [(k, " ".join(t) if t is not None else None, "en", f"s{i % 2}", 77, 78, 79, i) for i, (k, t) in enumerate(texts)]


@pytest.fixture()
def folder(spark, tmp_path):
    spark.createDataFrame([("item", " ".join(prose(50, 20)))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return tmp_path


def test_every_stage_keeps_the_columns_and_drops_the_right_rows(spark, folder):
    base = prose(1, 300)
    texts = [(1, base), (2, [*base[:150], "changed", *base[151:]]), (1, base), (None, prose(2, 80)), (None, prose(2, 80)), (5, [*prose(3, 40), *prose(50, 20)]), (6, prose(4, 90)), (7, None), (8, ["few", "words"])]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    seen = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, str(folder))
        assert out.columns == docs.columns, name
        docs = spark.createDataFrame(out.collect(), SCHEMA)
        assert all((r["quality"], r["leak"], r["Mix"]) == (77, 78, 79) and r.row_number < 9 for r in docs.collect())
        seen.append(Counter(r.doc_id for r in docs.collect()))
    assert seen[0] == {1: 2, 2: 1, None: 2, 5: 1, 6: 1}
    assert seen[1] == {1: 1, None: 1, 5: 1, 6: 1}
    assert seen[2] == {1: 1, None: 1, 6: 1}
    assert set(seen[3]) <= set(seen[2])


def test_near_copies_write_no_copy_of_the_texts(spark, folder):
    docs = spark.createDataFrame(rows_of([(i, prose(i, 3000)) for i in range(40)]), SCHEMA)
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.iterdir())
    assert corpus_pipeline.keep_one_of_each_group(spark, docs, str(folder)).count() == 40
    made = [x for path in set(root.iterdir()) - before for x in path.rglob("*.parquet")]
    assert sum(x.stat().st_size for x in made) < 40_000


def test_stages_pass_on_an_empty_table(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, str(folder)).collect() == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_the_whole_run_ends_in_token_places(spark, folder):
    spark.createDataFrame(rows_of([(i, prose(i, 60)) for i in range(6)]), SCHEMA).write.parquet(str(folder / "documents.parquet"))
    before = set(os.listdir(checkpoint_root(spark).removeprefix("file:")))
    assert corpus_pipeline.run(spark, str(folder)).count() > 0
    made = {x.removeprefix("roster-").rsplit("-", 1)[0] for x in set(os.listdir(checkpoint_root(spark).removeprefix("file:"))) - before}
    assert made == {*(name.replace(" ", "-") for name, _ in corpus_pipeline.STAGES), "tokens"}


def test_small_languages_stay(spark):
    english = [f"the {a} of the {b} and the {a} to {b} in that" for a, b in zip(prose(1, 25), prose(2, 25))]
    swedish = "och det är en bok som jag har läst på vägen till ån där vi åt lunch med två vänner från byn " * 4
    rows = [(i, " ".join([*english[i % 25 :], *prose(i, 200)]), "en") for i in range(1500)]
    rows += [(-1, " ".join(dict.fromkeys((swedish + " ".join(prose(7, 90))).split())), "sv"), (-2, rows[0][1], None)]
    got = quality.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("doc_id < 0").collect()
    assert {r.doc_id: (r["quality"].kept, r["quality"].word_distance is None) for r in got} == {-1: (True, True), -2: (True, False)}
