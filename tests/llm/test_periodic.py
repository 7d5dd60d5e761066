"""Periodic runs against a search by every distance, on made-up texts."""

import random

from roster_engine.llm import periodic
from tests.llm.rows import corpus, empty


def plain_runs(words, least=24, times=3):
    found = []
    for period in range(1, len(words) // times + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            part = words[at : end + period]
            if end > at and len(part) >= max(least, times * period) and not any(part[q:] == part[:-q] for q in range(1, period)):
                found.append((at, len(part), period))
            at = end + 1
    return sorted(found, key=lambda x: (x[0], x[2]))


def looping_text(seed):
    pick = random.Random(seed)
    words = []
    for _ in range(pick.randint(0, 6)):
        kinds = pick.choice([2, 3, 50])
        part = [f"w{pick.randrange(kinds)}" for _ in range(pick.choice([1, 2, 3, 5, 12, 15, 16, 17, 22, 23, 24, 31, 60]))]
        words += (part * 6)[: int(len(part) * pick.uniform(1, 5))]
    return words


def test_finds_every_run_and_keeps_its_first_period(spark):
    texts = [looping_text(i) for i in range(300)]
    table = spark.createDataFrame([(i, " \n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    seen = 0
    for row in periodic.collapsed(table).collect():
        words = texts[row.doc_id]
        runs = [tuple(r) for r in row.periodic.runs]
        assert runs == plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.periodic.text == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert row.periodic.n_words == len(words)
        seen += len(runs)
    assert seen > 200


def test_long_periods_in_a_long_text(spark):
    pick = random.Random(1)
    part = [f"w{pick.randrange(1000)}" for _ in range(7001)]
    text = ["start", *part, *part, *part, *part[:500], "end"]
    got = periodic.collapsed(spark.createDataFrame([(1, " ".join(text))], "doc_id long, text string")).first().periodic
    assert [tuple(r) for r in got.runs] == [(1, 3 * 7001 + 500, 7001)]
    assert got.text == " ".join(["start", *part, "end"])


def test_the_run_with_most_periods_comes_first(spark):
    text = "a b c " * 10 + "x " + "d e " * 15 + "y " + "f g " * 15
    row = periodic.run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 31, 30, 2, 15000)
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None)


def test_other_columns_and_odd_rows_stay(spark):
    docs = corpus(spark).withColumnRenamed("row", "periodic_row")
    got = periodic.collapsed(docs)
    assert got.columns == [*docs.columns, "periodic"]
    assert sorted(map(str, got.drop("periodic").collect())) == sorted(map(str, docs.collect()))
    assert periodic.collapsed(empty(spark)).collect() == []
