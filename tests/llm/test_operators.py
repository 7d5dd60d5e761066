"""Every operator against a plain version of its rule, on small corpora with odd rows."""

import math
import os
import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions

import corpus_pipeline
from roster_engine.llm import contamination, dialogue, language_model, licenses, mixture, passages, quality, secrets, similarity, tokens
from roster_engine.llm.words import pick
from roster_engine.session import checkpoint_root
from tests.llm.rows import corpus, empty, prose


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def docs(spark):
    return corpus(spark).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r[0], r[1]) for r in docs.collect()]


def test_language_model_counts_every_training_word(docs, rows):
    learned, want = Counter(), []
    for key, text in rows:
        if key is None or not language_model.held_out(str(key)):
            learned.update([*split((text or "").lower()), "\n"])
    total = sum(learned.values())
    for key, text in rows:
        words = [*split((text or "").lower()), "\n"]
        base = sum(math.log10((learned[w] + 1) / (total + len(learned) + 1)) for w in words)
        want.append((str(key), len(words), sum(learned[w] > 0 for w in words), total, round(base, 6)))
    got = language_model.scored(docs).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == sorted(want)


def test_language_model_keeps_every_sequence_that_recurs(spark):
    texts = {i: prose(i, 8000) for i in range(40)} | {40: [], 41: ["new", *prose(1, 50)]}
    table = spark.createDataFrame([(k, " ".join(v)) for k, v in texts.items()], "doc_id long, text string").repartition(5)
    counts = [Counter(), Counter(), Counter()]
    for key, words in texts.items():
        if not language_model.held_out(str(key)):
            line = ["\n", *words, "\n"]
            counts[0].update(line[1:])
            for n in (2, 3):
                counts[n - 1].update(zip(*[line[i:] for i in range(n)]))
    place = {w: i for i, w in enumerate(counts[0])}
    longer = [{tuple(place[w] for w in g): c for g, c in level.items() if c > 1} for level in counts[1:]]
    total = sum(counts[0].values()) + len(place) + 1
    model = language_model.Automaton(total, list(counts[0].values()), longer)
    got = {r.doc_id: r.score for r in language_model.scored(table).collect()}
    for key, words in texts.items():
        line = [*words, "\n"]
        alone = [math.log10((counts[0][w] + 1) / total) for w in line]
        assert got[key] == pytest.approx(model.score([place.get(w, -1) for w in line], alone, place["\n"]))


def test_automaton_probabilities_add_up_to_one():
    singles = [50, 30, 20]  # words 0, 1 and 2; nothing else was seen
    total = sum(singles) + len(singles) + 1
    model = language_model.Automaton(total, singles, [{(0, 1): 20, (0, 2): 5, (1, 0): 10}, {(0, 1, 0): 8}])
    alone = [math.log10((n + 1) / total) for n in singles]
    for history in ([], [0], [1], [0, 1], [2, 0]):
        before = model.score(history, [alone[w] for w in history], -1)
        after = [model.score([*history, w], [alone[x] for x in [*history, w]], -1) for w in range(3)]
        after.append(model.score([*history, -1], [*[alone[x] for x in history], math.log10(1 / total)], -1))
        assert sum(10 ** (x - before) for x in after) == pytest.approx(1)


def test_quality_drops_clutter_and_repetition(spark):
    good = "The cat sat on the mat and it was good for all of us to see that in the sun. "
    texts = [" ".join(good.split()[i % 19] + f"x{i}" * (i % 3 == 0) for i in range(400)) for _ in range(20)]
    texts += ["### $$$ %%% " + " ".join(f"a{i}###%%%&&&" for i in range(200)), "same five words come again " * 30, None, "too short"]
    out = quality.judged(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string"))
    assert {r.doc_id for r in out.where("quality.kept").collect()} == set(range(20))


def test_quality_drops_short_tables_and_keeps_short_prose(spark):
    # Made-up texts in which a third of all words are common ones, and table rows without any.
    def text(i, n, table=False):
        draw = random.Random(i)
        common = "the of and to in is that for it was on with as are by".split()
        return " ".join("|" if table and k % 2 else draw.choice(common) if not table and draw.random() < 0.35 else f"x{draw.randrange(5000)}" for k in range(n))

    rows = [(i, text(i, 600), "en") for i in range(200)]
    rows += [(1000 + i, text(1000 + i, 70 + i), "en") for i in range(60)] + [(2000 + i, text(2000 + i, 90 + i, True), "en") for i in range(50)]
    kept = {r.doc_id for r in quality.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("quality.kept").collect()}
    assert not [k for k in kept if k >= 2000]
    assert len([k for k in kept if 1000 <= k < 2000]) >= 58


def test_marks_benchmark_words(spark, docs):
    shared = prose(2, 60)[20:32]
    items = spark.createDataFrame([(1, " ".join(shared)), (2, "One"), (3, None), (4, ""), (None, "no key")], "item_id long, text string")
    got = {r.doc_id: (r.leak.n_hit, r["leak"]["items"]) for r in contamination.marked(docs, items).collect()}
    assert {k: v for k, v in got.items() if v[0]} == {4: (12, ["1"]), 5: (12, ["1"]), 7: (1, ["2"]), 8: (1, ["2"]), None: (2, [])}


def test_parses_transcripts(spark):
    made = "System: be kind\nUser: what is this?\nAssistant: a test\nof two lines\nUser: thanks"
    turns = [(0, "system"), (1, "user"), (2, "assistant"), (4, "user")]
    model = dialogue.learned(spark.createDataFrame([(made, turns)] * 20, "text string, turns array<struct<line:int,role:string>>"))
    out = dialogue.parsed(spark.createDataFrame([(1, made), (2, None), (3, "")], "conv_id long, text string"), model)
    got = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in out.collect()}
    assert got == {1: [("system", "be kind"), ("user", "what is this?"), ("assistant", "a test\nof two lines"), ("user", "thanks")], 2: [], 3: []}


def test_token_table_gives_the_librarys_ids(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    odd = spark.createDataFrame([(20, "a\xa0  b"), (21, "  it's\n\n so "), (22, "　 z  q")], "doc_id long, text string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)
    tokenizer = Tokenizer.from_file(vocabulary)
    for name, table in (("odd", odd), ("docs", docs)):
        tokens.write_tokens(table, str(tmp_path / name), vocabulary)
        got = tokens.read_tokens(spark, str(tmp_path / name)).orderBy("start").collect()
        want = sorted(((r[0], tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [0]) for r in table.collect()), key=str)
        assert sorted(((r.key, r.ids) for r in got), key=str) == want
        assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
        assert [r.key for r in got if r.key is not None] == sorted(r.key for r in got if r.key is not None)


def test_links_weak_parts_of_a_credential_only_near_strong_ones():
    key = "aB3dE6gH9jK2mN5pQ8sT1vW4yZ7bC0eF3hI6kL9n"  # made up
    alone, near = f"id {key} end", f"AKIAMADEUPFORTESTS {key} and\n\nfar {key}"
    assert secrets.strong_spans(alone) == []
    spans = secrets.linked_spans(near, secrets.strong_spans(near))
    assert spans == [(near.index(key), near.index(key) + 40, "key")]
    assert secrets.strong_spans("token:token:abcdefghij") == []  # the first match takes the second name


def test_links_keys_in_environment_files():
    key = "aB3dE6gH9jK2mN5pQ8sT1vW4yZ7bC0eF3hI6kL9n"  # made up, as is the identifier
    text = f"AWS_ACCESS_KEY_ID=AKIAMADEUPFORTESTS\nAWS_SECRET_ACCESS_KEY={key}\n"
    assert secrets.linked_spans(text, secrets.strong_spans(text)) == [(text.index(key), text.index(key) + 40, "key")]
    longer = text.replace(key, key + "=")
    assert secrets.linked_spans(longer, secrets.strong_spans(longer)) == []


def test_a_key_mixes_digits_and_letters_within_its_own_length():
    text = f"AKIAMADEUPFORTESTS {'a1' * 20},Name"  # made up
    assert secrets.linked_spans(text, secrets.strong_spans(text)) == []


def test_links_as_a_comparison_of_all_spans_does():
    pick = random.Random(5)
    parts = ["AKIAMADEUPFORTESTS", "password=abcdefgh12", "login: someone", "https://host.example/a", "aB3dE6gH9jK2mN5pQ8sT1vW4yZ7bC0eF3hI6kL9n", "\n \n", "filler " * 9]  # made up
    for _ in range(60):
        text = " ".join(pick.choices(parts, k=25))
        strong = secrets.strong_spans(text)
        paragraph = [len(re.findall(r"\n[ \t\r]*\n", text[: i + 1] + "x")) for i in range(len(text))]
        want = []
        for kind, pattern, partners in secrets.WEAK:
            for m in pattern.finditer(text):
                a, b = m.span()
                near = [x for x, y, k in strong if k in partners and x <= b + 90 and y >= a - 90 and paragraph[x] == paragraph[a]]
                if near and not any(x < b and a < y for x, y, _ in strong):
                    want.append((a, b, kind))
        assert secrets.linked_spans(text, strong, 90) == want


def test_scans_of_long_repetitive_texts_end_soon():
    text = "AKIAMADEUPFORTESTS " + "a1-" * 200_000 + "password=abcdefgh12 login: me " * 10_000  # made up
    words = "under the mit license ".split() * 100_000
    began = time.process_time()
    assert len(secrets.linked_spans(text, secrets.strong_spans(text))) == 10_000
    phrases, accepted = licenses.notices(words)
    assert [x[0] for x in phrases] == [x[0] for x in accepted] == list(range(0, len(words), 4))
    assert time.process_time() - began < 30


def test_removes_repeated_passages(docs, rows):
    owner, want = {}, []
    for key, text in rows:
        words = split(text)
        for i in range(len(words) - 49 if key is not None else 0):
            window = tuple(words[i : i + 50])
            owner[window] = min(key, owner.get(window, key))
    for key, text in rows:
        words = split(text)
        gone = {i + j for i in range(len(words) - 49) if key is not None and owner[tuple(words[i : i + 50])] < key for j in range(50)}
        want.append((str(key), len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert sorted((str(r[0]), *r[1:]) for r in passages.without_repeats(docs).collect()) == sorted(want)


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_groups_near_copies(docs, n, percent):
    got = {r.doc_id: r.component for r in similarity.near_copies(docs, n, percent).collect()}
    assert got == {k: {2: 1, 3: 1, 8: 7}.get(k, k) for k in [*range(1, 14), None]}


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d = (" ".join(prose(i, 100)) for i in range(4))
    rows = [(5, a), (5, a), (2, a), (7, b), (7, b), (None, c), (None, c), (2, d), (9, a), (None, d)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_each_group(spark, table, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(2, a), (7, b), (None, c), (2, d)], key=str)


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_signature_that_none_can_spare(percent):
    draw = np.random.default_rng(percent)
    phrases = draw.integers(0, 1 << 64, 60, np.uint64)  # in many sets
    sets = []
    for size in [*range(1, 60), *range(60, 900, 7)]:
        base = np.unique(np.concatenate([draw.integers(0, 1 << 64, size, np.uint64), draw.choice(phrases, size // 6)]))
        apart = int(len(base) * (100 - percent) / 100)  # as far from the first set as is still similar
        sets += [base, base[draw.permutation(len(base))[apart:]]]
    sets = [np.sort(x) for x in sets]
    first = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
    listed = [{} for _ in sets]
    bands = similarity.Signatures(percent).of(np.concatenate(sets), first)
    often = Counter(x for found, _, _ in bands for x in found.tolist())
    for found, of, spare in bands:
        for i in range(len(sets)):
            ranked = sorted(found[of == i].tolist(), key=lambda x: (-often[x], x))
            listed[i] |= dict.fromkeys(ranked[spare[i] :])
    for i in range(0, len(sets), 2):
        a, b = sets[i], sets[i + 1]
        both = len(np.intersect1d(a, b))
        if len(a) != len(b) and 100 * both >= percent * (len(a) + len(b) - both):
            assert listed[i].keys() & listed[i + 1].keys(), (len(a), len(b))


def test_mix_reaches_its_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 7)), "big" if i % 2 else None) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixture.mixed_sources(table).selectExpr("source", "mix.*").toPandas()
    assert got.copies.max() <= 2
    for _, part in got.groupby("source", dropna=False):
        assert abs((part["size"] * part.copies).sum() - part.target.iloc[0]) <= 7
    assert got.groupby("source", dropna=False).target.first().sum() == pytest.approx(1.5 * got["size"].sum())


def test_mix_takes_the_same_with_words_counted_before(docs):
    rows = pick(docs, "doc_id", "text", "source").withColumn("n", functions.expr(r"regexp_count(text, '[^\\x20\\x09-\\x0D]+')"))
    counted = mixture.mixed_sources(rows, size="n")
    assert sorted(map(str, counted.collect())) == sorted(map(str, mixture.mixed_sources(rows).collect()))


def test_mix_takes_heavier_documents_more_often(spark):
    table = spark.createDataFrame([(i, "one two", "s", 1.0 + 4 * (i % 2)) for i in range(4000)], "doc_id long, text string, source string, worth double")
    for worth in ("worth", functions.col("worth") * 2):
        got = mixture.mixed_sources(table, quality=worth, share=0.5)
        assert got.columns == [*table.columns, "mix"]
        taken = {r.worth: r.n for r in got.groupBy("worth").agg(functions.sum("mix.copies").alias("n")).collect()}
        assert taken[1.0] + taken[5.0] == 2000 and taken[5.0] > 2 * taken[1.0]


def test_source_mix_weighs_documents_by_their_texts(spark, tmp_path):
    # Made-up texts: every fourth one is digits and marks, unlike the rest.
    texts = [" ".join(prose(i, 40)) if i % 4 else "## 12 %% 34 " * 10 for i in range(2000)]
    table = spark.createDataFrame([(i, t, "s", "en") for i, t in enumerate(texts)], "doc_id long, text string, source string, lang string")
    weights = quality.judged(table).select("doc_id", quality.sampling_weight().alias("w")).collect()
    assert max(r.w for r in weights if r.doc_id % 4 == 0) < min(r.w for r in weights if r.doc_id % 4)
    table.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.taken / r["size"] for r in mixture.document_mix(spark, str(tmp_path)).collect()}
    odd, usual = [n for k, n in got.items() if k % 4 == 0], [n for k, n in got.items() if k % 4]
    assert sum(usual) / len(usual) > sum(odd) / len(odd) + 0.05


def test_accepts_notices_with_optional_and_replaced_words():
    assert [x[2] for x in licenses.notices("under the terms of the mit license".split())[1]] == ["mit"]
    assert licenses.notices("under the terms of a mit license".split()) == ([], [])
    wording = "permission is hereby granted free of charge to any person obtaining a copy of {} to deal in the software without restriction"
    assert licenses.notices(wording.format("this tool").split())[1]
    assert not licenses.notices(wording.format("x " * 13).split())[1]


@pytest.mark.parametrize("more, label", [("", "cc-by-nc"), ("sharealike", "cc-by-nc-sa"), ("share alike", "cc-by-nc-sa"), ("noderivs", "cc-by-nc-nd")])
def test_a_license_is_not_taken_for_one_with_a_shorter_name(more, label):
    text = f"creative commons attribution noncommercial {more} 4 0 international license"
    assert [x[2] for x in licenses.notices(text.split())[1]] == [label]


def test_license_texts_need_their_whole_wording():
    def labels(text):
        return [x[2] for x in licenses.notices(text.split())[1]]

    whole = {label: re.sub(r"[\[\]]", "", re.sub(r"\{\d+\}", "the example authors", text)) for label, text in licenses.TEXTS}
    for label, text in whole.items():
        assert labels(f"copyright 2020 {text} and more") == [label]
    added = whole["mit"].replace("the software is provided", "the software shall be used for good not evil the software is provided")
    assert labels(added) == []
    assert labels(whole["bsd-2"].replace("must retain", "need not retain")) == []


def test_odd_rows_and_empty_tables_pass_every_operator(spark, docs):
    items = spark.createDataFrame([], "item_id long, text string")
    for table, n in ((docs, docs.count()), (empty(spark), 0)):
        for out in (
            quality.judged(table), contamination.marked(table, items), secrets.scanned(table), licenses.scanned(table),
            mixture.mixed_sources(table), language_model.scored(table), passages.without_repeats(table), similarity.near_copies(table),
        ):
            assert len(out.collect()) == n


def test_language_model_writes_less_than_it_reads(spark):
    # Made-up texts whose words are as uneven as those of real ones.
    draw = random.Random(5)
    texts = [" ".join(f"word{int(draw.paretovariate(0.7)) % 40_000}" for _ in range(1500)) for _ in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.iterdir())
    assert language_model.scored(table).count() == 300
    made = [x for folder in set(root.iterdir()) - before for x in folder.rglob("*.parquet")]
    assert sum(x.stat().st_size for x in made) < 0.6 * sum(map(len, texts))
