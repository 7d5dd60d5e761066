"""Tables that refer to each other load parents first, by the same rules.  All rows are made up."""

import pytest

from roster_engine import jobs
from roster_engine.plans.related import SALES, RelatedStore, TableRules, load_order
from tests.brute import read

TABLES = (
    TableRules("loan", "id", required=("book",), references={"book": "book", "member": "member"}),
    TableRules("book", "isbn", max_length={"title": 5}, references={"author": "author"}),
    TableRules("member", "id"), TableRules("author", "id", required=()),
)


@pytest.fixture()
def incoming(spark):
    return {
        "author": spark.createDataFrame([(1, "A"), (2, None), (None, "B")], "id long, name string"),
        "book": spark.createDataFrame([(10, "Short  ", 1), (11, "Longer", 9), (12, "Lost", 9), (13, None, 9), (14, "Twice", 2), (14, "Again", 2)], "isbn long, title string, author long"),
        "member": spark.createDataFrame([], "id long"),
        "loan": spark.createDataFrame([(1, 10, None), (2, 12, None), (3, 14, 7), (4, None, 7)], "id long, book long, member long"),
    }


@pytest.mark.parametrize("tables", [TABLES, TABLES[::-1]])
def test_loads_parents_first_and_once(spark, tmp_path, incoming, tables):
    store = RelatedStore(spark, str(tmp_path))
    got = sorted((tuple(r) for r in store.load(incoming, tables).collect()), key=str)
    assert got == sorted([
        ("author", 1, "loaded", None), ("author", 2, "loaded", None), ("author", None, "required", "id"),
        ("book", 10, "loaded", None), ("book", 11, "length", "title"), ("book", 12, "foreign_key", "author"), ("book", 13, "required", "title"),
        ("book", 14, "loaded", None), ("book", 14, "skipped", None),
        ("loan", 1, "loaded", None), ("loan", 2, "foreign_key", "book"), ("loan", 3, "foreign_key", "member"), ("loan", 4, "required", "book"),
    ], key=str)
    before = {t.name: sorted(map(str, store.table(t.name).collect())) for t in tables}
    assert [r.title for r in store.table("book").filter("isbn = 14").collect()] == ["Again"]
    again = store.load(incoming, tables)
    assert again.filter("outcome = 'loaded'").isEmpty()
    assert {t.name: sorted(map(str, store.table(t.name).collect())) for t in tables} == before
    assert sorted((r.isbn, r["_rule"]) for r in store.quarantine("book").collect()) == [(11, "length"), (12, "foreign_key"), (13, "required")]


def test_circles_and_unknown_tables_are_refused_before_writing(spark, tmp_path, incoming):
    circle = (TableRules("author", "id", references={"name": "book"}), TABLES[1])
    with pytest.raises(ValueError, match="circle"):
        RelatedStore(spark, str(tmp_path / "none")).load(incoming, circle)
    with pytest.raises(ValueError, match="author"):
        load_order(TABLES[:3])
    assert not (tmp_path / "none").exists()


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_sales_tables(spark, request, folder):
    tables = request.getfixturevalue(folder)
    want, stored = [], {}
    for rules in SALES:
        stored[rules.name] = set()
        for row in read(tables, rules.name):
            key = row[rules.key]
            null = next((c for c in row if row[c] is None), None)
            long = next((c for c, n in rules.max_length.items() if row[c] is not None and len(row[c].rstrip(" ")) > n), None)
            lost = next((c for c, parent in rules.references.items() if row[c] not in stored[parent]), None)
            rule = "required" if null else "length" if long else "foreign_key" if lost else "loaded"
            want.append((rules.name, key, rule, null or long or lost))
            if rule == "loaded":
                stored[rules.name].add(key)
    got = [tuple(r) for r in jobs.load_related_tables(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
