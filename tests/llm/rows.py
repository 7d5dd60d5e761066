"""Small corpora built for the tests.  All words, names and credentials in them are made up."""

import random

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, lang string, source string, TEXT int, row string, size int"


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def corpus(spark):
    """Near and exact copies, a shared passage, null and empty texts, a repeated row, a long text, clashing names."""
    base, passage = prose(1, 300), prose(2, 60)
    edited = [*base[:150], "changed", *base[151:]]
    texts = {
        1: base, 2: edited, 3: base, 4: [*prose(3, 40), *passage, *prose(4, 30)], 5: [*prose(5, 10), *passage], 6: prose(6, 20_000),
        7: ["one"], 8: ["One"], 9: prose(7, 50), 10: [*prose(8, 5), *base[20:69], "end"],
    }
    rows = [(k, " ".join(v), "en", f"s{k % 3}", 1, "x", 2) for k, v in texts.items()]
    rows += [(11, None, None, None, None, None, None), (12, "", "en", "s1", 1, "x", 2), (13, " \n\t ", "xx", "s1", 1, "x", 2)]
    rows += [rows[0], (None, "no key here", "en", "s2", 1, "x", 2)]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
