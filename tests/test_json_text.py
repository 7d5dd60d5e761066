"""The exact text of elements and fields.  All records are made up."""

import json

from hypothesis import given
from hypothesis import strategies as st

from roster_engine.functions.json_text import array_elements, object_fields
from roster_engine.operators.elements import parse_elements

VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(), lambda x: st.lists(x, max_size=3) | st.dictionaries(st.text(), x, max_size=3), max_leaves=8
)


@given(st.lists(VALUES, max_size=5), st.sampled_from([None, 1]), st.booleans())
def test_elements_come_back_as_given(values, indent, ascii_only):
    parts = [json.dumps(v, indent=indent, ensure_ascii=ascii_only) for v in values]
    assert list(array_elements(" [\n" + " ,\t".join(parts) + "\n] ")) == parts


@given(st.dictionaries(st.text(), VALUES, max_size=5))
def test_fields_come_back_as_given(values):
    assert object_fields(json.dumps(values, indent=2)) == {k: json.dumps(v, indent=2).replace("\n", "\n  ") for k, v in values.items()}


def test_anything_but_one_array_ends_in_an_empty_element():
    cases = {
        '[{"id": 1}, {"id": 2}': ['{"id": 1}', '{"id": 2}', ""],
        '[{"id": 1}, {"na': ['{"id": 1}', '{"na', ""],
        '{"id": 1}': ['{"id": 1}', ""],
        '[{"id": 1}] {"id": 2}': ['{"id": 1}', '{"id": 2}', ""],
        '[{"id": 1},]': ['{"id": 1}', ""],
        "[,]": ["", ""],
        "": [""],
        "[]": [],
        '["[1, 2]", {"a": "]"}]': ['"[1, 2]"', '{"a": "]"}'],
    }
    assert {text: list(array_elements(text)) for text in cases} == cases


def test_of_a_repeated_key_the_last_one_counts():
    assert object_fields('{"a": 1e3, "b": {"a": 2}, "\\u0061" : 1.50 }') == {"a": "1.50", "b": '{"a": 2}'}
